"""Inject synthetic edge-case values into copies of the test tables."""

import math
import random
from datetime import date, datetime

import pyarrow as pa

EDGE_CASE_VALUES = {
    pa.string(): [
        "",
        " ",
        "a\r\nb",
        '"',
        "\\",
        ",",
        "NULL",
        "\U0001f600",
        "\uff21",
        "\ufeffx",
        "1\n",
        "00",
        "9" * 12,
    ],
    pa.int64(): [0, -1, 2**63 - 1, -(2**63), 2**53 + 1],
    pa.int32(): [0, -1, 2**31 - 1, -(2**31)],
    pa.float64(): [0.0, -0.0, -12345.678, 5e-324, 1 / 3],
    pa.date32(): [date(1582, 10, 10), date(1969, 12, 31), date(9999, 12, 31)],
    pa.timestamp("us"): [
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 21, 0, 0, 1),
        datetime(9999, 1, 1),
    ],
    pa.list_(pa.float64()): [[], [math.inf] * 10, [1.0] * 11],
}

# Only model input tables are expected to contain non-finite values.
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
MODEL_TABLES = {"ctr_examples", "wines", "flowers", "regression_points"}

KEYLESS_TABLES = {"ads_data", "taxi_trips", "taxi_cars"}
NON_NULLABLE_COLUMNS = {"source_file", "folder"}


def inject_edge_cases(
    table_name: str, table: pa.Table, fraction: float = 0.04
) -> pa.Table:
    """Return a copy of ``table`` with about ``fraction`` of its values replaced by edge cases.

    The key column, if any, stays unique and gets the minimum and maximum int64 values.
    """
    rng = random.Random(table_name)
    columns = table.to_pydict()
    for index, field in enumerate(table.schema):
        values = columns[field.name]
        if index == 0 and table_name not in KEYLESS_TABLES:
            values[:2] = -(2**63), 2**63 - 1
        elif edge_cases := next(
            (cases for dtype, cases in EDGE_CASE_VALUES.items() if dtype == field.type),
            None,
        ):
            edge_cases = edge_cases + [None] * (field.name not in NON_NULLABLE_COLUMNS)
            edge_cases += NON_FINITE_VALUES * (
                field.type == pa.float64() and table_name in MODEL_TABLES
            )
            values[:] = [
                rng.choice(edge_cases) if rng.random() < fraction else value
                for value in values
            ]
    return pa.Table.from_pydict(columns, table.schema)
