from decimal import Decimal

from tallyframe.operators.profiling import (
    infer_types,
    profile_columns,
    with_inferred_types,
)
from tests.support import assert_rows, rows

COLUMNS = {
    "signed": (["+1", "-20", "", None], "integer"),
    "long.id": (["9" * 30, "1", "2", "3"], "integer"),
    "padded": ([" 1 ", "2", "3", "4"], "decimal"),
    "notations": (["1.", ".5", "-2E+3", "4"], "decimal"),
    "comma": (["1", "27,5", "3", "4"], "text"),
    "line break": (["1", "2\n", "3", "4"], "text"),
    "words": (["NaN", "Infinity", "1d", "."], "text"),
    "blank": (["", None, "", None], "text"),
}


def make_string_df(spark, columns):
    schema = ", ".join(f"`{name}` string" for name in columns)
    return spark.createDataFrame(list(zip(*columns.values())), schema)


def test_single_value_can_widen_inferred_type(spark):
    df = make_string_df(spark, {name: values for name, (values, _) in COLUMNS.items()})
    expected = [
        (name, ordinal, dtype, sum(map(bool, values)))
        for ordinal, (name, (values, dtype)) in enumerate(COLUMNS.items(), 1)
    ]
    assert_rows(infer_types(df), expected)


def test_casting_to_inferred_types_preserves_values(spark):
    typed_df = with_inferred_types(
        make_string_df(spark, {name: values for name, (values, _) in COLUMNS.items()})
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "decimal(38,0)",
        "double",
        "double",
    ] + ["string"] * 4
    assert rows(typed_df)[0] == (1, Decimal("9" * 30), 1.0, 1.0, "1", "1", "NaN", None)
    assert rows(typed_df)[2][:4] == (None, 2, 3.0, -2000.0)


def test_profile_orders_strings_lexicographically_and_averages_only_numbers(spark):
    df = make_string_df(
        spark,
        {
            "age": ["9", "80", "80", " 5", "", None],
            "cabin": [None, "", None, None, None, None],
        },
    )
    expected = [
        ("age", 4, 2, 3, " 5", "9", 169 / 3, (5041 / 3) ** 0.5),
        ("cabin", 0, 6, 0, None, None, None, None),
    ]
    assert_rows(profile_columns(df, df.columns), expected)
