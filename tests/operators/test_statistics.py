import numpy as np
import pytest

from tallyframe.operators import statistics
from tallyframe.operators.imputation import impute_mean
from tallyframe.operators.ranking import least_frequent, most_frequent
from tests.support import assert_rows, rows


def make_values_df(spark, values, data_type):
    return spark.createDataFrame([(value,) for value in values], f"v {data_type}")


def test_describe_summarises_columns_independently(spark):
    df = spark.createDataFrame(
        [(1, None, None), (3, -2.0, None), (None, None, None)],
        "a int, b double, c double",
    )
    expected = [
        ("a", 2, 2.0, 2**0.5, 1.0, 3.0),
        ("b", 1, -2.0, None, -2.0, -2.0),
        ("c", 0, None, None, None, None),
    ]
    assert_rows(statistics.describe(df, df.columns), expected)


def test_correlation_stats_skip_pairs_with_nulls(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (2.0, 5.0), (4.0, 6.0), (None, 9.0), (3.0, None)],
        "x double, y double",
    )
    x, y = [1, 2, 4], [2, 5, 6]
    expected = (
        3,
        float(np.corrcoef(x, y)[0, 1]),
        float(np.cov(x, y)[0, 1]),
        df.corr("x", "y"),
    )
    assert_rows(statistics.compute_correlation_stats(df, "x", "y"), [expected])


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "double(id) AS x", "double(0.1) AS y"
    )
    stats = statistics.compute_correlation_stats(df, "x", "y").first()
    assert (stats.correlation, stats.correlation_nulls_as_zero) == (None, None)


def test_filter_map_sum_avoids_int32_overflow(spark):
    df = make_values_df(spark, [2**31 - 1, 2**31 - 1, -(2**31), -32, 31, None], "int")
    result_df = statistics.filter_map_sum(
        df, "v", lambda v: v * v > 1000, lambda v: v + 100
    )
    assert rows(result_df) == [(4, 2**31 - 2 - 32 + 400)]


def test_filter_map_sum_over_range(spark):
    result_df = statistics.filter_map_sum(
        spark.range(1000), "id", lambda v: v**2 > 1000, lambda v: v + 100
    )
    assert rows(result_df) == [(968, sum(range(132, 1100)))]


@pytest.mark.parametrize(
    ("values", "kind", "expected"),
    [
        ([2**63 - 1, 2**63 - 2, 2**63 - 2, None], "bigint", [2**63 - 1]),
        ([-1, -2], "int", [-1]),
        ([5, 5], "int", []),
        ([0.7] * 3, "double", []),
        ([None], "int", []),
    ],
)
def test_filter_above_average_has_no_rounding_error(spark, values, kind, expected):
    assert [
        row.v
        for row in statistics.filter_above_average(
            make_values_df(spark, values, kind), "v"
        ).collect()
    ] == expected


@pytest.mark.parametrize(
    ("known", "digits", "filler"),
    [([2, 3], None, 2.5), ([2, 3], 0, 2), ([3, 4], 0, 4), ([], 0, None)],
)
def test_impute_mean_rounds_half_to_even(spark, known, digits, filler):
    imputed_df = impute_mean(make_values_df(spark, [*known, None], "int"), "v", digits)
    assert [row.v for row in imputed_df.collect()] == [*known, filler]


def test_frequency_ranking_breaks_ties_by_code_point_with_nulls_last(spark):
    df = make_values_df(
        spark, [None, "\U0001f600", "\uff21", "b", "B", "top", "top"], "string"
    )
    tied_rows = [("B", 1), ("b", 1), ("\uff21", 1), ("\U0001f600", 1), (None, 1)]
    assert rows(most_frequent(df, "v", "n", 9)) == [("top", 2), *tied_rows]
    assert rows(least_frequent(df, "v", "n", 5)) == tied_rows
