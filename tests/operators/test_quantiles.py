import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.operators.quantiles import exact_quantile
from tests.support import assert_rows, rows

GROUPS = {
    "one value": [4.0],
    "two bands": [0.01, 50.0],
    "mostly zero": [0.0] * 40 + [-0.0, 0.5, 0.25],
    "one narrow band": [1e9 + offset for offset in range(30)],
    "both signs": [-1e12, -3.0, -1e-300, 0.0, 5e-324, 2.0, 1e12, 1e12],
    None: list(np.random.default_rng(1).lognormal(size=501)),
}


@pytest.mark.parametrize("level", [0, 0.25, 0.5, 0.95, 1])
def test_grouped_quantiles_match_numpy(spark, level):
    values = [(name, float(value)) for name, group in GROUPS.items() for value in group]
    df = spark.createDataFrame(
        [*values, ("one value", None), ("only null", None)], "g string, v double"
    )
    expected = [
        (name, float(np.quantile(group, level))) for name, group in GROUPS.items()
    ]
    assert_rows(exact_quantile(df, "v", level, ["g"]).drop("mean"), expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(st.integers(-1000, 1000), min_size=1, max_size=60),
    level=st.floats(0, 1),
)
def test_integer_quantiles_match_numpy(spark, values, level):
    df = spark.createDataFrame([(value,) for value in values], "v int")
    expected = [(float(np.mean(values)), float(np.quantile(values, level)))]
    assert_rows(exact_quantile(df, "v", level), expected)


def test_empty_input_returns_one_row_of_nulls(spark):
    assert rows(exact_quantile(spark.range(0), "id", 0.5)) == [(None, None)]


def test_rejects_out_of_range_quantile_level(spark):
    with pytest.raises(ValueError):
        exact_quantile(spark.range(1), "id", 95)
