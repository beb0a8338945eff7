from collections import Counter

import numpy as np
import pytest

from tallyframe.operators.indexing import index_by_frequency
from tests.support import assert_rows, settings, disable_broadcast_joins


def expected_ranks(values):
    counts = Counter(value for value in values if value is not None)
    return {
        value: rank
        for rank, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value))
        )
    }


@pytest.mark.parametrize("limit", [1000, 5], ids=["listed", "ranked across tasks"])
def test_indexes_match_a_local_ranking(spark, limit):
    a_values = [f"v{number}" for number in np.random.default_rng(3).zipf(1.4, 600)] + [
        "\U0001f600",
        "\uff21",
        "",
        None,
    ]
    b_values = [None if i % 5 == 0 else "ab"[i % 2] for i in range(len(a_values))]
    df = spark.createDataFrame(list(zip(a_values, b_values)), "a string, b string")
    a_ranks = expected_ranks(a_values)
    b_ranks = expected_ranks(b_values)
    expected = [
        (a, b, a_ranks.get(a), b_ranks.get(b)) for a, b in zip(a_values, b_values)
    ]
    with disable_broadcast_joins(spark), settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(index_by_frequency(df, {"a": "i", "b": "j"}, limit), expected)


def test_all_null_column_gets_null_indexes(spark):
    df = spark.createDataFrame([(None,)], "a string")
    assert_rows(index_by_frequency(df, {"a": "i"}), [(None, None)])
