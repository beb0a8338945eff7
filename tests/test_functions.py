import hashlib
import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import cells, clock, numeric, sampling, text
from tests.support import assert_rows, rows


def evaluate_expression(spark, values, dtype, expression):
    df = spark.createDataFrame([(value,) for value in values], f"v {dtype}")
    return [value for (value,) in df.select(expression).collect()]


def test_is_finite_is_never_null(spark):
    values = [1.5, -0.0, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate_expression(spark, values, "double", numeric.is_finite(F.col("v")))
        == [True, True] + [False] * 4
    )


def test_numeric_parsing_requires_full_match(spark):
    invalid_values = [
        "",
        None,
        " 7",
        "7 ",
        "7\n",
        "-7",
        "+7",
        "27,5",
        "1e3",
        ".5",
        "5.",
        "n/a",
        "\u0667",
    ]
    values = ["007", "2.50", "1234567890", *invalid_values]
    nulls = [None] * len(invalid_values)
    assert evaluate_expression(spark, values, "string", cells.parse_int("v")) == [
        7,
        None,
        None,
        *nulls,
    ]
    assert evaluate_expression(spark, values, "string", cells.parse_double("v")) == [
        7.0,
        2.5,
        1234567890.0,
        *nulls,
    ]


def test_cell_functions_support_special_characters_in_column_names(spark):
    df = spark.createDataFrame([("1.5", "")], ["a.b", "c`d"])
    assert rows(df.select(cells.parse_double("a.b"), cells.filled("c`d"))) == [
        (1.5, None)
    ]


def test_words_splits_only_on_space_tab_cr_lf_and_form_feed(spark):
    values = [" a\tb\r\nc\fd  ", "no\u00a0break\x0bhere", "", None]
    expected = [["a", "b", "c", "d"], ["no\u00a0break\x0bhere"], [], None]
    assert (
        evaluate_expression(spark, values, "string", text.words(F.col("v"))) == expected
    )


def test_before_first_space(spark):
    values = ["Ab Cd Ef", "Ab", " Ab", "Ab\u00a0Cd", None]
    expected = ["Ab", "Ab", "", "Ab\u00a0Cd", None]
    assert (
        evaluate_expression(
            spark, values, "string", text.before_first_space(F.col("v"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("zone", "hours"),
    [
        (timedelta(hours=3), [3, 3]),
        (timedelta(hours=-3.5), [-3.5, -3.5]),
        ("Europe/Berlin", [1, 2]),
    ],
)
def test_local_time(spark, zone, hours):
    timestamps = [datetime(2016, 1, 31, 23), datetime(2016, 7, 1, 1)]
    expected = [
        timestamp + timedelta(hours=offset)
        for timestamp, offset in zip(timestamps, hours)
    ]
    assert (
        evaluate_expression(
            spark, timestamps, "timestamp_ntz", clock.to_local_time(F.col("v"), zone)
        )
        == expected
    )


def test_uniform_draw_is_reproducible_outside_spark(spark):
    keys = [0, -5, 2**62]
    expected = [
        int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    ]
    assert (
        evaluate_expression(spark, keys, "bigint", sampling.uniform_draw("v", 7))
        == expected
    )


def test_splits_match_weights_regardless_of_partitioning(spark):
    split_col = sampling.assign_split("id", {"a": 6, "b": 3, "c": 1})
    keys_df = spark.range(20_000)
    assignments = rows(keys_df.select("id", split_col))
    assert_rows(keys_df.repartition(7).select("id", split_col), assignments)
    split_sizes = Counter(name for _, name in assignments)
    assert split_sizes == pytest.approx({"a": 12_000, "b": 6_000, "c": 2_000}, abs=280)


def test_folds_are_balanced_within_split(spark):
    train_df = spark.range(20_000).filter(
        sampling.assign_split("id", {"train": 0.75, "test": 0.25}) == "train"
    )
    fold_sizes = dict(train_df.groupBy(sampling.assign_fold("id", 3)).count().collect())
    assert fold_sizes == pytest.approx({0: 5_000, 1: 5_000, 2: 5_000}, abs=250)


@pytest.mark.parametrize("shares", [{}, {"train": 1.0, "test": 0.0}])
def test_assign_split_rejects_invalid_weights(spark, shares):
    with pytest.raises(ValueError):
        sampling.assign_split("id", shares)
