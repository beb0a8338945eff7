import json
import math
from dataclasses import replace

import numpy as np
import pytest
from tallyframe.plans.ctr import baseline, calibration, queries
from tallyframe.sources.tables import read_table
from tests.support import assert_rows, make_table

COMPLETE_RECORD = {
    "target_audience_count": 10,
    "has_video": 0,
    "is_cpm": 1,
    "is_cpc": 0,
    "ad_cost": 1.0,
    "day_count": 1,
}


def make_ctr_examples(spark, *records):
    return make_table(
        spark,
        "ctr_examples",
        [{"ad_id": ad_id, **record} for ad_id, record in enumerate(records)],
    )


def test_baseline_matches_null_keys_and_falls_back_to_global_mean(spark):
    examples_df = make_ctr_examples(
        spark,
        {"source_file": "train", "has_video": None, "ctr": 1.0},
        {"source_file": "train", "has_video": 1, "ctr": 5.0},
        {"source_file": "train", "has_video": 1, "ctr": math.nan},
        {"source_file": "test", "has_video": None, "ctr": 2.0},
        {"source_file": "test", "has_video": 0, "ctr": 2.0},
    )
    assert_rows(
        baseline.evaluate_group_mean_baseline(examples_df),
        [("train", 2, 0.0, 1.0), ("test", 2, 1.0, None)],
    )
    assert_rows(
        baseline.evaluate_group_mean_baseline(
            examples_df.filter("source_file = 'test'")
        ),
        [("test", 2, None, None)],
    )


def test_calibration_omits_empty_deciles_and_breaks_ties_by_ad_id(spark):
    observed_df = make_ctr_examples(
        spark, *(COMPLETE_RECORD | {"ctr": ctr} for ctr in (1.0, 2.0, 4.0, None))
    )
    predictions_df = spark.createDataFrame(
        [(0, 3.0), (1, 1.0), (2, 1.0), (3, 0.0), (9, 0.0)], ["ad_id", "prediction"]
    )
    expected = [(1, 1, 1.0, 2.0, 1.0), (4, 1, 1.0, 4.0, 3.0), (7, 1, 3.0, 1.0, 2.0)]
    assert_rows(
        calibration.calibration_by_decile(predictions_df, observed_df),
        expected,
        ordered=True,
    )
    assert (
        calibration.calibration_by_decile(
            predictions_df, observed_df.limit(0)
        ).collect()
        == []
    )
