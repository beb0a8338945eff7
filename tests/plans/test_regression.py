import math

import numpy as np
import pytest

from tallyframe.plans.regression import elastic_net, queries
from tallyframe.sources.tables import read_table


def compute_objective(x, y, intercept, weights):
    scaled_weights = weights * x.std(axis=0)
    penalty = 0.75 * np.abs(scaled_weights).sum() + 0.25 * (
        scaled_weights**2
    ).sum() / (2 * y.std())
    return np.mean((y - intercept - x @ weights) ** 2) / 2 + 0.5 * penalty


def fit_reference_model(x, y):
    """Run proximal gradient descent on the row-level data well past convergence and return the objective value."""
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    scaled_weights = np.zeros(x.shape[1])
    step_size = 1 / (x.shape[1] + 1)
    for _ in range(5000):
        scaled_weights = scaled_weights - step_size * (
            z.T @ (z @ scaled_weights - y) / len(y) + 0.125 * scaled_weights / y.std()
        )
        scaled_weights = np.sign(scaled_weights) * np.maximum(
            np.abs(scaled_weights) - step_size * 0.375, 0
        )
    weights = scaled_weights / x.std(axis=0)
    return compute_objective(x, y, y.mean() - x.mean(axis=0) @ weights, weights)


def test_weights_minimise_elastic_net_objective(spark, data_dir):
    points = [
        [row.label, *(row.features or [])]
        for row in read_table(spark, data_dir, "regression_points").collect()
    ]
    data = np.array([point for point in points if len(point) == 11], dtype=float)
    data = data[np.isfinite(data).all(axis=1)]
    x, y = data[:, 1:], data[:, 0]

    report = queries.elastic_net_regression(spark, data_dir).collect()
    assert [row.term for row in report] == [
        "intercept",
        *(f"w{i}" for i in range(1, 11)),
    ]
    intercept, *weights = (row.weight for row in report)
    assert compute_objective(x, y, intercept, np.array(weights)) == pytest.approx(
        fit_reference_model(x, y), rel=1e-4
    )
    mse = np.mean((y - intercept - x @ weights) ** 2)
    for row in report:
        assert row[2:] == pytest.approx((len(y), math.sqrt(mse), 1 - mse / y.var()))


def test_invalid_points_are_dropped_and_constant_feature_has_zero_weight(spark):
    valid_rows = [(3.0 * i + i % 3, [float(i), 0.1]) for i in range(777)]
    invalid_rows = [
        (1.0, vector)
        for vector in (None, [], [1.0], [1.0, None], [math.nan, 1.0], [1.0] * 3)
    ]
    points_df = spark.createDataFrame(
        valid_rows + invalid_rows + [(math.inf, [1.0, 1.0])],
        "label double, features array<double>",
    )
    valid_df = elastic_net.filter_valid_points(points_df, width=2)
    _, slope, constant_feature = elastic_net.build_coefficient_report(
        spark, elastic_net.fit(valid_df)
    ).collect()
    assert (slope.used_rows, slope.weight, constant_feature.weight) == (
        777,
        pytest.approx(3, abs=0.01),
        0,
    )
