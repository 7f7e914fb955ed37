"""Nearest points and least squares against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tractwise.operators.regression import least_squares
from tractwise.plans.features import features_from
from tractwise.plans.statistics import DRIVER_MEASURES, TIER, tier_driver_regression


def _km(lat1, lng1, lat2, lng2):
    lat1, lng1, lat2, lng2 = map(np.radians, (lat1, lng1, lat2, lng2))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(h)))


def test_regression_equals_a_direct_solution(spark, sf001):
    rows = features_from(spark, sf001).select(TIER, *DRIVER_MEASURES).dropna().toPandas().to_numpy(float)
    x, y = np.column_stack([np.ones(len(rows)), rows[:, 1:]]), rows[:, 0]
    solution = np.linalg.lstsq(x, y, rcond=None)[0]
    noise = ((y - x @ solution) ** 2).sum() / (len(y) - 5)
    errors = np.sqrt(noise * np.diag(np.linalg.inv(x.T @ x)))
    got = tier_driver_regression(spark, sf001).collect()
    assert [r.term for r in got] == ["intercept", *DRIVER_MEASURES] and {r.n_areas for r in got} == {len(y)}
    np.testing.assert_allclose([r.coefficient for r in got], solution, rtol=1e-6)
    np.testing.assert_allclose([r.std_error for r in got], errors, rtol=1e-6)


def test_regression_without_a_unique_or_testable_solution(spark):
    def fit(rows):
        return least_squares(spark.createDataFrame(rows, "y double, a double, b double"), "y", ["a", "b"])

    unknown = [None] * 3
    assert fit([(1.0, 1.0, 2.0), (None, 1.0, 5.0)]) == (1, unknown, unknown)
    assert fit([(float(i * i), i * 0.1, i * 0.3 + 1) for i in range(9)]) == (9, unknown, unknown)
    assert fit([(float(i), float(i), 0.1) for i in range(9)]) == (9, unknown, unknown)
    n, coefficients, errors = fit([(1.0, 0.0, 0.0), (3.0, 1.0, 0.0), (4.0, 0.0, 1.0)])
    assert n == 3 and coefficients == pytest.approx([1, 2, 3]) and errors == unknown
