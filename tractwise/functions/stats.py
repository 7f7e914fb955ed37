"""Distribution functions that Spark SQL lacks, as Arrow-batched pandas UDFs.

They are evaluated on aggregate results (one row per test), never per input row.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300
_MAX_TERMS = 10000


def upper_regularized_gamma(a: float, x: float) -> float:
    """Q(a, x) = Γ(a, x) / Γ(a): a power series below a + 1, a continued fraction above."""
    if a is None or x is None or math.isnan(a) or math.isnan(x) or a <= 0 or x < 0:
        return float("nan")
    if x == 0:
        return 1.0
    log_prefix = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = 1.0 / a
        total = term
        denom = a
        for _ in range(_MAX_TERMS):
            denom += 1
            term *= x / denom
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_prefix))
    # Modified Lentz evaluation of the continued fraction for Γ(a, x).
    b = x + 1 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_TERMS):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < _EPS:
            break
    return math.exp(log_prefix) * h


def chi2_survival(statistic: float, dof: float) -> float | None:
    """P(X > statistic) for X chi-square with ``dof`` degrees of freedom."""
    if statistic is None or dof is None or pd.isna(statistic) or pd.isna(dof) or dof < 1:
        return None
    return upper_regularized_gamma(dof / 2.0, max(statistic, 0.0) / 2.0)


@F.pandas_udf(T.DoubleType())
def _chi2_sf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_survival(s, d) for s, d in zip(statistic, dof)], dtype="float64")


def chi2_sf(statistic: Column, dof: Column) -> Column:
    """Column of chi-square upper-tail probabilities."""
    return _chi2_sf(statistic.cast("double"), dof.cast("double"))
