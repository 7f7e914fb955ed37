"""Least squares from one pass of co-moments, so that only sums leave the executors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Smallest eigenvalue of the correlation matrix below which the solution isn't unique.
SINGULAR = 1e-12


def least_squares(df: DataFrame, target: str, measures: list[str]) -> tuple[int, list[float | None], list[float | None]]:
    """Rows used, coefficients (intercept first) and their classical standard errors.

    Rows with a NULL in any column used are left out.  Coefficients and errors are None
    where the solution isn't unique, errors also where no row is left to estimate them.
    """
    columns = [*measures, target]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    row = df.select(*columns).dropna().agg(
        F.count(F.lit(1)), *(F.avg(c) for c in columns), *(F.covar_pop(columns[i], columns[j]) for i, j in pairs)).first()
    n, k = row[0], len(measures)
    unknown = [None] * (k + 1)
    if n < k + 1:
        return n, unknown, unknown
    mean = np.array(row[1:k + 2], float)
    spread = np.zeros((k + 1, k + 1))
    for (i, j), value in zip(pairs, row[k + 2:]):
        spread[i, j] = spread[j, i] = value
    scale = np.sqrt(np.diag(spread)[:k])
    if (scale <= 1e-12 * np.abs(mean[:k])).any():
        return n, unknown, unknown
    alike = spread[:k, :k] / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike)[0] < SINGULAR:
        return n, unknown, unknown
    inverse = np.linalg.inv(alike) / np.outer(scale, scale)
    slopes = inverse @ spread[:k, k]
    coefficients = [float(mean[k] - slopes @ mean[:k]), *map(float, slopes)]
    if n == k + 1:
        return n, coefficients, unknown
    noise = max(spread[k, k] - slopes @ spread[:k, k], 0.0) / (n - k - 1)
    errors = np.sqrt(noise * np.array([1 + mean[:k] @ inverse @ mean[:k], *np.diag(inverse)]))
    return n, coefficients, [float(e) for e in errors]
