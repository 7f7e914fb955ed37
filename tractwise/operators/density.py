"""Gaussian kernel density on a per-group grid (the numbers behind violin charts).

Values fall into cells a quarter of a bandwidth wide.  With t the distance of a
grid point from the cell's centre and u that of a value, both in bandwidths, the
kernel exp(-(t - u)^2 / 2) is exp(-t^2 / 2) times a power series in t whose
coefficients are sums over the values alone.  So each value is read once, for one
grouped aggregation, and only cells meet grid points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.joins import join_small

GRID_POINTS = 100
CELLS_PER_BANDWIDTH = 4
#: Terms of the series; wherever a density can be told from zero, they leave an error below 1e-9 of it.
TERMS = 26


def kernel_density(long: DataFrame, keys: list[str], value: str = "value",
                   grid_points: int = GRID_POINTS) -> DataFrame:
    """Rows (keys..., k, x, density); bandwidth h = s * n^(-1/5) (Scott's rule).

    Groups with fewer than two values or no spread give no rows.
    """
    v = F.col(value).cast("double")
    stats = (long.where(v.isNotNull()).groupBy(*keys)
             .agg(F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"),
                  F.min(v).alias("_min"), F.max(v).alias("_max"))
             .where((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
             .withColumn("_lo", F.col("_min") - 2 * F.col("_h"))
             .withColumn("_step", (F.col("_max") + 2 * F.col("_h") - F.col("_lo"))
                         / F.lit(grid_points - 1)))
    joined = join_small(long.where(v.isNotNull()).select(*keys, v.alias("_v")), stats, keys)
    centre = F.col("_lo") + (F.col("_cell") + 0.5) * F.col("_h") / CELLS_PER_BANDWIDTH
    near = (joined.withColumn("_cell", F.floor((F.col("_v") - F.col("_lo")) / F.col("_h") * CELLS_PER_BANDWIDTH))
            .withColumn("_u", (F.col("_v") - centre) / F.col("_h"))
            .withColumn("_e", F.exp(-0.5 * F.col("_u") * F.col("_u"))))
    series = [F.sum(F.col("_e") * F.pow("_u", F.lit(float(p)))) / F.lit(float(math.factorial(p))) for p in range(TERMS)]
    cells = (near.groupBy(*keys, "_n", "_h", "_lo", "_step", "_cell")
             .agg(F.array(*reversed(series)).alias("_series")))
    met = (cells.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))))
           .withColumn("x", F.col("_lo") + F.col("k") * F.col("_step"))
           .withColumn("_t", (F.col("x") - centre) / F.col("_h")))
    total = F.aggregate("_series", F.lit(0.0), lambda sofar, term: sofar * F.col("_t") + term)
    contribution = F.exp(-0.5 * F.col("_t") * F.col("_t")) * total / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return (met.groupBy(*keys, "k").agg(F.sum(contribution).alias("density"), F.first("x").alias("x"))
            .select(*keys, F.col("k").cast("int").alias("k"), "x", "density"))
