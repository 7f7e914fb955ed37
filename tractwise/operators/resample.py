"""Bootstrap intervals of group means by Poisson resampling of distinct values.

Drawing n values with replacement gives each row a Binomial(n, 1/n) count; Poisson(1)
is its standard, partition-independent stand-in.  The counts of c equal values add up to
a Poisson(c) draw, so values are counted first and each distinct value is drawn once per
replicate, however many rows share it.  A value's draws are seeded by its group and
value, so results do not depend on partitioning or task retries.  Tasks add up the draws of
their values, and only sums per group and replicate are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct values whose draws a task holds at once.
CHUNK = 1000


def bootstrap_mean_intervals(df: DataFrame, group: str, value: str, replicates: int = 1000, seed: int = 123,
                             level: float = 0.95) -> DataFrame:
    """Per group: n, exact mean and percentile bounds of bootstrap replicate means; NULL values don't count."""
    counted = (df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("group"), F.col(value).cast("double").alias("value"))
               .agg(F.count("*").alias("n")).withColumn("seed", F.xxhash64(F.lit(seed), "group", "value")))
    exact = counted.groupBy("group").agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))

    def draw(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, CHUNK):
                part = batch.slice(low, CHUNK)
                groups = part["group"].dictionary_encode()
                of = groups.indices.fill_null(len(groups.dictionary)).to_numpy()
                found = np.unique(of)
                sums = np.zeros((2, len(found), replicates))
                rows = zip(np.searchsorted(found, of), part["value"].to_numpy(), part["n"].to_numpy(), part["seed"].to_numpy().view(np.uint64))
                for at, own, n, key in rows:
                    times = np.random.Generator(np.random.Philox(key=int(key))).poisson(n, replicates)
                    sums[0, at] += times
                    sums[1, at] += times * own
                names = groups.dictionary.take(pa.array(found, mask=found == len(groups.dictionary)))
                bounds = pa.array(np.arange(len(found) + 1, dtype=np.int32) * replicates)
                yield pa.RecordBatch.from_arrays([names, *(pa.ListArray.from_arrays(bounds, pa.array(s.ravel())) for s in sums)],
                                                 ["group", "times", "total"])

    kind = counted.schema["group"].dataType.simpleString()
    sums = (counted.mapInArrow(draw, f"group {kind}, times array<double>, total array<double>")
            .select("group", F.posexplode(F.arrays_zip("times", "total")).alias("replicate", "sum"))
            .groupBy("group", "replicate").agg(F.sum("sum.times").alias("times"), F.sum("sum.total").alias("total")))
    tail = (1.0 - level) / 2.0
    bounds = sums.where("times > 0").groupBy(F.col("group").alias("own")).agg(
        F.percentile(F.col("total") / F.col("times"), F.array(F.lit(tail), F.lit(1.0 - tail))).alias("bounds"))
    return exact.join(bounds, F.col("group").eqNullSafe(F.col("own"))).select(
        F.col("group").alias(group), "n", "mean", F.col("bounds")[0].alias("lower"), F.col("bounds")[1].alias("upper"))
