"""Exact and approximate quantiles per group, without gathering a group in one task.

Exact quantiles rank values with one range-partitioned sort: a group larger
than a task's share of the data spans several partitions, and each row's rank
within its group comes from per-partition row counts (a table the size of the
partition count).  Only the rows at the needed ranks are joined to their
group's targets.  Memory per task is bounded by the partition size, not by
the largest group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.operators.joins import join_small
from tractwise.session import materialize

FIVE_NUMBER = (0.0, 0.25, 0.5, 0.75, 1.0)
_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_ranks(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``_global``, the 0-based position of the row in (keys, value) order.

    One range-partitioned sort; each row's position is its partition's offset
    (from a table with one row per partition) plus its place in the partition.
    The sorted rows are checkpointed so the offsets and the positions come
    from the same, stable ordering.
    """
    # The row id breaks ties, so a long run of equal values (say a top-coded
    # income shared by a third of the rows) still spreads over many partitions.
    tagged = df.withColumn("_tb", F.monotonically_increasing_id())
    ordered = (tagged.repartitionByRange(*keys, value, "_tb")
               .sortWithinPartitions(*keys, value, "_tb")
               .select("*", F.spark_partition_id().alias("_pid"),
                       F.monotonically_increasing_id().alias("_mid")))
    ordered = materialize(ordered.withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT))
        .drop("_tb"))
    per_partition = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # Bounded by the number of partitions, so both the window and the broadcast are small.
    offsets = per_partition.select(
        "_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .select(*keys, value, (F.col("_offset") + F.col("_pos")).alias("_global")))


def exact_group_quantiles(df: DataFrame, keys: list[str], value: str,
                          probs=FIVE_NUMBER, names=("min", "q1", "median", "q3", "max")
                          ) -> DataFrame:
    """Per group: n and linearly interpolated quantiles at position (n - 1) p.

    NULL values are ignored; groups without a value give no row.  The rows at
    the needed ranks are found by a join on the global rank, a unique key, so
    a hot group adds no skew.
    """
    values = df.select(*keys, F.col(value).cast("double").alias(value)).where(
        F.col(value).isNotNull())
    ranked = global_ranks(values, keys, value)
    groups = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                       F.min("_global").alias("_start"))
    pos = (F.col("n") - 1) * F.lit(1.0)
    targets = groups.select(*keys, "n", "_start", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_q"), F.floor(pos * p).alias("_lo"),
                 F.ceil(pos * p).alias("_hi"), (pos * p - F.floor(pos * p)).alias("_frac"))
        for i, p in enumerate(probs)])))
    ends = targets.select(*keys, "n", "_q", "_frac", F.inline(F.array(
        F.struct(F.lit(0).alias("_end"), (F.col("_start") + F.col("_lo")).alias("_global")),
        F.struct(F.lit(1).alias("_end"), (F.col("_start") + F.col("_hi")).alias("_global")))))
    picked = join_small(ranked.select("_global", value), ends, ["_global"])
    per_q = picked.groupBy(*keys, "n", "_q", "_frac").agg(
        F.max(F.when(F.col("_end") == 0, F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_end") == 1, F.col(value))).alias("_vhi"))
    per_q = per_q.withColumn(
        "_v", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
    return per_q.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_v"))).alias(name)
          for i, name in enumerate(names)])


def approx_group_quantiles(df: DataFrame, keys: list[str], value: str,
                           accuracy: int = 10000) -> DataFrame:
    """Per group: exact n, min and max; quartiles from a bounded-memory sketch.

    The sketch's rank error is about n / accuracy, and its buffer does not
    grow with the group.
    """
    v = F.col(value).cast("double")
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(v).alias("n"), F.min(v).alias("min"), qs.alias("_qs"),
                 F.max(v).alias("max"))
            .select(*keys, "n", "min", F.col("_qs")[0].alias("q1"),
                    F.col("_qs")[1].alias("median"), F.col("_qs")[2].alias("q3"), "max"))
