"""Compare all rows of a group in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, group: str, total: Column, block: int, row: str = "node") -> DataFrame:
    """Add ``task``, the group or, where it is large, each pair of blocks a row takes part in.

    ``total`` is the size of the row's group and ``row`` the column that deals
    rows to blocks; any two rows of a group meet in at least one task.
    """
    parts = F.ceil(total / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(row), parts)
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("task", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))).drop("own", "other"))
