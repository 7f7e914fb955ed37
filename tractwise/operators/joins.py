"""Join helpers with explicit keys.

Implicit joins on every shared column name are convenient but fragile: with
no shared column they silently become cross products.  These helpers state
their keys and refuse that case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.session import materialize


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return [c for c in left.columns if c in set(right.columns)]


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on all shared column names; raises when there are none."""
    keys = shared_columns(left, right)
    if not keys:
        raise ValueError("no shared columns: refusing to form a cross product")
    return left.join(right, keys, how)


def multiway_join(frames: list[DataFrame], how: str = "inner") -> DataFrame:
    """Left-deep chain of natural joins."""
    return reduce(lambda a, b: natural_join(a, b, how), frames)


def prefix_columns(df: DataFrame, prefix: str, keep: int | list[str] = 3) -> DataFrame:
    """Prefix every column with ``<prefix>_`` except the first ``keep`` (or those named)."""
    kept = set(df.columns[:keep]) if isinstance(keep, int) else set(keep)
    return df.toDF(*[c if c in kept else f"{prefix}_{c}" for c in df.columns])


def align_on_key(frames: dict[str, DataFrame], key: str) -> DataFrame:
    """Full outer alignment of many tables on one key, with a single shuffle.

    Each table must have at most one row per key.  Instead of a chain of full
    outer joins (one exchange each, since the coalesced key loses its
    partitioning), every table becomes (key, struct of its columns); the
    union is grouped by key once.  Column names must be unique across tables
    (see ``prefix_columns``).
    """
    tagged = []
    for name, df in frames.items():
        payload = [c for c in df.columns if c != key]
        tagged.append(df.select(key, F.struct(*payload).alias(name)))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    grouped = union.groupBy(key).agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in frames])
    return grouped.select(key, *[f"{name}.*" for name in frames])


def pair_by_rank(left: DataFrame, right: DataFrame, order: str, cap: int) -> DataFrame:
    """Pair the i-th row of each side in ``order``, i = 1 .. min(cap, both sizes).

    Each side is first cut to its first ``cap`` rows by a bounded top-k, so the
    numbering window sees at most ``cap`` rows.
    """
    def numbered(df: DataFrame, tag: str) -> DataFrame:
        head = df.orderBy(order).limit(cap)
        cols = [F.col(c).alias(f"{tag}{c}") for c in df.columns]
        return head.select(F.row_number().over(Window.orderBy(order)).alias("_i"), *cols)
    return numbered(left, "l_").join(numbered(right, "r_"), "_i")


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join a per-group summary back to rows.

    The summary is checkpointed, so it is computed once and adaptive execution
    knows its bytes: it broadcasts a small one and splits skewed partitions of
    a large one.
    """
    return big.join(materialize(small), on, how)
