"""Ordered slices: top-k and pages by key, computed as a bounded top-k per task."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lowest(df: DataFrame, key: str | list[str], n: int) -> DataFrame:
    """The first ``n`` rows by ascending key; each task keeps only its own top n."""
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(*keys).limit(n)


def page(df: DataFrame, key: str | list[str], offset: int, count: int) -> DataFrame:
    """Rows ``offset+1 .. offset+count`` by ascending key (a top-(offset+count) then skip)."""
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(*keys).offset(offset).limit(count)
