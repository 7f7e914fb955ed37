"""Aggregates that stay partial-aggregation friendly at any group size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> tuple[Column, Column]:
    """(n, r) over rows where both are non-NULL; r is NULL for n < 2 or a constant side.

    Constancy is tested exactly (least below greatest), not through the
    variance, which rounding can leave slightly above zero.

    Built from the ``regr_*`` moments, which skip incomplete pairs and never
    divide by zero, and clamped to [-1, 1] against rounding.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    n = F.regr_count(y, x)
    both = x.isNotNull() & y.isNotNull()
    varies = ((F.min(F.when(both, x)) < F.max(F.when(both, x)))
              & (F.min(F.when(both, y)) < F.max(F.when(both, y))))
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    r = F.when((n >= 2) & varies, F.try_divide(F.regr_sxy(y, x), F.when(denom > 0, denom)))
    # greatest/least skip NULLs, so clamp only a present value.
    return n, F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def null_profile(df: DataFrame) -> DataFrame:
    """Type, NULL count and non-NULL count per column, from one aggregation pass."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(names)])
    types = dict(df.dtypes)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                     (F.col("_n") - F.col(f"_nn_{i}")).alias("n_null"),
                     F.col(f"_nn_{i}").alias("n_non_null"))
            for i, c in enumerate(names)]
    return counts.select(F.inline(F.array(*rows)))


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Count of rows per non-NULL value, in ascending value order."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).orderBy(column))


def unpivot_measures(df: DataFrame, group_cols: list[str], measures: list[str],
                     value_type: str = "double") -> DataFrame:
    """Long form (group..., measure, value) with NULL values removed."""
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast(value_type).alias("value"))
             for m in measures]
    return (df.select(*group_cols, F.inline(F.array(*pairs)))
            .where(F.col("value").isNotNull()))


def group_mean_all(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of every numeric column per key, NULLs skipped (one aggregation)."""
    numeric = [f.name for f in df.schema.fields if f.name not in keys
               and f.dataType.typeName() in ("byte", "short", "integer", "long", "float",
                                             "double", "decimal")]
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in numeric])
