"""Composable cleaning steps for survey-style tables (DataFrame in, DataFrame out).

Each step is a projection or a filter, so chains of them fuse into one stage.
Use them with ``DataFrame.transform``, for example
``df.transform(normalize_geo_key).transform(keep_estimates)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.values import INCOME_TOP_CODE, INCOME_TOP_VALUE, SUPPRESSION_TOKENS

BLOCKGROUP_WIDTH = 12


def normalize_geo_key(df: DataFrame, width: int = BLOCKGROUP_WIDTH) -> DataFrame:
    """Drop ``geo_id`` and the label; ``geo_id2`` becomes ``blockgroup`` as zero-padded text.

    Ids longer than ``width`` are kept whole rather than truncated.
    """
    key = F.col("geo_id2").cast("string")
    padded = F.when(F.length(key) >= width, key).otherwise(F.lpad(key, width, "0"))
    rest = [c for c in df.columns if c not in ("geo_id", "geo_id2", "geo_display_label")]
    return df.select(padded.alias("blockgroup"), *rest)


def keep_estimates(df: DataFrame, key: str = "blockgroup") -> DataFrame:
    """Keep the key and the estimate columns (``hd01_*``); margins of error drop."""
    return df.select(key, *[c for c in df.columns if c.startswith("hd01_")])


def strict_cast(df: DataFrame, columns: list[str], to: str) -> DataFrame:
    """Cast columns; under ANSI mode invalid text raises instead of becoming NULL."""
    return df.withColumns({c: F.col(c).cast(to) for c in columns})


def nullable_cast(df: DataFrame, columns: list[str], to: str) -> DataFrame:
    """Cast columns; NULL stays NULL and text that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(to) for c in columns})


def sentinels_to_null(df: DataFrame, columns: list[str], tokens=SUPPRESSION_TOKENS
                      ) -> DataFrame:
    """Whole-cell suppression tokens become NULL in the given columns."""
    return df.withColumns({c: F.when(F.col(c).isin(*tokens), F.lit(None).cast("string"))
                           .otherwise(F.col(c)) for c in columns})


def decode_top_code(df: DataFrame, columns: list[str], code: str = INCOME_TOP_CODE,
                    value: int = INCOME_TOP_VALUE) -> DataFrame:
    """Replace a whole-cell top code (``250,000+``) by its value as text."""
    return df.withColumns({c: F.when(F.col(c) == code, F.lit(str(value))).otherwise(F.col(c))
                           for c in columns})


def strip_separators(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove thousands separators from numbers stored as text."""
    return df.withColumns({c: F.regexp_replace(F.col(c), ",", "") for c in columns})


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any (or any of the given) columns."""
    cols = columns or df.columns
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def min_total_filter(df: DataFrame, total: str, minimum: int) -> DataFrame:
    """Keep rows whose total is strictly above ``minimum``."""
    return df.where(F.col(total) > F.lit(minimum))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the row count and the column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)))
