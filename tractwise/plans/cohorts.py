"""Preset income and ethnicity cohorts of the feature table.

A cohort keeps the rows meeting its strict conditions and having no NULL in
any column.  The presets: mostly Hispanic (share above
0.60) or mostly White areas at low (< 30000), upper (> 56000) or high
(> 65000) median household income.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOSTLY = 0.60
LOW_INCOME = 30000
UPPER_INCOME = 56000
HIGH_INCOME = 65000


# name -> (income comparison, income threshold, column that must exceed MOSTLY)
COHORTS: dict[str, tuple[str, int, str]] = {
    "high_income_hispanic": (">", HIGH_INCOME, "hispanic_latino_p"),
    "upper_income_hispanic": (">", UPPER_INCOME, "hispanic_latino_p"),
    "low_income_hispanic": ("<", LOW_INCOME, "hispanic_latino_p"),
    "low_income_white": ("<", LOW_INCOME, "white_p"),
}
ALL_ROWS = "all"


def complete(df: DataFrame) -> Column:
    """True when no column of the row is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in df.columns], F.lit(True))


def membership(df: DataFrame, name: str) -> Column:
    """Boolean column: the row belongs to the named cohort (``all`` takes every row)."""
    if name == ALL_ROWS:
        return F.lit(True)
    op, threshold, share_column = COHORTS[name]
    income = F.col("income_median")
    income_ok = income > F.lit(threshold) if op == ">" else income < F.lit(threshold)
    condition = income_ok & (F.col(share_column) > F.lit(MOSTLY))
    return F.coalesce(condition & complete(df), F.lit(False))


def cohort(df: DataFrame, name: str) -> DataFrame:
    """The rows of one cohort."""
    return df.where(membership(df, name))


def cohort_names() -> list[str]:
    return [*COHORTS, ALL_ROWS]
