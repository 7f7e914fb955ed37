"""Validation and decoding of survey cell text, as JVM-side column expressions.

Survey cells arrive as text.  Counts are plain digit strings; medians may be
replaced by tokens such as ``-`` (too few cases), ``**`` or ``***`` (margin not
applicable), ``250,000+`` and ``2,500-`` (top and bottom codes) or ``N``.
Nothing here raises on bad text: invalid values become NULL or fail a
predicate, which keeps every expression inside whole-stage code generation
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``(?s)...(?!.)`` ends at the true end of the text; ``$`` also matches before a final line break.
COUNT_PATTERN = "(?s)^[0-9]+(?!.)"
DECIMAL_PATTERN = "(?s)^[0-9]+([.][0-9]+)?(?!.)"

# Income codes the survey uses at the ends of its range: top code, bottom code.
INCOME_TOP_CODE = "250,000+"
INCOME_TOP_VALUE = 250000
INCOME_BOTTOM_CODE = "2,500-"
# Whole-cell tokens that mean "no value".
SUPPRESSION_TOKENS = ("-", "**", "***", "*****", "N")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_count(c: str | Column) -> Column:
    """True for a non-empty string of ASCII digits; NULL for NULL input."""
    return col(c).rlike(COUNT_PATTERN)


def is_decimal(c: str | Column) -> Column:
    """True for ASCII digits optionally followed by a point and digits."""
    return col(c).rlike(DECIMAL_PATTERN)


def to_count(c: str | Column) -> Column:
    """The count as bigint, or NULL when the text is not a valid count."""
    return F.when(is_count(c), col(c).try_cast("bigint"))


def to_decimal(c: str | Column) -> Column:
    """The decimal text as double, or NULL when it is not one."""
    return F.when(is_decimal(c), col(c).try_cast("double"))


def valid_or_null(c: str | Column) -> Column:
    """True when the cell is NULL or a valid count (false for other text)."""
    return col(c).isNull() | F.coalesce(is_count(c), F.lit(False))


def valid(c: str | Column) -> Column:
    """True only for a valid count (false for NULL and other text)."""
    return F.coalesce(is_count(c), F.lit(False))


def decode_median_income(c: str | Column) -> Column:
    """Strict decoding: the top code becomes 250000, a valid count its number, else NULL."""
    c = col(c)
    return (F.when(c == F.lit(INCOME_TOP_CODE), F.lit(INCOME_TOP_VALUE).cast("bigint"))
            .otherwise(to_count(c)))


def lenient_income(c: str | Column) -> Column:
    """Lenient decoding: ``-`` is NULL, the top code 250000, commas removed, digits read."""
    c = col(c)
    decoded = F.when(c == F.lit(INCOME_TOP_CODE), F.lit(str(INCOME_TOP_VALUE))).otherwise(c)
    stripped = F.regexp_replace(decoded, ",", "")
    return F.when(c == F.lit("-"), F.lit(None).cast("double")).otherwise(
        to_count(stripped).cast("double"))


def lenient_margin(c: str | Column) -> Column:
    """Lenient margin: ``**`` and ``***`` are NULL, digits give the number, else NULL."""
    return to_count(c).cast("double")


def sentinels_to_null(c: str | Column, tokens=SUPPRESSION_TOKENS) -> Column:
    """Whole-cell suppression tokens become NULL; other text is kept."""
    c = col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def pad_id(c: str | Column, width: int) -> Column:
    """A numeric id as zero-padded text, NULL for NULL; longer ids are kept whole, never truncated."""
    number = col(c).cast("bigint")
    return F.when(number.isNotNull(), F.format_string(f"%0{width}d", number))


def share(part: str | Column, total: str | Column) -> Column:
    """part / total as double; NULL when the total is 0 or either side is NULL."""
    return F.try_divide(col(part).cast("double"), col(total).cast("double"))


def above(c: str | Column, cut: float) -> Column:
    """1 when the value is strictly above the cut, else 0 (also for NULL)."""
    return F.when(col(c) > F.lit(cut), F.lit(1)).otherwise(F.lit(0))


# The same checks as SQL text, for wide projections: one parsed expression per
# output column costs one call into the JVM instead of one per sub-expression.

def count_sql(c: str) -> str:
    """SQL: the cell as bigint when it is a valid count, else NULL."""
    return f"(CASE WHEN `{c}` RLIKE '{COUNT_PATTERN}' THEN try_cast(`{c}` AS BIGINT) END)"


def valid_sql(c: str) -> str:
    """SQL: true only for a valid count."""
    return f"coalesce(`{c}` RLIKE '{COUNT_PATTERN}', false)"


def valid_or_null_sql(c: str) -> str:
    """SQL: true for NULL or a valid count."""
    return f"(`{c}` IS NULL OR coalesce(`{c}` RLIKE '{COUNT_PATTERN}', false))"


def share_sql(part: str, total: str) -> str:
    """SQL: part / total as double, NULL for a zero or NULL total."""
    return f"try_divide(CAST({part} AS DOUBLE), CAST({total} AS DOUBLE))"
