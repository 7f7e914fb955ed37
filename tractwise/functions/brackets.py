"""Short names for income brackets, derived from the extract's descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Description text like "$10,000 to $14,999": the two leading digit runs.
BRACKET_PATTERN = r"\$([0-9]+),000 to \$([0-9]+)"
# Cells with fixed names: the total and the two open-ended brackets.
FIXED_LABELS = {"hd01_vd01": "pop_tot", "hd01_vd02": "lessthan_10k",
                "hd01_vd17": "greaterthan_200k"}


def bracket_label(column_name: Column, description: Column) -> Column:
    """``<a>k-<b>k`` from a bracket description, the fixed names, or NULL."""
    low = F.regexp_extract(description, BRACKET_PATTERN, 1)
    high = F.regexp_extract(description, BRACKET_PATTERN, 2)
    derived = F.when(low != "", F.concat(low, F.lit("k-"), high, F.lit("k")))
    expr = derived
    for name, label in FIXED_LABELS.items():
        expr = F.when(column_name == F.lit(name), F.lit(label)).otherwise(expr)
    return expr
