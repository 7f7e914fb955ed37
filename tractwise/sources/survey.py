"""Annotated survey extracts.

An extract has three geography columns (``geo_id``, ``geo_id2``,
``geo_display_label``) and then estimate/margin pairs ``hd01_vdNN`` and
``hd02_vdNN``.  The description row, marked by ``geo_id2 = 'Id2'``, may occur
once per delivered file, so it is found by its marker rather than by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "geo_id2"
DESCRIPTION_MARKER = "Id2"
GEO_COLUMNS = ("geo_id", "geo_id2", "geo_display_label")


def data_rows(extract: DataFrame) -> DataFrame:
    """Rows that carry data, as stored (repeats kept)."""
    return extract.where(F.col(KEY) != F.lit(DESCRIPTION_MARKER))


def description_rows(extract: DataFrame) -> DataFrame:
    """The description rows of an extract (one per delivered file)."""
    return extract.where(F.col(KEY) == F.lit(DESCRIPTION_MARKER))


def cell_columns(extract: DataFrame) -> list[str]:
    """Estimate and margin columns (``hd01_*``, ``hd02_*``) in stored order."""
    return [c for c in extract.columns if c.startswith("hd01_") or c.startswith("hd02_")]


def estimate_columns(extract: DataFrame) -> list[str]:
    """Estimate columns only; margins of error are dropped."""
    return [c for c in extract.columns if c.startswith("hd01_")]


def _least_and_greatest_row(extract: DataFrame) -> DataFrame:
    """Per area, the least and the greatest whole row (all columns but the id).

    The aggregation's partial step runs before the shuffle, so any number of
    copies of a row, or of rows of one area, leaves each task as two rows per
    area; the buffer per area is two rows however many versions exist.  The
    output is hash-partitioned by area, which the joins on the area reuse.
    """
    row = F.struct(*[c for c in extract.columns if c != KEY])
    return data_rows(extract).groupBy(KEY).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))


def consistent_rows(extract: DataFrame) -> DataFrame:
    """One row per area: exact repeats collapse, areas with conflicting rows drop out.

    The least and greatest rows of an area are equal exactly when all its
    stored rows are the same.
    """
    per_area = _least_and_greatest_row(extract)
    return (per_area.where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(KEY, "_lo.*").select(*extract.columns))


def conflicting_areas(extract: DataFrame) -> DataFrame:
    """Area ids that still have two different rows once exact repeats are merged."""
    per_area = _least_and_greatest_row(extract)
    return per_area.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(KEY)


def area_rows(extract: DataFrame) -> DataFrame:
    """Clean area rows with ``blockgroup`` = ``geo_id2`` as stored text (zeros kept)."""
    return consistent_rows(extract).withColumnRenamed(KEY, "blockgroup")


def cells_long(extract: DataFrame, source_table: str) -> DataFrame:
    """Unpivot clean area rows to one row per (area, cell): raw estimate and margin text."""
    rows = area_rows(extract)
    cells = sorted({c[len("hd01_"):] for c in cell_columns(extract)}
                   | {c[len("hd02_"):] for c in cell_columns(extract)})

    def part(prefix: str, cell: str) -> str:
        name = f"{prefix}_{cell}"
        return f"`{name}`" if name in extract.columns else "CAST(NULL AS STRING)"

    structs = ", ".join(f"named_struct('cell', '{cell}', 'estimate', {part('hd01', cell)}, "
                        f"'moe', {part('hd02', cell)})" for cell in cells)
    return rows.selectExpr(f"'{source_table}' AS source_table", "blockgroup",
                           f"inline(array({structs}))")
