"""The delivered subject tables side by side, what changed in them, and how they go with broadband.

The subject tables have thousands of columns between them, and files gain and lose
some from one delivery to the next.  So figures are handled as rows of (tract, name, value),
whose names come from the files, and only the written wide table turns names into columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.values import INCOME_TOP_CODE, INCOME_TOP_VALUE, pad_id
from tractwise.operators.aggregates import pearson
from tractwise.plans.deliveries import (cells_as_columns, latest_records, latest_usable, parse_records, subject_cells,
                                        usable_deliveries, write_records)
from tractwise.session import new_run_dir
from tractwise.sources.crosswalk import TRACT_WIDTH
from tractwise.sources.tables import read_table

ESTIMATE = "_EST_"


def tract_figures(cells: DataFrame) -> DataFrame:
    """Per tract and figure its least and greatest text; the figure is sound where both are equal.

    Repeated records and files merge before the shuffle, so a tract that is listed over and over
    costs each task one row per figure.
    """
    name = F.concat_ws("_", "subject", "column_name")
    return (cells.where("geo_id2 <> ''").groupBy("geo_id2", name.alias("name"))
            .agg(F.min("value").alias("least"), F.max("value").alias("greatest")))


def align_tracts(figures: DataFrame) -> DataFrame:
    """One row per tract with its sound figures as ``cells``, sorted by name."""
    cell = F.when(F.col("least") == F.col("greatest"), F.struct("name", F.col("least").alias("value")))
    return figures.groupBy("geo_id2").agg(F.sort_array(F.collect_list(cell)).alias("cells"))


def write_subject_tracts(files: DataFrame, out_dir: str) -> DataFrame:
    """Write the aligned subject tables under ``out_dir`` and return them with figures as a list.

    * ``conflicting_figures``: geo_id2, name and two of the texts that a tract has for one figure;
    * ``tracts``: geo_id2 and ``cells``, which is returned;
    * ``wide_tracts``: geo_id2 and one column per figure that any tract has.
    """
    spark = files.sparkSession
    tract_figures(subject_cells(latest_records(files, out_dir))).write.mode("overwrite").parquet(f"{out_dir}/figures")
    figures = spark.read.parquet(f"{out_dir}/figures")
    figures.where("least <> greatest").write.mode("overwrite").parquet(f"{out_dir}/conflicting_figures")
    align_tracts(figures).write.mode("overwrite").parquet(f"{out_dir}/tracts")
    tracts = spark.read.parquet(f"{out_dir}/tracts")
    # As many names as the wide table has columns.
    names = [row.name for row in figures.where("least = greatest").select("name").distinct().orderBy("name").collect()]
    wide = tracts.select("geo_id2", cells_as_columns(F.map_from_entries("cells"), names).alias("r")) if names else tracts.select("geo_id2")
    wide.select("geo_id2", *(["r.*"] if names else [])).write.mode("overwrite").parquet(f"{out_dir}/wide_tracts")
    return tracts


def estimate_value(text: str | Column) -> Column:
    """The number an estimate's text stands for, the top income code included; NULL for other text."""
    text = F.col(text) if isinstance(text, str) else text
    number = F.when(text.rlike("(?s)^-?[0-9]+([.][0-9]+)?(?!.)"), text.try_cast("double"))
    return F.when(text == INCOME_TOP_CODE, F.lit(float(INCOME_TOP_VALUE))).otherwise(number)


def tract_tier_means(tiers: DataFrame) -> DataFrame:
    """Mean 10/1 Mbps tier per tract over all its records that have one."""
    return (tiers.where("pcat_10x1 IS NOT NULL").groupBy(pad_id("tractcode", TRACT_WIDTH).alias("tract"))
            .agg(F.avg("pcat_10x1").alias("tier")))


def screen_estimates(tracts: DataFrame, tiers: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Per estimate: its description, and n and r of its correlation with the tract's tier."""
    measures = (tracts.join(tract_tier_means(tiers), F.col("geo_id2") == F.col("tract"), "left")
                .select("tier", F.inline("cells")).where(F.contains("name", F.lit(ESTIMATE)))
                .select(F.col("name").alias("measure"), "tier", estimate_value("value").alias("value")))
    n, r = pearson("value", "tier")
    described = (subject_cells(descriptions).groupBy(F.concat_ws("_", "subject", "column_name").alias("measure"))
                 .agg(F.min("value").alias("description")))
    return (measures.groupBy("measure").agg(n.alias("n"), r.alias("r")).join(described, "measure", "left")
            .select("measure", "description", "n", "r"))


def delivery_steps(usable: DataFrame) -> DataFrame:
    """Redelivered files: file_id, the delivery it is compared as (``step``), and whether it is the later one there."""
    order = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
    own = usable.select("file_id", F.lag("file_id").over(order).alias("before"), F.lead("file_id").over(order).alias("after"))
    steps = F.array(F.struct(F.when(F.col("before").isNotNull(), F.col("file_id")).alias("step"), F.lit(True).alias("later")),
                    F.struct(F.col("after").alias("step"), F.lit(False).alias("later")))
    return own.select("file_id", F.inline(steps)).where("step IS NOT NULL")


def revised_figures(records: DataFrame, steps: DataFrame) -> DataFrame:
    """Figures whose text differs between a delivery and the one before it.

    A figure is left out where one delivery has two texts for it; one that a delivery lacks is NULL there.
    """
    cells = (records.join(steps, "file_id").select("step", "later", "geo_id2", "subject", "cells")
             .transform(lambda r: subject_cells(r, "step", "later")).where("geo_id2 <> ''"))
    sides = []
    for side, mine in (("new", F.col("later")), ("old", ~F.col("later"))):
        value = F.when(mine, F.col("value"))
        sides += [F.min(value).alias(f"{side}_value"), F.max(value).alias(f"{side}_greatest"),
                  (F.count_if(mine) - F.count(value)).alias(f"{side}_empty")]
    single = " AND ".join(f"({s}_value IS NULL OR ({s}_value = {s}_greatest AND {s}_empty = 0))" for s in ("old", "new"))
    return (cells.groupBy("step", "geo_id2", "column_name").agg(*sides).where(single).where("NOT old_value <=> new_value")
            .select(F.col("step").alias("file_id"), "geo_id2", "column_name", "old_value", "new_value"))


# Jobs of (spark, base_dir).

def subject_tract_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align all delivered subject tables: one row per tract with all its figures."""
    return write_subject_tracts(read_table(spark, base_dir, "delivered_files"), new_run_dir(spark, "subject_tract_table"))


def subject_tier_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly every estimate of the subject tables goes with the broadband tier."""
    files, out_dir = read_table(spark, base_dir, "delivered_files"), new_run_dir(spark, "subject_tier_screen")
    tracts = align_tracts(tract_figures(subject_cells(latest_records(files, out_dir))))
    usable = spark.read.parquet(f"{out_dir}/findings").where("reason IS NULL")
    described = parse_records(files.join(latest_usable(usable), "file_id"), descriptions=True)
    return screen_estimates(tracts, read_table(spark, base_dir, "tract_tiers"), described)


def subject_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures that changed when a subject file was delivered again."""
    files, out_dir = read_table(spark, base_dir, "delivered_files"), new_run_dir(spark, "subject_revisions")
    steps = delivery_steps(usable_deliveries(files, out_dir))
    again = files.join(steps.select("file_id").distinct(), "file_id", "left_semi")
    return revised_figures(write_records(again, out_dir), steps)
