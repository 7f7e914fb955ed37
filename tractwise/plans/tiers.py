"""Broadband tier records per block group and their roll-ups.

Tiers are published per tract.  The crosswalk carries them down to block
groups: crosswalk rows (tract, block group) join tract shapes on the tract id
and tract tiers on the zero-padded tract code.  All three inputs are keyed by
tract, so both joins share one hash partitioning of the tract key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.values import lenient_income, lenient_margin
from tractwise.session import new_run_dir
from tractwise.sources.crosswalk import (TRACT_WIDTH, latest_pages, listed_rows,
                                         rejected_responses)
from tractwise.functions.values import pad_id
from tractwise.sources.files import csv_lines, deliver_csv
from tractwise.sources.survey import area_rows
from tractwise.sources.tables import read_table

TIER_RECORD_COLUMNS = ("tract", "blockgroup", "shape_part", "aland", "awater",
                       "pcat_all", "pcat_10x1")


def tier_records(responses: DataFrame, shapes: DataFrame, tiers: DataFrame, areas: DataFrame | None = None) -> DataFrame:
    """One row per crosswalk row x shape row x tier row of the same tract (repeats multiply).

    ``areas`` (blockgroup) limits the records to some block groups.
    """
    crosswalk = listed_rows(latest_pages(responses))
    if areas is not None:
        crosswalk = crosswalk.join(areas, "blockgroup", "left_semi")
    shape_rows = shapes.select(F.col("geoid").alias("tract"), "shape_part", "aland", "awater")
    tier_rows = tiers.select(pad_id("tractcode", TRACT_WIDTH).alias("tract"),
                             "pcat_all", "pcat_10x1")
    return (crosswalk.join(shape_rows, "tract").join(tier_rows, "tract")
            .select(*TIER_RECORD_COLUMNS))


def tier_records_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return tier_records(read_table(spark, base_dir, "crosswalk_responses"),
                        read_table(spark, base_dir, "tract_shapes"),
                        read_table(spark, base_dir, "tract_tiers"))


def write_tier_records(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write tier records to ``out_dir/tier_records`` and set-aside responses to
    ``out_dir/rejected_responses``; return the written tier records."""
    responses = read_table(spark, base_dir, "crosswalk_responses")
    rejected_responses(responses).write.mode("overwrite").parquet(f"{out_dir}/rejected_responses")
    records = tier_records(responses, read_table(spark, base_dir, "tract_shapes"),
                           read_table(spark, base_dir, "tract_tiers"))
    records.write.mode("overwrite").parquet(f"{out_dir}/tier_records")
    return spark.read.parquet(f"{out_dir}/tier_records")


def rollup_tiers(records: DataFrame) -> DataFrame:
    """Mean and exact median of each tier per block group, over non-NULL values.

    The exact median keeps a count per distinct value in each group's buffer;
    tiers take six values, so the buffer is bounded however large a group is.
    """
    return records.groupBy("blockgroup").agg(
        F.avg("pcat_all").alias("pcat_all_mean"),
        F.avg("pcat_10x1").alias("pcat_10x1_mean"),
        F.median("pcat_all").cast("double").alias("pcat_all_median"),
        F.median("pcat_10x1").cast("double").alias("pcat_10x1_median"),
    )


def summarize_income_tiers(records: DataFrame, median_income_extract: DataFrame) -> DataFrame:
    """Average tiers, leniently cleaned median income and its margin per block group."""
    income = area_rows(median_income_extract).select(
        "blockgroup", lenient_income("hd01_vd01").alias("income_median"),
        lenient_margin("hd02_vd01").alias("income_moe"))
    joined = records.select("blockgroup", "pcat_all", "pcat_10x1").join(income, "blockgroup")
    return joined.groupBy("blockgroup").agg(
        F.avg("pcat_all").alias("pcat_all"),
        F.avg("pcat_10x1").alias("pcat_10x1"),
        F.avg("income_median").alias("income_median"),
        F.avg("income_moe").alias("income_moe"),
    )


def tier_gaps(responses: DataFrame, shapes: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per county: listed block groups, and how many lack a shape row, a tier row or either.

    These block groups drop out of the tier records (inner joins), so the
    counts show where the feature table will be thin before any model runs.
    """
    listed = listed_rows(latest_pages(responses)).distinct()
    shape_tracts = shapes.select(F.col("geoid").alias("tract")).distinct() \
        .withColumn("_shape", F.lit(True))
    tier_tracts = tiers.select(pad_id("tractcode", TRACT_WIDTH).alias("tract")).distinct() \
        .withColumn("_tier", F.lit(True))
    flagged = listed.join(shape_tracts, "tract", "left").join(tier_tracts, "tract", "left")
    no_shape, no_tier = F.col("_shape").isNull(), F.col("_tier").isNull()
    return flagged.groupBy(F.substring("blockgroup", 1, 5).alias("county")).agg(
        F.count(F.lit(1)).alias("n_blockgroups"),
        F.count_if(no_shape).alias("n_without_shape"),
        F.count_if(no_tier).alias("n_without_tier"),
        F.count_if(no_shape | no_tier).alias("n_without_tier_record"))


def deliver_records(records: DataFrame, path: str) -> DataFrame:
    """Write tier records as CSV by county, and count lines and bytes per county in the written files."""
    county = F.substring("blockgroup", 1, 5)
    deliver_csv(records.select(*TIER_RECORD_COLUMNS), path, county=county)
    lines = csv_lines(records.sparkSession, path, list(TIER_RECORD_COLUMNS))
    named = F.substring(F.split_part("value", F.lit(","), F.lit(2)), 1, 5)
    return lines.groupBy(F.nullif(named, F.lit("")).alias("county")).agg(
        F.count("*").alias("n_records"), F.sum(F.octet_length("value") + 1).alias("n_bytes"))


# Jobs of (spark, base_dir).

def tract_tier_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the block-group tier records, write them as a table, and return that table."""
    return write_tier_records(spark, base_dir, new_run_dir(spark, "tract_tier_crosswalk"))


def tier_records_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver the tier records as CSV files by county, with counts taken from the files."""
    return deliver_records(tier_records_from(spark, base_dir), f"{new_run_dir(spark, 'tier_records_delivery')}/tier_records")


def crosswalk_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (tract, blockgroup) pairs of the chosen crosswalk pages, with listing counts.

    Responses set aside (error bodies, no rows array, unparseable) are written
    by id and reason to a ``rejected_responses`` table of the run.
    """
    responses = read_table(spark, base_dir, "crosswalk_responses")
    out_dir = new_run_dir(spark, "crosswalk_rows")
    rejected_responses(responses).write.mode("overwrite").parquet(f"{out_dir}/rejected_responses")
    listed = listed_rows(latest_pages(responses))
    return listed.groupBy("tract", "blockgroup").agg(F.count("*").alias("n_listed"))


def tier_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median tiers per block group."""
    return rollup_tiers(tier_records_from(spark, base_dir))


def income_tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean tiers, median income and its margin per block group."""
    return summarize_income_tiers(tier_records_from(spark, base_dir),
                                  read_table(spark, base_dir, "acs_median_income"))


def tier_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per county, crosswalk block groups that will lack tier records, and why."""
    return tier_gaps(read_table(spark, base_dir, "crosswalk_responses"),
                     read_table(spark, base_dir, "tract_shapes"),
                     read_table(spark, base_dir, "tract_tiers"))


def crosswalk_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored crosswalk responses that cannot be used, with the reason."""
    return rejected_responses(read_table(spark, base_dir, "crosswalk_responses")).select("response_id", "reason")
