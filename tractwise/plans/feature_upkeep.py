"""Keep a stored feature table up to date without building it anew, and tell what it lacks.

A stored table is a folder of versions.  Version 0 is a full build.  Each refresh adds a
version that holds only the areas whose crosswalk pages changed, and marks those that
have left the table; an area's latest version counts.  Writing a version again replaces it, so a
refresh that was stopped can simply be run again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.plans.features import FEATURE_COLUMNS, SOURCE_TABLES, features_from
from tractwise.plans.profiles import (age_sex_shares, clean_median_income, coarse_income_shares, ethnicity_counts,
                                      race_counts)
from tractwise.plans.tiers import rollup_tiers, tier_records, tier_records_from
from tractwise.session import new_run_dir
from tractwise.sources.crosswalk import latest_pages, listed_rows
from tractwise.sources.survey import KEY, data_rows
from tractwise.sources.tables import read_table

REFRESH_SINCE = datetime(2018, 9, 1, tzinfo=timezone.utc)
_PAGE = ["county", "page_no"]


def build_features(spark: SparkSession, base_dir: str, responses: DataFrame, areas: DataFrame | None = None) -> DataFrame:
    """Feature rows by the given crosswalk responses, for all areas or for those in ``areas``."""
    records = tier_records(responses, read_table(spark, base_dir, "tract_shapes"), read_table(spark, base_dir, "tract_tiers"), areas)
    return features_from(spark, base_dir, records, areas)


def write_version(rows: DataFrame, path: str, version: int) -> None:
    """Write rows as one version; a row without ``blockgroup`` features is marked by ``present`` = false."""
    rows.write.mode("overwrite").parquet(f"{path}/version={version}")


def current_features(spark: SparkSession, path: str) -> DataFrame:
    """The stored table as of its latest version."""
    versions = spark.read.parquet(path)
    latest = versions.groupBy("blockgroup").agg(F.max_by(F.struct("present", *FEATURE_COLUMNS), "version").alias("row"))
    return latest.select("row.*").where("present").drop("present")


def touched_areas(before: DataFrame, added: DataFrame) -> DataFrame:
    """Block groups on pages whose chosen rows differ once the added responses count."""
    pages = added.select(*_PAGE).distinct()
    old = latest_pages(before.join(pages, _PAGE, "left_semi"))
    new = latest_pages(before.join(pages, _PAGE, "left_semi").unionByName(added))
    changed = new.join(old.withColumnRenamed("rows", "old_rows"), _PAGE, "left").where("NOT rows <=> old_rows")
    both = changed.select("rows").unionByName(changed.select(F.col("old_rows").alias("rows")))
    return listed_rows(both).select("blockgroup").where("blockgroup IS NOT NULL").distinct()


def refresh_features(spark: SparkSession, base_dir: str, before: DataFrame, added: DataFrame, path: str, version: int) -> DataFrame:
    """Add a version for newly arrived responses and return (blockgroup, change) of the rows that differ.

    ``path`` holds the table as built from the responses ``before``.
    """
    touched_areas(before, added).write.mode("overwrite").parquet(f"{path}-touched/version={version}")
    touched = spark.read.parquet(f"{path}-touched/version={version}")
    old = current_features(spark, path).join(touched, "blockgroup", "left_semi").select("blockgroup", F.struct(*FEATURE_COLUMNS).alias("old"))
    new = build_features(spark, base_dir, before.unionByName(added), touched).select("blockgroup", F.struct(*FEATURE_COLUMNS).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = old.join(new, "blockgroup", "full").where("NOT old <=> new").withColumn("change", change)
    values = [F.col(f"new.{c}").alias(c) for c in FEATURE_COLUMNS if c != "blockgroup"]
    write_version(differing.select("blockgroup", *values, F.col("new").isNotNull().alias("present"), "change"), path, version)
    return spark.read.parquet(f"{path}/version={version}").select("blockgroup", "change")


def feature_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surveyed block groups that the feature table lacks, with a flag for each reason.

    One grouping by block group over all sources: an area is in the table exactly if every source has it and
    the race and ethnicity totals agree.
    """
    extracts = {name: read_table(spark, base_dir, name) for name in SOURCE_TABLES if name.startswith("acs_")}
    sources = {
        "no_age_sex": age_sex_shares(extracts["acs_sex_age"]), "no_race": race_counts(extracts["acs_race"]),
        "no_income_median": clean_median_income(extracts["acs_median_income"]),
        "no_income_shares": coarse_income_shares(extracts["acs_income_brackets"]),
        "no_ethnicity": ethnicity_counts(extracts["acs_ethnicity"]), "no_tier": rollup_tiers(tier_records_from(spark, base_dir)),
    }
    total = lambda rows: F.col("pop_tot") if "pop_tot" in rows.columns else F.lit(None).cast("long")
    found = None
    for name, rows in [("surveyed", data_rows(rows).withColumnRenamed(KEY, "blockgroup")) for rows in extracts.values()] + list(sources.items()):
        part = rows.select("blockgroup", F.lit(name).alias("source"), total(rows).alias("total"))
        found = part if found is None else found.unionByName(part)
    totals = [F.max(F.when(F.col("source") == name, F.col("total"))) for name in ("no_race", "no_ethnicity")]
    areas = found.groupBy("blockgroup").agg(
        F.bool_or(F.col("source") == "surveyed").alias("surveyed"), *[(~F.bool_or(F.col("source") == name)).alias(name) for name in sources],
        F.coalesce(totals[0] != totals[1], F.lit(False)).alias("totals_differ"))
    flags = [*list(sources)[:5], "totals_differ", "no_tier"]
    return areas.where("surveyed").where(" OR ".join(flags)).select("blockgroup", *flags)


# Jobs of (spark, base_dir).

def feature_table_refresh(spark: SparkSession, base_dir: str, since: datetime = REFRESH_SINCE) -> DataFrame:
    """Store the feature table as it was before ``since``, refresh it by later crosswalk responses, and list what changed."""
    responses = read_table(spark, base_dir, "crosswalk_responses")
    path = f"{new_run_dir(spark, 'feature_table_refresh')}/features"
    before, added = responses.where(F.col("fetched_at") < F.lit(since)), responses.where(F.col("fetched_at") >= F.lit(since))
    write_version(build_features(spark, base_dir, before).withColumn("present", F.lit(True)), path, 0)
    return refresh_features(spark, base_dir, before, added, path, 1)


def feature_table_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sources are to blame for each surveyed block group that the feature table lacks."""
    return feature_gaps(spark, base_dir)
