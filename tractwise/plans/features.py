"""The per-block-group feature table that the statistics and models read.

demographic profile + race and Hispanic shares  ⋈  tier roll-up  →  29 columns,
then trimmed to the 26 modelling columns.  Every input is one row per block
group, so the plan is a chain of one-to-one joins on ``blockgroup``.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.values import above, share
from tractwise.plans.profiles import (AGE_SHARE_COLUMNS, COARSE_SHARE_COLUMNS,
                                      RACE_COUNT_COLUMNS, demographic_profile_from)
from tractwise.plans.tiers import rollup_tiers, tier_records_from, write_tier_records
from tractwise.session import work_root
from tractwise.sources.tables import tables_state

RACE_SHARE_COLUMNS = tuple(f"{c}_p" for c in RACE_COUNT_COLUMNS)
TIER_STAT_COLUMNS = ("pcat_all_mean", "pcat_10x1_mean", "pcat_all_median", "pcat_10x1_median")

AREA_TIER_COLUMNS = ("blockgroup", *AGE_SHARE_COLUMNS, "pop_tot", "income_median",
                     *COARSE_SHARE_COLUMNS, "hispanic_latino", *RACE_SHARE_COLUMNS,
                     "hispanic_latino_p", *TIER_STAT_COLUMNS)

FEATURE_COLUMNS = ("blockgroup", *AGE_SHARE_COLUMNS, "pop_tot", "income_median",
                   *COARSE_SHARE_COLUMNS, *RACE_SHARE_COLUMNS, "hispanic_latino_p",
                   "pcat_10x1_mean", "pcat_10x1_median")

SOURCE_TABLES = ("acs_sex_age", "acs_race", "acs_median_income", "acs_income_brackets",
                 "acs_ethnicity", "crosswalk_responses", "tract_shapes", "tract_tiers")

# Cuts on the mean 10/1 Mbps tier used as broadband labels.
HAS_BROADBAND_CUT = 4.0
TIER_ABOVE_3_CUT = 3.0


def join_area_tiers(demographics: DataFrame, rollup: DataFrame) -> DataFrame:
    """Add race and Hispanic shares, drop the race counts, join the tier roll-up."""
    shares = [share(c, "pop_tot").alias(f"{c}_p") for c in RACE_COUNT_COLUMNS]
    with_shares = demographics.select(
        "*", *shares, share("hispanic_latino", "pop_tot").alias("hispanic_latino_p"))
    return with_shares.join(rollup, "blockgroup").select(*AREA_TIER_COLUMNS)


def area_tiers_from(spark: SparkSession, base_dir: str, records: DataFrame | None = None,
                    areas: DataFrame | None = None) -> DataFrame:
    records = records if records is not None else tier_records_from(spark, base_dir)
    return join_area_tiers(demographic_profile_from(spark, base_dir, areas), rollup_tiers(records))


def features_from(spark: SparkSession, base_dir: str, records: DataFrame | None = None,
                  areas: DataFrame | None = None) -> DataFrame:
    """The 26-column feature table as a lazy plan, for all areas or for those in ``areas``."""
    return area_tiers_from(spark, base_dir, records, areas).select(*FEATURE_COLUMNS)


def write_feature_table(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write tier records, then the feature table built on them; return the written table.

    The written tier records cut the lineage between the crosswalk stage and the
    survey stage, and the written table is what later jobs read.
    """
    records = write_tier_records(spark, base_dir, f"{out_dir}/tract_tier_crosswalk")
    features = features_from(spark, base_dir, records)
    features.write.mode("overwrite").parquet(f"{out_dir}/area_feature_table")
    return spark.read.parquet(f"{out_dir}/area_feature_table")


_written: set[str] = set()
_writing = Lock()


def stored_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written feature table of ``base_dir``, built by the first job that asks for it.

    The folder is named for the state of the source files, so jobs of one application
    share a table while its sources stay as they are, and any change leads to a new one.
    """
    out_dir = f"{work_root(spark)}/area_feature_table/{tables_state(spark, base_dir, SOURCE_TABLES)}"
    with _writing:
        if out_dir not in _written:
            write_feature_table(spark, base_dir, out_dir)
            _written.add(out_dir)
    return spark.read.parquet(f"{out_dir}/area_feature_table")


def label_broadband(features: DataFrame) -> DataFrame:
    """has_broadband (mean tier above 4) and tier_above_3, NULL means counting as 0."""
    return features.select(
        "blockgroup",
        above("pcat_10x1_mean", HAS_BROADBAND_CUT).alias("has_broadband"),
        above("pcat_10x1_mean", TIER_ABOVE_3_CUT).alias("tier_above_3"))


# Jobs of (spark, base_dir).

def area_tier_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demographic profile with race and Hispanic shares joined to tier statistics."""
    return area_tiers_from(spark, base_dir)


def area_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the feature table (and the tier records it rests on)."""
    return stored_features(spark, base_dir)


def broadband_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broadband labels per block group at the two cuts."""
    return label_broadband(stored_features(spark, base_dir))

