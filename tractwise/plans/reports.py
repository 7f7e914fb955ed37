"""Summaries and audits of the feature table and the income/tier summary.

Each report is one aggregation pass (map-side partial aggregates, then a
shuffle of one row per group and task), a bounded top-k, or a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.values import above
from tractwise.operators.aggregates import null_profile as profile_nulls
from tractwise.operators.aggregates import pearson, value_counts
from tractwise.operators.ordering import lowest, page
from tractwise.plans.cohorts import cohort_names, membership
from tractwise.plans.features import HAS_BROADBAND_CUT, stored_features, label_broadband
from tractwise.plans.tiers import income_tier_summary

TIER = "pcat_10x1_mean"
COUNTY_WIDTH = 5

# Features whose correlation with the mean tier is reported.
CORRELATION_FEATURES = (
    "white_p", "african_american_p", "native_american_p", "asian_p",
    "hawaiian_pac_islander_p", "hispanic_latino_p", "income_median",
    "income_0_19k_p", "income_20_24k_p", "income_25_39k_p", "income_40_59k_p",
    "income_60k_plus_p",
)


def count_tiers(features: DataFrame) -> DataFrame:
    return value_counts(features, TIER)


def count_labels(labels: DataFrame) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("label"), F.col(c).alias("label_value"))
             for c in ("has_broadband", "tier_above_3")]
    return (labels.select(F.inline(F.array(*pairs)))
            .groupBy("label", "label_value").agg(F.count(F.lit(1)).alias("n")))


def size_cohorts(features: DataFrame) -> DataFrame:
    names = cohort_names()
    counts = features.agg(*[F.count_if(membership(features, n)).alias(n) for n in names])
    rows = [F.struct(F.lit(n).alias("cohort"), F.col(n).alias("n_rows"),
                     F.lit(len(features.columns)).alias("n_columns")) for n in names]
    return counts.select(F.inline(F.array(*rows)))


def tier_means_by_cohort(features: DataFrame) -> DataFrame:
    names = cohort_names()
    flag = above(TIER, HAS_BROADBAND_CUT)
    aggs = []
    for i, n in enumerate(names):
        member = membership(features, n)
        aggs += [F.count_if(member).alias(f"n{i}"),
                 F.avg(F.when(member, F.col(TIER))).alias(f"t{i}"),
                 F.avg(F.when(member, flag)).alias(f"b{i}")]
    stats = features.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("cohort"), F.col(f"n{i}").alias("n_rows"),
                     F.col(f"t{i}").cast("double").alias("mean_tier"),
                     F.col(f"b{i}").cast("double").alias("share_has_broadband"))
            for i, n in enumerate(names)]
    return stats.select(F.inline(F.array(*rows)))


def profile_counties(features: DataFrame) -> DataFrame:
    county = F.substring("blockgroup", 1, COUNTY_WIDTH)
    return features.groupBy(county.alias("county")).agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.avg("income_median").alias("mean_income_median"),
        F.avg(TIER).alias("mean_tier"),
        F.avg(above(TIER, HAS_BROADBAND_CUT)).alias("share_has_broadband"))


def correlate_counties(features: DataFrame) -> DataFrame:
    county = F.substring("blockgroup", 1, COUNTY_WIDTH)
    n, r = pearson("income_median", TIER)
    return features.groupBy(county.alias("county")).agg(n.alias("n"), r.alias("r"))


def correlate_with_tier(features: DataFrame, columns=CORRELATION_FEATURES) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        n, r = pearson(c, TIER)
        aggs += [n.alias(f"n{i}"), r.alias(f"r{i}")]
    stats = features.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"),
                     F.col(f"r{i}").alias("r")) for i, c in enumerate(columns)]
    return stats.select(F.inline(F.array(*rows)))


# Jobs of (spark, base_dir).

def tier_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block groups per distinct mean tier, in tier order."""
    return count_tiers(stored_features(spark, base_dir))


def label_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block groups per value of each broadband label."""
    return count_labels(label_broadband(stored_features(spark, base_dir)))


def cohort_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in each preset cohort (and in the whole table)."""
    return size_cohorts(stored_features(spark, base_dir))


def cohort_tier_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean tier and broadband share of each preset cohort."""
    return tier_means_by_cohort(stored_features(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, NULL and non-NULL counts of every feature-table column."""
    return profile_nulls(stored_features(spark, base_dir))


def lowest_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five lowest block groups of the income and tier summary."""
    return lowest(income_tier_summary(spark, base_dir), "blockgroup", 5)


def row_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows 11 to 20 of the feature table in key order."""
    return page(stored_features(spark, base_dir), "blockgroup", offset=10, count=10)


def county_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas, mean income, mean tier and broadband share per county."""
    return profile_counties(stored_features(spark, base_dir))


def county_tier_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of median income with the mean tier per county."""
    return correlate_counties(stored_features(spark, base_dir))


def tier_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of race, ethnicity and income columns with the mean tier."""
    return correlate_with_tier(stored_features(spark, base_dir))
