"""Cohort tests, intervals, distributions and the tables behind their charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.stats import chi2_sf
from tractwise.functions.values import above
from tractwise.operators.aggregates import unpivot_measures
from tractwise.operators.density import kernel_density
from tractwise.operators.joins import pair_by_rank
from tractwise.operators.quantiles import approx_group_quantiles as sketch_quantiles
from tractwise.operators.quantiles import exact_group_quantiles
from tractwise.operators.regression import least_squares
from tractwise.operators.resample import bootstrap_mean_intervals
from tractwise.plans.cohorts import cohort
from tractwise.plans.features import HAS_BROADBAND_CUT, stored_features
from tractwise.plans.tiers import income_tier_summary
from tractwise.session import materialize

TIER = "pcat_10x1_mean"
Z95 = 1.96

DISTRIBUTION_MEASURES = ("income_median", "white_p", "african_american_p", "hispanic_latino_p")
LABEL_MEASURES = ("income_median", "hispanic_latino_p", "white_p", "african_american_p",
                  "male_20_29_p", "male_60_plus_p")
DENSITY_MEASURES = ("female_60_plus_p", "female_20_29_p")
SCATTER_MEASURES = ("male_60_plus_p", "male_20_29_p", "white_p", "hispanic_latino_p",
                    "african_american_p")
DRIVER_MEASURES = ("income_median", "white_p", "african_american_p", "hispanic_latino_p")
SUMMARY_COLUMNS = ("pcat_all", "pcat_10x1", "income_median", "income_moe")

# Preset paired tests: observed cohort, expected cohort, measure and row cap.
PAIRED_TESTS = {
    "income_hispanic": ("low_income_hispanic", "upper_income_hispanic", "tier", 73),
    "hispanic_white": ("low_income_hispanic", "low_income_white", "tier", 162),
    "broadband_binary": ("low_income_hispanic", "upper_income_hispanic", "has_broadband", 73),
}


def _measure(name: str) -> Column:
    return F.col(TIER) if name == "tier" else above(TIER, HAS_BROADBAND_CUT)


def paired_chi_square(features: DataFrame, observed: str, expected: str, measure: str,
                      cap: int) -> DataFrame:
    """Σ (o - e)² / e over rows of two cohorts paired in key order, with its tail probability.

    The statistic and p-value are NULL when a paired expected value is 0 or
    fewer than two pairs exist.  Pairing unrelated areas makes this a
    descriptive figure; ``cohort_association`` is the test of independence.
    """
    m = _measure(measure)
    obs = cohort(features, observed).select("blockgroup", m.alias("m"))
    exp = cohort(features, expected).select("blockgroup", m.alias("m"))
    pairs = pair_by_rank(obs, exp, "blockgroup", cap).select(
        F.col("l_m").alias("_o"), F.col("r_m").alias("_e"))
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("_e") == 0).alias("_zeros"),
        F.sum(F.try_divide((F.col("_o") - F.col("_e")) ** 2, F.col("_e"))).alias("_stat"))
    statistic = F.when((F.col("_zeros") == 0) & (F.col("n_pairs") >= 2),
                       F.col("_stat").cast("double"))
    out = stats.select("n_pairs", statistic.alias("statistic"),
                       (F.col("n_pairs") - 1).alias("dof"))
    return out.select("n_pairs", "statistic", "dof",
                      F.when(F.col("statistic").isNotNull(),
                             chi2_sf(F.col("statistic"), F.col("dof"))).alias("p_value"))


def cohort_association(features: DataFrame, first: str, second: str) -> DataFrame:
    """Pearson chi-square test of independence of cohort and broadband (2 x 2, 1 dof)."""
    outcome = above(TIER, HAS_BROADBAND_CUT) == 1
    a = cohort(features, first).select(F.lit(0).alias("_c"), outcome.alias("_y"))
    b = cohort(features, second).select(F.lit(1).alias("_c"), outcome.alias("_y"))
    cells = a.unionByName(b).agg(
        F.count_if((F.col("_c") == 0) & ~F.col("_y")).alias("a0"),
        F.count_if((F.col("_c") == 0) & F.col("_y")).alias("a1"),
        F.count_if((F.col("_c") == 1) & ~F.col("_y")).alias("b0"),
        F.count_if((F.col("_c") == 1) & F.col("_y")).alias("b1"))
    n = F.col("a0") + F.col("a1") + F.col("b0") + F.col("b1")
    rows = {"a": F.col("a0") + F.col("a1"), "b": F.col("b0") + F.col("b1")}
    cols = {"0": F.col("a0") + F.col("b0"), "1": F.col("a1") + F.col("b1")}
    terms, zero = [], F.lit(False)
    for r, rt in rows.items():
        for c, ct in cols.items():
            expected = F.try_divide(rt.cast("double") * ct, n)
            zero = zero | (expected == 0) | expected.isNull()
            terms.append(F.try_divide((F.col(f"{r}{c}") - expected) ** 2, expected))
    statistic = F.when(~zero, terms[0] + terms[1] + terms[2] + terms[3])
    out = cells.select(n.alias("n"), statistic.alias("statistic"), F.lit(1).cast("bigint").alias("dof"))
    return out.select("n", "statistic", "dof",
                      F.when(F.col("statistic").isNotNull(),
                             chi2_sf(F.col("statistic"), F.col("dof"))).alias("p_value"))


def mean_intervals(features: DataFrame, value: str = "income_median") -> DataFrame:
    """Mean per tier with a normal 95% interval; bounds NULL for a single row."""
    grouped = features.where(F.col(TIER).isNotNull()).groupBy(TIER).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_income"),
        F.stddev_samp(value).alias("_s"))
    half = F.lit(Z95) * F.col("_s") / F.sqrt(F.col("n"))
    return grouped.select(TIER, "n", "mean_income",
                          F.when(F.col("n") > 1, F.col("mean_income") - half).alias("lower"),
                          F.when(F.col("n") > 1, F.col("mean_income") + half).alias("upper"))


def bootstrap_intervals(features: DataFrame, value: str = "income_median",
                        replicates: int = 1000, seed: int = 123) -> DataFrame:
    rows = features.where(F.col(TIER).isNotNull())
    return bootstrap_mean_intervals(rows, TIER, value, replicates, seed) \
        .withColumnRenamed("mean", "mean_income")


def tier_densities(features: DataFrame, measures=DENSITY_MEASURES) -> DataFrame:
    long = unpivot_measures(features.where(F.col(TIER).isNotNull()), [TIER], list(measures))
    return kernel_density(long, ["measure", TIER]).select("measure", TIER, "k", "x", "density")


def tier_distributions(features: DataFrame, measures=DISTRIBUTION_MEASURES) -> DataFrame:
    long = unpivot_measures(features.where(F.col(TIER).isNotNull()), [TIER], list(measures))
    return exact_group_quantiles(long, ["measure", TIER], "value").select(
        "measure", TIER, "n", "min", "q1", "median", "q3", "max")


def label_distributions(features: DataFrame, measures=LABEL_MEASURES) -> DataFrame:
    labelled = features.withColumn("has_broadband", above(TIER, HAS_BROADBAND_CUT))
    long = unpivot_measures(labelled, ["has_broadband"], list(measures))
    return exact_group_quantiles(long, ["measure", "has_broadband"], "value").select(
        "measure", "has_broadband", "n", "min", "q1", "median", "q3", "max")


def tier_sketch_quantiles(features: DataFrame, measures=DISTRIBUTION_MEASURES) -> DataFrame:
    long = unpivot_measures(features.where(F.col(TIER).isNotNull()), [TIER], list(measures))
    return sketch_quantiles(long, ["measure", TIER], "value").select(
        "measure", TIER, "n", "min", "q1", "median", "q3", "max")


def share_income_grid(features: DataFrame, measures=SCATTER_MEASURES) -> DataFrame:
    """Count and mean tier per (measure, share bin of 0.05, income bin of 10000)."""
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("_x"))
             for m in measures]
    long = features.select("income_median", TIER, F.inline(F.array(*pairs)))
    long = long.where(F.col("_x").isNotNull() & F.col("income_median").isNotNull())
    x_bin = F.when(F.col("_x") == 1, F.lit(19)).otherwise(F.floor(F.col("_x") * 20)).cast("int")
    y_bin = F.floor(F.col("income_median") / F.lit(10000)).cast("bigint")
    return long.groupBy("measure", x_bin.alias("x_bin"), y_bin.alias("y_bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(TIER).alias("mean_tier"))


def equal_width_pairs(df: DataFrame, columns=SUMMARY_COLUMNS, bins: int = 10) -> DataFrame:
    """Joint counts of 10-bin equal-width histograms for every ordered column pair."""
    df = materialize(df.select(*columns))
    binned = []
    for c in columns:
        lo = df.select(F.min(F.col(c).cast("double"))).scalar()
        hi = df.select(F.max(F.col(c).cast("double"))).scalar()
        v = F.col(c).cast("double")
        b = (F.when(v.isNull(), F.lit(None))
             .when(hi == lo, F.lit(0))
             .when(v == hi, F.lit(bins - 1))
             .otherwise(F.least(F.lit(bins - 1), F.floor(F.lit(bins) * (v - lo) / (hi - lo)))))
        binned.append(b.cast("int").alias(f"_b_{c}"))
    with_bins = df.select(*binned)
    pairs = [F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"),
                      F.col(f"_b_{x}").alias("bin_x"), F.col(f"_b_{y}").alias("bin_y"))
             for i, x in enumerate(columns) for y in columns[i:]]
    return (with_bins.select(F.inline(F.array(*pairs)))
            .where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
            .groupBy("col_x", "col_y", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("n")))


def regress_tier(features: DataFrame) -> DataFrame:
    """Mean tier regressed on income and race shares together: a coefficient and its error per term."""
    n, coefficients, errors = least_squares(features, TIER, list(DRIVER_MEASURES))
    return features.sparkSession.createDataFrame(
        [(term, c, e, n) for term, c, e in zip(("intercept", *DRIVER_MEASURES), coefficients, errors)],
        "term string, coefficient double, std_error double, n_areas long")


# Jobs of (spark, base_dir).

def _paired(spark: SparkSession, base_dir: str, test: str) -> DataFrame:
    observed, expected, measure, cap = PAIRED_TESTS[test]
    return paired_chi_square(stored_features(spark, base_dir), observed, expected, measure, cap)


def chi_square_income_hispanic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired chi-square of mean tiers: low- vs upper-income mostly Hispanic areas."""
    return _paired(spark, base_dir, "income_hispanic")


def chi_square_hispanic_white(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired chi-square of mean tiers: low-income mostly Hispanic vs mostly White areas."""
    return _paired(spark, base_dir, "hispanic_white")


def chi_square_broadband_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired chi-square of the broadband label: low- vs upper-income mostly Hispanic areas."""
    return _paired(spark, base_dir, "broadband_binary")


def cohort_independence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independence of broadband and low- vs upper-income mostly Hispanic cohort."""
    return cohort_association(stored_features(spark, base_dir), "low_income_hispanic",
                              "upper_income_hispanic")


def group_mean_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean median income per mean tier with a normal 95% interval."""
    return mean_intervals(stored_features(spark, base_dir))


def bootstrap_mean_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean median income per mean tier with a 95% bootstrap interval."""
    return bootstrap_intervals(stored_features(spark, base_dir))


def group_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel densities of two age shares per mean tier."""
    return tier_densities(stored_features(spark, base_dir))


def group_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact five-number summaries of income and race shares per mean tier."""
    return tier_distributions(stored_features(spark, base_dir))


def approx_group_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based quartiles of income and race shares per mean tier."""
    return tier_sketch_quantiles(stored_features(spark, base_dir))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact five-number summaries per broadband label."""
    return label_distributions(stored_features(spark, base_dir))


def binned_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block-group counts and mean tier on a share x income grid."""
    return share_income_grid(stored_features(spark, base_dir))


def pair_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histograms and pairwise joint counts of the income and tier summary."""
    return equal_width_pairs(income_tier_summary(spark, base_dir))


def tier_driver_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """How income and race shares each relate to the mean tier while the others are held fixed."""
    return regress_tier(stored_features(spark, base_dir))
