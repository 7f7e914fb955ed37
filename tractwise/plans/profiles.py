"""Survey extracts turned into typed per-area profiles.

Each profile starts from the clean area rows of one extract (description rows
dropped, exact repeats merged, areas with conflicting rows removed) and is a
single projection and filter over them, so a profile costs one scan and one
shuffle keyed by area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.values import (count_sql, decode_median_income, is_decimal,
                                        share_sql, to_decimal, valid_or_null_sql, valid_sql)
from tractwise.sources.survey import KEY, area_rows
from tractwise.sources.tables import read_table

MIN_HOUSEHOLDS = 99

# Household income bracket cells hd01_vd02 .. hd01_vd17, in bracket order, with
# the short names used for their shares.
FINE_INCOME_BRACKETS = (
    ("vd02", "inc_lt_10k"), ("vd03", "inc_10_14k"), ("vd04", "inc_15_19k"),
    ("vd05", "inc_20_24k"), ("vd06", "inc_25_29k"), ("vd07", "inc_30_34k"),
    ("vd08", "inc_35_39k"), ("vd09", "inc_40_44k"), ("vd10", "inc_45_49k"),
    ("vd11", "inc_50_59k"), ("vd12", "inc_60_74k"), ("vd13", "inc_75_99k"),
    ("vd14", "inc_100_124k"), ("vd15", "inc_125_149k"), ("vd16", "inc_150_199k"),
    ("vd17", "inc_200k_plus"),
)
FINE_SHARE_COLUMNS = tuple(f"{name}_p" for _, name in FINE_INCOME_BRACKETS)

# Coarse income bins.  The last two bins are cut at
# 60k (the brackets 40-59k and 60k and over), so they are named for that cut.
COARSE_INCOME_BINS = (
    ("income_0_19k", ("vd02", "vd03", "vd04")),
    ("income_20_24k", ("vd05",)),
    ("income_25_39k", ("vd06", "vd07", "vd08")),
    ("income_40_59k", ("vd09", "vd10", "vd11")),
    ("income_60k_plus", ("vd12", "vd13", "vd14", "vd15", "vd16", "vd17")),
)
COARSE_SHARE_COLUMNS = tuple(f"{name}_p" for name, _ in COARSE_INCOME_BINS)

# Race cells kept in the profile, and the total population cell.
RACE_CELLS = (
    ("white", "vd02"), ("african_american", "vd03"), ("native_american", "vd04"),
    ("asian", "vd05"), ("hawaiian_pac_islander", "vd06"),
)
RACE_COUNT_COLUMNS = tuple(name for name, _ in RACE_CELLS)

# Sex-by-age bins as inclusive ranges of cell numbers: males 03-25, females 27-49.
AGE_BINS = (("0_19", 3, 7), ("20_29", 8, 11), ("30_44", 12, 14), ("45_59", 15, 17),
            ("60_plus", 18, 25))
FEMALE_OFFSET = 24
AGE_SHARE_COLUMNS = tuple(
    [f"male_{b}_p" for b, _, _ in AGE_BINS] + [f"female_{b}_p" for b, _, _ in AGE_BINS])


def _cell(n: int | str) -> str:
    return f"hd01_{n}" if isinstance(n, str) else f"hd01_vd{n:02d}"


def _all(conditions: list[str]) -> Column:
    return F.expr(" AND ".join(conditions))


def _valid_or_null(cells: list[str]) -> str:
    """SQL: every cell is NULL or a valid count; one test over an array keeps the generated code short."""
    return f"forall(array({', '.join(cells)}), cell -> {valid_or_null_sql('cell')})"


def _number(cell: str) -> str:
    """SQL: a cell already found valid or NULL, as bigint."""
    return f"try_cast({cell} AS BIGINT)"


def _income_area_rows(brackets: DataFrame, min_households: int) -> DataFrame:
    ok = _all([valid_sql("hd01_vd01"), f"{count_sql('hd01_vd01')} > {min_households}"]
              + [_valid_or_null([_cell(code) for code, _ in FINE_INCOME_BRACKETS])])
    return area_rows(brackets).where(ok)


def coarse_income_shares(brackets: DataFrame, min_households: int = MIN_HOUSEHOLDS) -> DataFrame:
    """Five coarse income shares of households per area with more than ``min_households``.

    A NULL bracket makes its bin NULL; an area with other invalid text drops.
    """
    households = _number("hd01_vd01")
    shares = [f"{share_sql(' + '.join(_number(_cell(c)) for c in codes), households)} AS {name}_p"
              for name, codes in COARSE_INCOME_BINS]
    return _income_area_rows(brackets, min_households).selectExpr("blockgroup", *shares)


def fine_income_shares(brackets: DataFrame, min_households: int = MIN_HOUSEHOLDS) -> DataFrame:
    """Each of the 16 income brackets as a share of households, with the household count."""
    households = _number("hd01_vd01")
    shares = [f"{share_sql(_number(_cell(code)), households)} AS {name}_p"
              for code, name in FINE_INCOME_BRACKETS]
    return _income_area_rows(brackets, min_households).selectExpr(
        "blockgroup", f"{households} AS households", *shares)


def clean_median_income(extract: DataFrame) -> DataFrame:
    """Median household income per area; the top code decodes to 250000, other tokens drop."""
    value = decode_median_income("hd01_vd01")
    return (area_rows(extract).select("blockgroup", value.alias("income_median"))
            .where(F.col("income_median").isNotNull()))


def clean_median_age(extract: DataFrame, cell: str = "hd01_vd02") -> DataFrame:
    """Median age per area from ``cell`` (by default the male median, vd02)."""
    return (area_rows(extract).where(is_decimal(cell))
            .select("blockgroup", to_decimal(cell).alias("age_median")))


def race_counts(extract: DataFrame) -> DataFrame:
    """The five race counts and the total population; areas with an invalid cell drop."""
    cells = [(name, f"hd01_{code}") for name, code in RACE_CELLS] + [("pop_tot", "hd01_vd01")]
    return (area_rows(extract).where(_all([valid_sql(c) for _, c in cells]))
            .selectExpr("blockgroup", *[f"{count_sql(c)} AS {name}" for name, c in cells]))


def ethnicity_counts(extract: DataFrame) -> DataFrame:
    """Total population and the Hispanic or Latino count per area."""
    return (area_rows(extract).where(_all([valid_sql("hd01_vd01"), valid_sql("hd01_vd03")]))
            .selectExpr("blockgroup", f"{count_sql('hd01_vd01')} AS pop_tot",
                        f"{count_sql('hd01_vd03')} AS hispanic_latino"))


def age_sex_shares(extract: DataFrame) -> DataFrame:
    """Ten sex-by-age shares of the whole population per area.

    A NULL age cell counts as 0, other invalid text drops the area, and a zero
    total gives NULL shares.
    """
    cells = list(range(3, 26)) + list(range(27, 50))
    ok = _all([valid_sql("hd01_vd01")] + [_valid_or_null([_cell(n) for n in cells])])
    total = _number("hd01_vd01")

    def bin_sum(lo: int, hi: int) -> str:
        counts = ", ".join(_cell(n) for n in range(lo, hi + 1))
        return f"aggregate(array({counts}), 0L, (sum, cell) -> sum + coalesce({_number('cell')}, 0L))"

    shares = ([f"{share_sql(bin_sum(lo, hi), total)} AS male_{b}_p" for b, lo, hi in AGE_BINS]
              + [f"{share_sql(bin_sum(lo + FEMALE_OFFSET, hi + FEMALE_OFFSET), total)} "
                 f"AS female_{b}_p" for b, lo, hi in AGE_BINS])
    return area_rows(extract).where(ok).selectExpr("blockgroup", *shares)


def join_demographics(age_sex: DataFrame, race: DataFrame, income_median: DataFrame,
                      income: DataFrame, ethnicity: DataFrame) -> DataFrame:
    """Inner joins on the area; the ethnicity profile must also agree on the total.

    An area whose race and ethnicity totals disagree drops out.  Every input
    is one row per area and hash-partitioned by area, so joining on the area
    alone and then requiring equal totals keeps that partitioning: the chain
    adds no shuffle, where a join keyed by (area, total) would re-shuffle the
    wide rows on both keys.
    """
    eth = ethnicity.withColumnRenamed("pop_tot", "_eth_total")
    joined = (age_sex.join(race, "blockgroup")
              .join(income_median, "blockgroup")
              .join(income, "blockgroup")
              .join(eth, "blockgroup")
              # Written so the optimizer keeps it a condition on matched rows
              # rather than turning it into a second join key.
              .where(F.least("pop_tot", "_eth_total") == F.greatest("pop_tot", "_eth_total")))
    return joined.select("blockgroup", *AGE_SHARE_COLUMNS, *RACE_COUNT_COLUMNS, "pop_tot",
                         "income_median", *COARSE_SHARE_COLUMNS, "hispanic_latino")


def demographic_profile_from(spark: SparkSession, base_dir: str, areas: DataFrame | None = None) -> DataFrame:
    """The joined profiles of all areas, or of those in ``areas`` (blockgroup)."""
    def extract(name: str) -> DataFrame:
        rows = read_table(spark, base_dir, name)
        return rows if areas is None else rows.join(areas.withColumnRenamed("blockgroup", KEY), KEY, "left_semi")

    return join_demographics(
        age_sex_shares(extract("acs_sex_age")), race_counts(extract("acs_race")),
        clean_median_income(extract("acs_median_income")), coarse_income_shares(extract("acs_income_brackets")),
        ethnicity_counts(extract("acs_ethnicity")))


# Jobs of (spark, base_dir).

def income_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five coarse household income shares per area with more than 99 households."""
    return coarse_income_shares(read_table(spark, base_dir, "acs_income_brackets"))


def income_fine_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 household income bracket shares per area with more than 99 households."""
    return fine_income_shares(read_table(spark, base_dir, "acs_income_brackets"))


def median_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned median household income per area."""
    return clean_median_income(read_table(spark, base_dir, "acs_median_income"))


def median_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned median age per area."""
    return clean_median_age(read_table(spark, base_dir, "acs_median_age"))


def race_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five race counts and the total population per area."""
    return race_counts(read_table(spark, base_dir, "acs_race"))


def ethnicity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total population and Hispanic or Latino count per area."""
    return ethnicity_counts(read_table(spark, base_dir, "acs_ethnicity"))


def age_sex_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten sex-by-age population shares per area."""
    return age_sex_shares(read_table(spark, base_dir, "acs_sex_age"))


def demographic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, race, median income, income and ethnicity profiles joined per area (24 columns)."""
    return demographic_profile_from(spark, base_dir)
