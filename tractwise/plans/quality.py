"""Audits and validation of the raw survey extracts before any typed profile.

These jobs read the extracts as stored: they keep tokens, repeats and the
description rows in view, so a data team can see what the cleaning steps will
drop and why.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.brackets import bracket_label
from tractwise.functions.values import COUNT_PATTERN, DECIMAL_PATTERN, pad_id
from tractwise.operators.joins import align_on_key, prefix_columns
from tractwise.session import materialize, new_run_dir
from tractwise.sources.crosswalk import BLOCKGROUP_WIDTH, all_listed_blockgroups
from tractwise.sources.survey import (KEY, area_rows, cell_columns, cells_long, data_rows,
                                      description_rows)
from tractwise.sources.tables import SURVEY_TABLES, read_table

MEDIAN_TABLES = ("acs_median_income", "acs_median_age")
# Tokens a median cell may hold instead of a number.
MEDIAN_TOKENS = ("-", "250,000+", "2,500-", "N")
GEO_ID_PREFIX = "1500000US"
BLOCKGROUP_PATTERN = "(?s)^[0-9]{12}(?!.)"
COVERAGE_BASE_TABLE = "acs_sex_age"
# Ids up to which the set-aside ones go to every task as a whole, about 10 MB.
SENT_KEYS = 100_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in SURVEY_TABLES}


def long_cells(extracts: dict[str, DataFrame]) -> DataFrame:
    """All clean areas' raw cells of several extracts in one long table."""
    return _union([cells_long(df, name) for name, df in extracts.items()])


def describe_columns(extracts: dict[str, DataFrame]) -> DataFrame:
    """(source_table, column_name, description) from every description row, distinct."""
    frames = []
    for name, df in extracts.items():
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("description"))
                 for c in cell_columns(df)]
        frames.append(description_rows(df).select(F.lit(name).alias("source_table"),
                                                  F.inline(F.array(*pairs))))
    return _union(frames).where(F.col("description").isNotNull()).distinct()


def promote_description_names(extract: DataFrame) -> DataFrame:
    """Data rows with each column renamed to its description; the key keeps its name.

    The mapping has one entry per column, so collecting it is schema-sized.
    Where description rows disagree the smallest text is used, and a repeated
    description gets its column name appended to stay unique.
    """
    first = description_rows(extract).agg(*[F.min(c).alias(c) for c in extract.columns]).first()
    names, seen = [], set()
    for c in extract.columns:
        text = first[c] if first is not None else None
        new = c if c == KEY or text is None else text
        if new in seen:
            new = f"{new} ({c})"
        seen.add(new)
        names.append(new)
    return data_rows(extract).toDF(*names)


def county_rows(extract: DataFrame, county: str) -> DataFrame:
    """Rows whose block-group id starts with the five-digit county code (pushed into the scan)."""
    if not (len(county) == 5 and county.isdigit()):
        raise ValueError(f"county must be five digits, got {county!r}")
    return extract.where(F.col(KEY).startswith(county))


def nonnumeric_tokens(extracts: dict[str, DataFrame]) -> DataFrame:
    """Count per (table, column, token) of stored cell values that are not plain numbers."""
    frames = []
    plain = DECIMAL_PATTERN
    for name, df in extracts.items():
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token"))
                 for c in cell_columns(df)]
        odd = F.filter(F.array(*cells),
                       lambda s: s["token"].isNull() | ~s["token"].rlike(plain))
        frames.append(data_rows(df).select(F.lit(name).alias("source_table"),
                                           F.inline(odd)))
    return (_union(frames).groupBy("source_table", "column_name", "token")
            .agg(F.count(F.lit(1)).alias("n")))


def quarantine(extract: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split an extract into (rows passed on, set-aside rows with reason and copy count).

    Reasons, first that applies: ``bad_key`` (id not 12 digits or not matching
    ``geo_id``), ``conflict`` (another different row with the same id),
    ``bad_total`` (first estimate not a count, or for medians not a number or
    a known token).  Rows passed on are the stored rows, repeats included.
    """
    # A digest stands for the whole row, so copies and versions are counted on narrow rows,
    # combined map-side before the shuffle.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*extract.columns)), 256))
    distinct = (data_rows(extract).groupBy(KEY, "geo_id", "hd01_vd01", digest.alias("_row"))
                .agg(F.count(F.lit(1)).alias("n_copies"))
                .withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(KEY))))
    total = F.col("hd01_vd01")
    if name in MEDIAN_TABLES:
        total_ok = total.rlike(DECIMAL_PATTERN) | total.isin(*MEDIAN_TOKENS)
    else:
        total_ok = total.rlike(COUNT_PATTERN)
    key_ok = (F.col(KEY).rlike(BLOCKGROUP_PATTERN)
              & (F.col("geo_id") == F.concat(F.lit(GEO_ID_PREFIX), F.col(KEY))))
    reason = (F.when(~F.coalesce(key_ok, F.lit(False)), F.lit("bad_key"))
              .when(F.col("_versions") > 1, F.lit("conflict"))
              .when(~F.coalesce(total_ok, F.lit(False)), F.lit("bad_total")))
    judged = distinct.withColumn("reason", reason)
    set_aside = materialize(judged.where(F.col("reason").isNotNull()).select(
        F.lit(name).alias("source_table"), F.col(KEY).alias("geo_id2"), "reason", "n_copies"))
    # Whether a row is set aside depends only on its id: an id with two different
    # rows sets all of them aside, so the pass-through is an anti-join on the id.
    aside_keys = set_aside.select(F.col("geo_id2").alias(KEY)).distinct()
    few = set_aside.count() <= SENT_KEYS
    passed = data_rows(extract).join(aside_keys.hint("broadcast" if few else "merge"), KEY, "left_anti")
    return passed, set_aside


def keys_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct block-group keys per source, as zero-padded text."""
    frames = [data_rows(read_table(spark, base_dir, n))
              .select(F.lit(n).alias("source"), F.col(KEY).alias("key"))
              for n in SURVEY_TABLES]
    frames.append(all_listed_blockgroups(read_table(spark, base_dir, "crosswalk_responses"))
                  .select(F.lit("crosswalk_responses").alias("source"),
                          F.col("blockgroup").alias("key")))
    frames.append(read_table(spark, base_dir, "area_labels").select(
        F.lit("area_labels").alias("source"),
        pad_id("blockgroup", BLOCKGROUP_WIDTH).alias("key")))
    return _union(frames).distinct()


def cover_keys(keys: DataFrame, base: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """n_keys, n_matched and n_unmatched of every source against the base extract's keys; NULL is no key."""
    ref = data_rows(base).select(F.col(KEY).alias("key")).distinct() \
        .withColumn("_hit", F.lit(True))
    named = keys.sparkSession.createDataFrame([(s,) for s in sources], "source string").withColumn("key", F.lit(None).cast("string"))
    flagged = keys.unionByName(named).join(ref, "key", "left")
    return flagged.groupBy("source").agg(
        F.count("key").alias("n_keys"),
        F.count_if(F.col("_hit").isNotNull()).alias("n_matched")).select(
        "source", "n_keys", "n_matched", (F.col("n_keys") - F.col("n_matched")).alias("n_unmatched"))


def label_brackets(brackets: DataFrame) -> DataFrame:
    """Short bracket names for hd01_vd01..hd01_vd17 from each distinct description."""
    estimates = [f"hd01_vd{i:02d}" for i in range(1, 18) if f"hd01_vd{i:02d}" in brackets.columns]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("description"))
             for c in estimates]
    described = (description_rows(brackets).select(F.inline(F.array(*pairs)))
                 .where(F.col("description").isNotNull()).distinct())
    return described.select("column_name", "description",
                            bracket_label(F.col("column_name"), F.col("description")).alias("label"))


def subject_columns(extracts: dict[str, DataFrame]) -> DataFrame:
    """All extracts' clean areas side by side: one row per area, cells prefixed by table.

    Areas missing from a table get NULL cells for it.  Geography text columns
    are dropped; the area id is the shared key.
    """
    frames = {}
    for name, df in extracts.items():
        rows = area_rows(df).select("blockgroup", *cell_columns(df))
        frames[name] = prefix_columns(rows, name, keep=["blockgroup"])
    return align_on_key(frames, "blockgroup")


# Jobs of (spark, base_dir).

def annotated_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six extracts' clean areas as one long table of raw cells."""
    return long_cells(_tables(spark, base_dir))


def column_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column descriptions of the six extracts."""
    return describe_columns(_tables(spark, base_dir))


def promote_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The income extract's data rows under descriptive column names."""
    return promote_description_names(read_table(spark, base_dir, "acs_income_brackets"))


def region_filter(spark: SparkSession, base_dir: str, county: str = "61029") -> DataFrame:
    """The race extract's rows of one county."""
    return county_rows(read_table(spark, base_dir, "acs_race"), county)


def sentinel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of stored non-numeric values per extract, column and token."""
    return nonnumeric_tokens(_tables(spark, base_dir))


def write_validated(extracts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write rows that pass to ``out_dir/passed/<extract>``, unchanged, and return the written set-aside rows."""
    split = {name: quarantine(df, name) for name, df in extracts.items()}
    for name, (passed, _) in split.items():
        passed.write.mode("overwrite").parquet(f"{out_dir}/passed/{name}")
    spark = next(iter(extracts.values())).sparkSession
    set_aside = _union([set_aside for _, set_aside in split.values()])
    # Few rows in many small parts: as many files as tasks run at once will do.
    set_aside.coalesce(spark.sparkContext.defaultParallelism).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def survey_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the six extracts, write passed and set-aside rows as tables, and return the latter."""
    return write_validated(_tables(spark, base_dir), new_run_dir(spark, "survey_quarantine"))


def subject_wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six extracts aligned per block group, every cell prefixed by its table."""
    return subject_columns(_tables(spark, base_dir))


def key_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys per source and how many the sex-by-age extract also has."""
    return cover_keys(keys_by_source(spark, base_dir), read_table(spark, base_dir, COVERAGE_BASE_TABLE),
                      (*SURVEY_TABLES, "crosswalk_responses", "area_labels"))


def bracket_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short income bracket names from the income extract's descriptions."""
    return label_brackets(read_table(spark, base_dir, "acs_income_brackets"))
