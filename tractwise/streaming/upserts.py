"""Keyed upsert tables fed by Structured Streaming.

Each job reads a table of stored fetches as a file stream, in any order, and
keeps the best row per key under an ordering that the data carries (fetch
time, then id), so a late, older arrival never replaces a newer row.

* A streaming aggregation keeps the current best row per key in Spark's
  checkpointed state store and, in update mode, emits only keys whose best
  row changed in the micro-batch.
* ``foreachBatch`` writes those changed rows to ``<table>/changes/batch=<id>``,
  overwriting that one folder, so a replayed batch after a failure rewrites
  the same rows instead of adding copies.
* Reading the table resolves each key to its best row across the change
  folders; ``compact`` rewrites the folders into one snapshot.

The checkpoint folder records which input files each batch consumed, so a
stopped job resumes where it stopped without losing or repeating updates.
State holds one row per key, the size of the table itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.geocode import parse_geocode
from tractwise.functions.html import extract_address
from tractwise.plans.facilities import GOOD_STATUS
from tractwise.session import new_run_dir, path_exists
from tractwise.sources.crosswalk import listed_rows, parse_responses

CHANGES = "changes"
CHECKPOINT = "_checkpoint"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A Parquet folder (or a single Parquet file) as a file stream with its stored schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent = path.rstrip("/").rsplit("/", 1)[0]
    # A file stream takes folders or patterns; this pattern matches the one file only.
    return reader.option("basePath", parent).parquet(f"{path[:-1]}[{path[-1]}]")


def _best(order: list[str], payload: list[str]) -> Column:
    return F.max_by(F.struct(*order, *payload), F.struct(*order))


def run_upsert(stream: DataFrame, key: list[str], order: list[str], payload: list[str],
               table_dir: str) -> None:
    """Run a keyed upsert until the stream's available input is consumed."""
    best = stream.groupBy(*key).agg(_best(order, payload).alias("_best")) \
        .select(*key, "_best.*")

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/{CHANGES}/batch={batch_id}")

    query = (best.writeStream.outputMode("update").foreachBatch(write_changes)
             .option("checkpointLocation", f"{table_dir}/{CHECKPOINT}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_upserted(spark: SparkSession, table_dir: str, key: list[str], order: list[str]
                  ) -> DataFrame | None:
    """The current table: each key's best row across all written changes (None if empty)."""
    if not path_exists(spark, f"{table_dir}/{CHANGES}"):
        return None
    changes = spark.read.parquet(f"{table_dir}/{CHANGES}").drop("batch")
    payload = [c for c in changes.columns if c not in key and c not in order]
    return changes.groupBy(*key).agg(_best(order, payload).alias("_b")).select(*key, "_b.*")


def compact(spark: SparkSession, table_dir: str, key: list[str], order: list[str],
            out_dir: str) -> DataFrame:
    """Write the resolved table as one snapshot folder and return it."""
    table = read_upserted(spark, table_dir, key, order)
    table.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# School addresses keyed by URL.

SCHOOL_KEY = ["school_url"]
SCHOOL_ORDER = ["fetched_at", "page_id"]
SCHOOL_COLUMNS = ["school_url", "page_id", "fetched_at", "street", "region", "postal_code"]


def school_page_stream(pages: DataFrame) -> DataFrame:
    good = pages.where((F.col("http_status") == GOOD_STATUS) & F.col("html").isNotNull())
    return good.select("school_url", "page_id", "fetched_at",
                       extract_address(F.col("html")).alias("_a")) \
        .select("school_url", "page_id", "fetched_at", "_a.street", "_a.region",
                "_a.postal_code")


def upsert_school_pages(spark: SparkSession, source: str, table_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    stream = school_page_stream(read_stream(spark, source, max_files_per_trigger))
    run_upsert(stream, SCHOOL_KEY, SCHOOL_ORDER, ["street", "region", "postal_code"], table_dir)
    return _final(spark, table_dir, SCHOOL_KEY, SCHOOL_ORDER, SCHOOL_COLUMNS,
                  "school_url string, page_id bigint, fetched_at timestamp, street string, "
                  "region string, postal_code string")


# Geocoder answers keyed by lookup key: answers with coordinates rank first.

GEOCODE_KEY = ["request_key"]
GEOCODE_ORDER = ["has_coordinates", "fetched_at", "request_id"]
GEOCODE_COLUMNS = ["request_key", "request_id", "fetched_at", "status", "lat", "lng"]


def geocode_stream(responses: DataFrame) -> DataFrame:
    g = parse_geocode(F.col("body"))
    return responses.select("request_key", "request_id", "fetched_at",
                            g["has_coordinates"].alias("has_coordinates"),
                            g["status"].alias("status"),
                            F.when(g["has_coordinates"], g["lat"]).alias("lat"),
                            F.when(g["has_coordinates"], g["lng"]).alias("lng"))


def upsert_geocodes(spark: SparkSession, source: str, table_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    stream = geocode_stream(read_stream(spark, source, max_files_per_trigger))
    run_upsert(stream, GEOCODE_KEY, GEOCODE_ORDER, ["status", "lat", "lng"], table_dir)
    return _final(spark, table_dir, GEOCODE_KEY, GEOCODE_ORDER, GEOCODE_COLUMNS,
                  "request_key string, request_id bigint, fetched_at timestamp, status string, "
                  "lat double, lng double")


# Crosswalk pages keyed by (county, page_no): a later fetch replaces the page's rows.

PAGE_KEY = ["county", "page_no"]
PAGE_ORDER = ["fetched_at", "response_id"]


def crosswalk_stream(responses: DataFrame) -> DataFrame:
    parsed = parse_responses(responses)
    return parsed.where(F.col("body_status") == "ok").select(
        "county", "page_no", "fetched_at", "response_id", "rows")


def ingest_crosswalk(spark: SparkSession, source: str, table_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the crosswalk pages current and return the (tract, blockgroup) pairs.

    Responses that are error bodies, have no rows array or do not parse are
    written by id and reason to ``<table>/rejected`` by a second stream whose
    Parquet file sink commits each batch exactly once.
    """
    responses = read_stream(spark, source, max_files_per_trigger)
    run_upsert(crosswalk_stream(responses), PAGE_KEY, PAGE_ORDER, ["rows"], table_dir)
    set_aside_stream(responses, table_dir)
    pages = read_upserted(spark, table_dir, PAGE_KEY, PAGE_ORDER)
    if pages is None:
        return spark.createDataFrame([], "tract string, blockgroup string, n_listed bigint")
    return listed_rows(pages).groupBy("tract", "blockgroup").agg(
        F.count(F.lit(1)).alias("n_listed"))


def set_aside_stream(responses: DataFrame, table_dir: str) -> None:
    """Append set-aside responses (id, county, page, reason) to ``<table>/rejected``."""
    rejected = parse_responses(responses).where(F.col("body_status") != "ok").select(
        "response_id", "county", "page_no", "fetched_at", F.col("body_status").alias("reason"))
    query = (rejected.writeStream.format("parquet").outputMode("append")
             .option("path", f"{table_dir}/rejected")
             .option("checkpointLocation", f"{table_dir}/{CHECKPOINT}_rejected")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_rejected(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Responses the crosswalk stream has set aside so far."""
    path = f"{table_dir}/rejected"
    return spark.read.parquet(path) if path_exists(spark, f"{path}/_spark_metadata") else None


def _final(spark: SparkSession, table_dir: str, key, order, columns, empty_schema) -> DataFrame:
    table = read_upserted(spark, table_dir, key, order)
    if table is None:
        return spark.createDataFrame([], empty_schema)
    return table.select(*columns)


# Jobs of (spark, base_dir): each ingests the stored table into a fresh upsert table.

def school_page_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest extracted address per school, kept current from streamed page fetches."""
    return upsert_school_pages(spark, f"{base_dir.rstrip('/')}/school_pages.parquet",
                               new_run_dir(spark, "school_page_upsert"))


def geocode_cache_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best geocoder answer per lookup key, kept current from streamed answers."""
    return upsert_geocodes(spark, f"{base_dir.rstrip('/')}/geocode_responses.parquet",
                           new_run_dir(spark, "geocode_cache_upsert"))


def crosswalk_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tract and block-group crosswalk kept current from streamed responses."""
    return ingest_crosswalk(spark, f"{base_dir.rstrip('/')}/crosswalk_responses.parquet",
                            new_run_dir(spark, "crosswalk_stream_ingest"))
