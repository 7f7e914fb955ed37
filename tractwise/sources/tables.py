"""Named Parquet tables under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SURVEY_TABLES = (
    "acs_income_brackets",
    "acs_median_income",
    "acs_median_age",
    "acs_race",
    "acs_ethnicity",
    "acs_sex_age",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections push into the scan.

    Files are listed on every call, so data added or replaced since is seen.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tables_state(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> str:
    """A short digest of the tables' files that changes whenever a file is added, replaced or removed.

    Only names, lengths and times are read, not the files themselves.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([f"{base_dir.rstrip('/')}/{name}.parquet" for name in names]))
    about = ("path", "length", "modificationTime")
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*about)), F.bit_xor(F.xxhash64(F.lit(1), *about))).first()
    return "-".join(f"{(part or 0) % 2**64:x}" for part in row)
