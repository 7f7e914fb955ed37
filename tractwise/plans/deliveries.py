"""Load delivered subject tables: CSV files and ZIP archives in, one table per subject out.

Files arrive under names ending ``ACS_17_5YR_S<subject>_with_ann.csv`` or ``.zip``,
one per state and batch, and may be delivered again later under the same name.
Loading takes two passes over the contents.  The first reads each file's column
names and finds files that can't be used; only its short findings are compared to
choose the latest usable delivery of each name.  The second parses the chosen
files, a bounded number of records at a time.

``load_deliveries`` writes, under the folder it is given:

* ``unusable_files``: file_id, file_name and reason (``name``, ``archive`` or ``columns``);
* ``records``: one row per data record, its cells as a map, partitioned by subject;
* ``subjects/<subject>``: the subject's own table, one text column per column of its files;
  a name that differs from an earlier one only by case gets a number.
"""

from __future__ import annotations

import csv
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractwise.session import new_run_dir
from tractwise.sources.tables import read_table

FILE_NAME = re.compile(r"(ACS_17_5YR_S([0-9]{4})_with_ann)\.(csv|zip)\Z")
ID, KEY, LABEL = "GEO.id", "GEO.id2", "GEO.display-label"
DESCRIPTION_KEY = "Id2"
BATCH_RECORDS = 2000
SUBJECTS_AT_ONCE = 4

FINDINGS = "file_id long, file_name string, delivered_at timestamp, subject string, columns array<string>, reason string"
RECORDS = "subject string, file_id long, geo_id2 string, cells map<string, string>"


def csv_text(name: str, content: bytes) -> str:
    """The CSV of a delivered file; raises if its archive is damaged or lacks it."""
    stem, _, kind = FILE_NAME.search(name).groups()
    if kind == "zip":
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            damaged = archive.testzip()
            members = [m for m in archive.namelist() if m.rsplit("/", 1)[-1] == f"{stem}.csv"]
            if damaged or not members:
                raise zipfile.BadZipFile(damaged or "no data file")
            content = archive.read(members[0])
    return content.decode("utf-8-sig", errors="replace")


def csv_records(text: str) -> Iterator[list[str]]:
    """Records of a CSV text, blank lines left out."""
    csv.field_size_limit(2**31 - 1)
    return filter(None, csv.reader(io.StringIO(text, newline="")))


def inspect(name: str, content: bytes) -> tuple[str | None, list[str], str | None]:
    """Subject, column names, and the reason if the file can't be used."""
    named = FILE_NAME.search(name)
    if not named:
        return None, [], "name"
    try:
        columns = next(csv_records(csv_text(name, content)), [])
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError, struct.error):
        return named[2], [], "archive"
    return named[2], columns, None if KEY in columns else "columns"


def find_usable(files: DataFrame) -> DataFrame:
    """Per delivered file its subject, column names and, if unusable, the reason."""
    def look(batches):
        for batch in batches:
            found = [inspect(name.as_py(), content.as_py()) for name, content in zip(batch["file_name"], batch["content"])]
            subjects, columns, reasons = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["file_id"], batch["file_name"], batch["delivered_at"], pa.array(subjects, pa.string()),
                 pa.array(columns, pa.list_(pa.string())), pa.array(reasons, pa.string())],
                ["file_id", "file_name", "delivered_at", "subject", "columns", "reason"])

    return files.select("file_id", "file_name", "delivered_at", "content").mapInArrow(look, FINDINGS)


def latest_usable(findings: DataFrame) -> DataFrame:
    """file_id of the latest usable delivery under each full name (ties: largest id)."""
    return findings.where("reason IS NULL").groupBy("file_name").agg(
        F.max(F.struct("delivered_at", "file_id")).alias("_last")).select("_last.file_id")


def parse_records(files: DataFrame, descriptions: bool = False) -> DataFrame:
    """One row per data record of usable files, or per description record; a cell without text is NULL."""
    def parse(batches):
        for batch in batches:
            for file_id, name, content in zip(*(batch[c] for c in ("file_id", "file_name", "content"))):
                name = name.as_py()
                records = csv_records(csv_text(name, content.as_py()))
                columns = next(records)
                key = columns.index(KEY)
                data = (r + [""] * (len(columns) - len(r)) for r in records)
                for part in batched((r for r in data if (r[key] == DESCRIPTION_KEY) == descriptions), BATCH_RECORDS):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([FILE_NAME.search(name)[2]] * len(part)), pa.array([file_id.as_py()] * len(part), pa.int64()),
                         pa.array([r[key] or None for r in part], pa.string()),
                         pa.array([[(c, v or None) for c, v in zip(columns, r)] for r in part], pa.map_(pa.string(), pa.string()))],
                        ["subject", "file_id", "geo_id2", "cells"])

    return files.select("file_id", "file_name", "content").mapInArrow(parse, RECORDS)


def usable_deliveries(files: DataFrame, out_dir: str) -> DataFrame:
    """Write what was found out about each file, and unusable ones with the reason; return findings on usable files."""
    find_usable(files).write.mode("overwrite").parquet(f"{out_dir}/findings")
    findings = files.sparkSession.read.parquet(f"{out_dir}/findings")
    findings.where("reason IS NOT NULL").select("file_id", "file_name", "reason") \
        .write.mode("overwrite").parquet(f"{out_dir}/unusable_files")
    return findings.where("reason IS NULL")


def write_records(files: DataFrame, out_dir: str) -> DataFrame:
    """Parse files into the written ``records`` table."""
    parse_records(files).write.mode("overwrite").partitionBy("subject").parquet(f"{out_dir}/records")
    return files.sparkSession.read.schema(RECORDS).parquet(f"{out_dir}/records")


def latest_records(files: DataFrame, out_dir: str) -> DataFrame:
    """Records of the latest usable delivery of every file."""
    return write_records(files.join(latest_usable(usable_deliveries(files, out_dir)), "file_id"), out_dir)


def distinct_names(names: list[str]) -> list[str]:
    """The names, numbered where an earlier one is equal but for case, since tables don't tell case apart."""
    taken: set[str] = set()
    out = []
    for name in names:
        own, k = name, 1
        while own.lower() in taken:
            k += 1
            own = f"{name}_{k}"
        taken.add(own.lower())
        out.append(own)
    return out


def cells_as_columns(cells: str | Column, names: list[str]) -> Column:
    """A map of cells as a struct with one text field per name, missing ones NULL."""
    read = T.StructType([T.StructField(name, T.StringType()) for name in names])
    named = T.StructType([T.StructField(name, T.StringType()) for name in distinct_names(names)])
    return F.from_json(F.to_json(cells), read).cast(named)


def load_deliveries(files: DataFrame, out_dir: str) -> DataFrame:
    """Write the tables named above and return the records table."""
    records = latest_records(files, out_dir)
    findings = files.sparkSession.read.parquet(f"{out_dir}/findings")
    # Column names of each subject: as many rows as the subject tables have columns.
    named = findings.where("reason IS NULL").select("subject", F.posexplode("columns").alias("place", "name")) \
        .groupBy("subject", "name").agg(F.min("place").alias("place")).orderBy("subject", "place", "name").collect()

    def write(subject: str) -> None:
        columns = cells_as_columns("cells", [row.name for row in named if row.subject == subject])
        records.where(F.col("subject") == subject).select(columns.alias("r")).select("r.*") \
            .write.mode("overwrite").parquet(f"{out_dir}/subjects/{subject}")

    # Each subject is a small job of its own, so several run side by side.
    with ThreadPoolExecutor(SUBJECTS_AT_ONCE) as pool:
        list(pool.map(write, dict.fromkeys(row.subject for row in named)))
    return records


def subject_cells(records: DataFrame, *others: str) -> DataFrame:
    """One row per data record and column other than the geography's own; ``others`` are kept too."""
    return records.select("subject", *others, "geo_id2", F.explode("cells").alias("column_name", "value")) \
        .where(~F.col("column_name").isin(ID, KEY, LABEL))


# Jobs of (spark, base_dir).

def subject_delivery_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all delivered subject files into tables and return their cells."""
    return subject_cells(load_deliveries(read_table(spark, base_dir, "delivered_files"),
                                         new_run_dir(spark, "subject_delivery_load")))
