"""WARC archives that hold each payload once, and their content-addressed store.

Writing: of records with equal payloads of at least ``MIN_SHARED_BYTES``, the one
with the smallest id is a ``response`` with the payload; the others are
``revisit`` records that name it.  Files are gzip-compressed WARC 1.1, written
by Spark's text writer.

Reading: records are cut out by their Content-Length, so payloads may hold any
bytes.  The store keeps payloads by SHA-256 digest, each checked against its
bytes, apart from the exact header blocks; joining the two by digest gives the
original records back, revisits with their full payload.

Edge cases: a null payload is empty, null ids and URLs are left out of the header
and read back as null, a line break in a URL is percent-encoded, records with the
same id and payload are all responses, and no records give no archive rows.
"""

from __future__ import annotations

import gzip
import io
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.tables import saved
from tractwise.session import new_run_dir
from tractwise.sources.tables import read_table

MIN_SHARED_BYTES = 100
RECORDS_PER_FILE = 50_000
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(records: DataFrame, path: str) -> None:
    """Write rows of (id long, url string, payload binary) as WARC files under ``path``."""
    rows = records.select(
        "id", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    holders = (rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES)
               .groupBy("digest").agg(F.min("id").alias("holder"), F.count("*").alias("n"))
               .where(F.col("n") > 1).drop("n"))
    again = F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"), F.lit(END))
    body = F.when(again, http).otherwise(F.concat(http, F.col("payload").cast("string")))

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    urn = lambda c: F.concat(F.lit("<urn:record:"), F.col(c).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("id")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\n"), line("WARC-Refers-To", urn("holder")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"), body)
    (rows.join(holders, "digest", "left").select(record.alias("value")).write
     .option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _records(stream: io.BufferedIOBase):
    """Header block and content of each record of a WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        head, size = [line], 0
        while (line := stream.readline()).strip():
            head.append(line)
            if line[:15].lower() == b"content-length:":
                size = int(line[15:])
        yield b"".join(head), stream.read(size)


def _field(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"^" + name + rb":[ \t]*(.*?)[ \t]*\r?$", head, re.I | re.M)
    return found[1].decode() if found else None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``: id, header blocks, type, digest, refers_to, payload.

    ``headers`` holds the WARC header and the HTTP header exactly as stored;
    ``payload`` is null for a revisit.
    """
    schema = "id long, headers binary, record_type string, digest string, refers_to long, payload binary"
    number = lambda urn: int(found[1]) if urn and (found := re.search(r"urn:record:(-?\d+)", urn)) else None

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                out, held = [], 0
                raw = io.BytesIO(content.as_py())
                stream = gzip.GzipFile(fileobj=raw) if content.as_py()[:2] == b"\x1f\x8b" else raw
                for head, block in _records(stream):
                    http, _, payload = block.partition(END.encode())
                    kind = _field(head, b"WARC-Type")
                    out.append((number(_field(head, b"WARC-Record-ID")), head + b"\r\n" + http + END.encode(), kind,
                                (_field(head, b"WARC-Payload-Digest") or "").removeprefix("sha256:") or None,
                                number(_field(head, b"WARC-Refers-To")), None if kind == "revisit" else payload))
                    held += len(block)
                    if held > 8 << 20:
                        yield _batch(out)
                        out, held = [], 0
                if out:
                    yield _batch(out)

    def _batch(rows):
        kinds = (pa.int64(), pa.binary(), pa.string(), pa.string(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["id", "headers", "record_type", "digest", "refers_to", "payload"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, schema)


def content_store(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (headers, payloads): every payload once, under its checked digest.

    A payload that doesn't match the digest in its header ends the job, since the archive
    is damaged.  Records without a digest get that of their payload.
    """
    found = F.sha2("payload", 256)
    records = saved(records.withColumn("digest", F.coalesce("digest", found)), "warc-records")
    damaged = F.raise_error(F.concat(F.lit("Damaged archive: a payload doesn't match its digest "), "digest"))
    payloads = (records.where("payload IS NOT NULL")
                .select("digest", F.when(found == F.col("digest"), F.col("payload")).otherwise(damaged).alias("payload")).distinct())
    return records.drop("payload"), payloads


def restore(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Original records: each header row with its full payload."""
    return headers.join(payloads, "digest", "left")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the pages as WARC, read the archive back and tell how each page is stored."""
    path = new_run_dir(spark, "warc")
    pages = read_table(spark, base_dir, "pages")
    write_warc(pages.select(F.col("page_id").alias("id"), "url", F.encode("html", "UTF-8").alias("payload")), path)
    headers, payloads = content_store(read_warc(spark, path))
    facts = payloads.select("digest", F.octet_length("payload").cast("long").alias("payload"))
    return restore(headers, facts).select(
        F.col("id").alias("page_id"), F.col("payload").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", "refers_to")
