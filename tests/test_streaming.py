"""Upsert tables fed by streams: late older fetches change nothing, and a stopped
job resumes without losing or repeating updates."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F
from tractwise.plans.tiers import crosswalk_rows
from tractwise.streaming.upserts import (ingest_crosswalk, upsert_geocodes,
                                         )

from .conftest import data_root, rows_of_spark

SF = data_root() / "sf0.01"


def _split(name: str, parts: int, by: str) -> list[pd.DataFrame]:
    """Split a table into parts whose rows arrive newest first, so older fetches come late."""
    df = pd.read_parquet(SF / f"{name}.parquet").sort_values(by, ascending=False)
    return [df.iloc[i::parts] for i in range(parts)]


def _drop(parts: list[pd.DataFrame], folder: Path, start: int, stop: int) -> None:
    for i in range(start, stop):
        parts[i].to_parquet(folder / f"part-{i:03d}.parquet", index=False)


def test_geocode_cache_keeps_good_answers(spark):
    source = Path(tempfile.mkdtemp(prefix="tw-geo-src-"))
    table = tempfile.mkdtemp(prefix="tw-geo-table-")
    parts = _split("geocode_responses", 2, "fetched_at")
    _drop(parts, source, 0, 1)
    upsert_geocodes(spark, str(source), table)
    _drop(parts, source, 1, 2)
    result = {r.request_key: r for r in upsert_geocodes(spark, str(source), table).collect()}
    raw = pd.read_parquet(SF / "geocode_responses.parquet")
    assert set(result) == set(raw.request_key)
    good = raw[raw.body.str.contains('"lat"')]
    for key, rows in good.groupby("request_key"):
        best = rows.sort_values(["fetched_at", "request_id"]).iloc[-1]
        assert result[key].request_id == best.request_id
        assert result[key].lat is not None


def test_crosswalk_stream_equals_batch(spark, sf001):
    source = Path(tempfile.mkdtemp(prefix="tw-xw-src-"))
    table = tempfile.mkdtemp(prefix="tw-xw-table-")
    parts = _split("crosswalk_responses", 4, "fetched_at")
    _drop(parts, source, 0, 3)
    ingest_crosswalk(spark, str(source), table, max_files_per_trigger=2)
    _drop(parts, source, 3, 4)
    result = ingest_crosswalk(spark, str(source), table)
    assert rows_of_spark(result) == rows_of_spark(crosswalk_rows(spark, sf001))
    assert result.where(F.length("blockgroup") != 12).count() == 0


def test_crosswalk_stream_sets_aside_bad_responses_once(spark):
    from tractwise.streaming.upserts import read_rejected
    source = Path(tempfile.mkdtemp(prefix="tw-xw-bad-src-"))
    table = tempfile.mkdtemp(prefix="tw-xw-bad-table-")
    parts = _split("crosswalk_responses", 2, "fetched_at")
    _drop(parts, source, 0, 1)
    ingest_crosswalk(spark, str(source), table)
    _drop(parts, source, 1, 2)
    ingest_crosswalk(spark, str(source), table)
    ingest_crosswalk(spark, str(source), table)
    raw = pd.read_parquet(SF / "crosswalk_responses.parquet")
    bad = set(raw.loc[~raw.body.str.startswith('{"rows"'), "response_id"])
    got = [r.response_id for r in read_rejected(spark, table).collect()]
    assert sorted(got) == sorted(bad) and len(got) == len(set(got))


def test_batch_crosswalk_job_writes_its_set_aside_responses(spark, sf001):
    from tractwise.session import local_path, work_root
    before = set(Path(local_path(work_root(spark))).glob("crosswalk_rows/run-*"))
    crosswalk_rows(spark, sf001).count()
    runs = set(Path(local_path(work_root(spark))).glob("crosswalk_rows/run-*")) - before
    assert len(runs) == 1
    rejected = spark.read.parquet(str(next(iter(runs)) / "rejected_responses"))
    raw = pd.read_parquet(SF / "crosswalk_responses.parquet")
    bad = set(raw.loc[~raw.body.str.startswith('{"rows"'), "response_id"])
    assert {r.response_id for r in rejected.collect()} == bad
