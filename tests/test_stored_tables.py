"""Tables that jobs write: built once, rebuilt when sources change, complete."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pandas as pd

from tractwise.plans import features, quality, reports
from tractwise.plans.features import SOURCE_TABLES, features_from, stored_features
from tractwise.sources.survey import data_rows
from tractwise.streaming.upserts import upsert_school_pages

from .conftest import data_root, rows_of_spark


def test_reports_share_one_feature_table_until_a_source_changes(spark, tmp_path, monkeypatch):
    for name in SOURCE_TABLES:
        shutil.copyfile(data_root() / "sf0.001" / f"{name}.parquet", tmp_path / f"{name}.parquet")
    built = []
    write = features.write_feature_table
    monkeypatch.setattr(features, "write_feature_table", lambda *args: built.append(args) or write(*args))
    base = str(tmp_path)
    before = stored_features(spark, base)
    assert rows_of_spark(before) == rows_of_spark(features_from(spark, base))
    reports.county_profile(spark, base).collect()
    reports.tier_correlation(spark, base).collect()
    assert len(built) == 1

    tiers = pd.read_parquet(tmp_path / "tract_tiers.parquet")
    tiers.iloc[: len(tiers) // 2].to_parquet(tmp_path / "tract_tiers.parquet", index=False)
    after = stored_features(spark, base)
    assert len(built) == 2 and after.count() < before.count()
    assert rows_of_spark(after) == rows_of_spark(features_from(spark, base))


def test_passed_and_set_aside_rows_make_up_the_extract(spark, odd, tmp_path):
    extracts = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("acs_race", "acs_median_income")}
    aside = Counter()
    for row in quality.write_validated(extracts, str(tmp_path)).collect():
        aside[row.source_table, row.geo_id2] += row.n_copies
    for name, extract in extracts.items():
        stored = rows_of_spark(data_rows(extract))
        passed = rows_of_spark(spark.read.parquet(f"{tmp_path}/passed/{name}").select(*extract.columns))
        assert not passed - stored
        key = extract.columns.index("geo_id2")
        rest = Counter()
        for row, n in (stored - passed).items():
            rest[name, row[key]] += n
        assert rest == Counter({k: n for k, n in aside.items() if k[0] == name})


def test_a_stream_reads_only_the_named_file(spark, tmp_path):
    pages = pd.read_parquet(data_root() / "sf0.001" / "school_pages.parquet")
    pages.iloc[:4].to_parquet(tmp_path / "pages.parquet", index=False)
    Path(tmp_path / "pages.parquet.old").write_bytes((data_root() / "sf0.001" / "school_pages.parquet").read_bytes())
    got = upsert_school_pages(spark, str(tmp_path / "pages.parquet"), str(tmp_path / "table"))
    assert {r.page_id for r in got.collect()} <= set(pages.page_id[:4])
