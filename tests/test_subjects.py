"""Subject tables aligned per tract, their revisions, and delivered files, on contents made up for the tests."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tractwise.plans import subjects
from tractwise.plans.deliveries import distinct_names, load_deliveries
from tractwise.plans.tiers import TIER_RECORD_COLUMNS, deliver_records

SCHEMA = "file_id long, file_name string, delivered_at timestamp, content binary"


def _files(spark, *rows):
    return spark.createDataFrame([(i, f"in/{n}/ACS_17_5YR_S{s}_with_ann.csv", datetime(2019, 1, day), bytearray(text.encode()))
                                  for i, (n, s, day, text) in enumerate(rows, 1)], SCHEMA)


def test_tracts_hold_the_figures_of_all_files(spark, tmp_path):
    files = _files(spark, ("a", "0101", 1, "GEO.id2,A,a,B\nId2,first,,\n1,5,x,\n1,5,x,7\n2,6,,\n,9,9,9\n"),
                   ("b", "0101", 1, "C,GEO.id2,A\r\n(X),1,5\r\n3,2,8\r\n"), ("a", "0102", 1, "GEO.id2,A\n3,\n2,-\n"))
    got = {r.geo_id2: [tuple(c) for c in r.cells] for r in subjects.write_subject_tracts(files, str(tmp_path)).collect()}
    assert got == {"1": [("0101_A", "5"), ("0101_B", "7"), ("0101_C", "(X)"), ("0101_a", "x")], "2": [("0101_C", "3"), ("0102_A", "-")], "3": []}
    conflicts = spark.read.parquet(f"{tmp_path}/conflicting_figures").collect()
    assert [tuple(r) for r in conflicts] == [("2", "0101_A", "6", "8")]
    wide = {r.geo_id2: r for r in spark.read.parquet(f"{tmp_path}/wide_tracts").collect()}
    assert len(wide["3"]) == 6 and set(wide["3"][1:]) == {None} and wide["1"]["0101_a_2"] == "x" and wide["2"]["0102_A"] == "-"


def test_names_equal_but_for_case_are_told_apart(spark, tmp_path):
    assert distinct_names(["a", "A", "a_2", "b"]) == ["a", "A_2", "a_2_2", "b"]
    load_deliveries(_files(spark, ("a", "0101", 1, "GEO.id2,A,a\n1,5,x\n")), str(tmp_path))
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/subjects/0101").collect()] == [("1", "5", "x")]


def test_revisions_compare_each_delivery_with_the_one_before(spark, tmp_path):
    files = _files(spark, ("a", "0101", 1, "GEO.id2,A,B\n1,5,6\n2,1,\n3,1,1\n3,2,1\n"), ("a", "0101", 3, "GEO.id2,B,A\n1,6,5.0\n2,4,1\n3,1,1\n4,,2\n"),
                   ("a", "0101", 2, "GEO.id2,A,B\n1,5,6\n2,1,\n3,1,1\n3,,1\n"), ("b", "0101", 1, "GEO.id2,A\n1,0\n"), ("a", "0101", 4, "no table"))
    usable = subjects.usable_deliveries(files, str(tmp_path))
    steps = subjects.delivery_steps(usable)
    got = subjects.revised_figures(subjects.write_records(files.join(steps.select("file_id").distinct(), "file_id", "left_semi"), str(tmp_path)), steps)
    assert {tuple(r) for r in got.collect()} == {(2, "1", "A", "5", "5.0"), (2, "2", "B", None, "4"), (2, "4", "A", None, "2")}


def test_estimates_are_screened_against_tiers(spark):
    cells = "geo_id2 string, cells array<struct<name: string, value: string>>"
    values = [("250,000+", "-"), ("-1.5", "7"), ("3", "(X)"), ("4", "7")]
    tracts = spark.createDataFrame([(f"{k:011d}", [("1_EST_A", a), ("1_EST_B", b), ("1_MOE_A", "1")]) for k, (a, b) in enumerate(values)], cells)
    tiers = spark.createDataFrame([(0, 5), (1, 1), (1, 2), (2, None), (3, 2)], "tractcode long, pcat_10x1 int")
    described = spark.createDataFrame([("1", "Id2", {"EST_A": "Income", "GEO.id": "Id"})], "subject string, geo_id2 string, cells map<string, string>")
    got = {r.measure: r for r in subjects.screen_estimates(tracts, tiers, described).collect()}
    assert set(got) == {"1_EST_A", "1_EST_B"} and got["1_EST_A"].description == "Income"
    assert got["1_EST_A"].n == 3 and got["1_EST_A"].r > 0.98 and (got["1_EST_B"].n, got["1_EST_B"].r) == (2, None)


def test_delivered_csv_is_whole_and_plain(spark, tmp_path):
    rows = [("01", "010010000011", 1, 5, None, 3, None)] * 3 + [("01", "020010000011", 1, 5, 6, 3, 4), (None, None, 1, 5, 6, 3, 4)]
    records = spark.createDataFrame(rows, "tract string, blockgroup string, shape_part int, aland long, awater long, pcat_all int, pcat_10x1 int")
    out = f"{tmp_path}/records"
    got = {tuple(r) for r in deliver_records(records, out).collect()}
    assert got == {("01001", 3, 3 * len("01,010010000011,1,5,,3,\n")), ("02001", 1, len("01,020010000011,1,5,6,3,4\n")), (None, 1, len(",,1,5,6,3,4\n"))}
    for path in tmp_path.glob("records/*/*.csv"):
        head, *lines = path.read_text().splitlines()
        assert head == ",".join(TIER_RECORD_COLUMNS) and len({line.split(",")[1][:5] for line in lines}) == 1
    with pytest.raises(FileExistsError):
        deliver_records(records, out)
    with pytest.raises(Exception):
        deliver_records(records.withColumn("aland", F.raise_error(F.lit("stopped halfway"))), f"{tmp_path}/other")
    assert not (tmp_path / "other").exists()
