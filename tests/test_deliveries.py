"""Delivered CSV files and archives become subject tables; unusable ones are set aside."""

from __future__ import annotations

import io
import zipfile
from collections import Counter
from datetime import datetime

import pandas as pd

from tractwise.plans.deliveries import load_deliveries, subject_cells, subject_delivery_load

from .conftest import data_root

HEAD = "GEO.id,GEO.id2,GEO.display-label,A,B\r\nId,Id2,Geography,first,second\r\n"


def _zip(member: str, text: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(member, text)
    return out.getvalue()


def test_load_keeps_latest_usable_files(spark, tmp_path):
    # All file contents below are made up for this test, damaged ones included.
    name = "in/01/ACS_17_5YR_S0101_with_ann"
    archive = _zip("ACS_17_5YR_S0101_with_ann.csv", "GEO.id2,B,GEO.id,C\n9,x,1,\n9,x,1,\n")
    rows = [
        (1, f"{name}.csv", 1, (HEAD + "x,7,L,old,old\r\n").encode()),
        (2, f"{name}.csv", 2, (HEAD + 'x,7,"L, M","250,000+","say ""a""\nb"\r\nx,8,L,,5\r\n\r\n').encode()),
        (3, f"{name}.csv", 3, b"<html>GEO.id2 is not a column here</html>"),
        (4, f"{name}.zip", 1, archive),
        (5, f"{name}.zip", 2, archive[:-30]),
        (6, "in/01/readme.txt", 1, b""),
        (7, f"{name}.csv\n", 9, HEAD.encode()),
        (8, "in/02/ACS_17_5YR_S0102_with_ann.zip", 1, _zip("other.csv", HEAD)),
        (9, "in/03/ACS_17_5YR_S0103_with_ann.csv", 1, b""),
    ]
    files = spark.createDataFrame([(i, n, datetime(2019, 1, d), bytearray(c)) for i, n, d, c in rows],
                                  "file_id long, file_name string, delivered_at timestamp, content binary")
    cells = Counter(map(tuple, subject_cells(load_deliveries(files, str(tmp_path))).collect()))
    assert cells == Counter({("0101", "7", "A", "250,000+"): 1, ("0101", "7", "B", 'say "a"\nb'): 1, ("0101", "8", "A", None): 1,
                             ("0101", "8", "B", "5"): 1, ("0101", "9", "B", "x"): 2, ("0101", "9", "C", None): 2})
    unusable = {r.file_id: r.reason for r in spark.read.parquet(f"{tmp_path}/unusable_files").collect()}
    assert unusable == {3: "columns", 5: "archive", 6: "name", 7: "name", 8: "archive", 9: "columns"}
    table = spark.read.parquet(f"{tmp_path}/subjects/0101")
    assert set(table.columns) == {"GEO.id", "GEO.id2", "GEO.display-label", "A", "B", "C"} and table.count() == 4
    assert {r["GEO.display-label"] for r in table.collect()} == {"L, M", "L", None}


def test_load_of_no_files(spark, tmp_path):
    files = spark.createDataFrame([], "file_id long, file_name string, delivered_at timestamp, content binary")
    assert subject_cells(load_deliveries(files, str(tmp_path))).count() == 0


def test_cells_equal_those_read_with_pandas(spark, sf001):
    raw = pd.read_parquet(data_root() / "sf0.01" / "delivered_files.parquet").sort_values(["delivered_at", "file_id"])
    expected, latest = 0, {}
    for row in raw.itertuples():
        try:
            source = io.BytesIO(row.content)
            if row.file_name.endswith(".zip"):
                source = zipfile.ZipFile(source).open(row.file_name.rsplit("/", 1)[1][:-3] + "csv")
            table = pd.read_csv(source, dtype=str, keep_default_na=False)
        except (zipfile.BadZipFile, pd.errors.ParserError):
            continue
        if "GEO.id2" in table:
            latest[row.file_name] = table[table["GEO.id2"] != "Id2"]
    expected = Counter()
    for name, table in latest.items():
        for column in table.columns.difference(["GEO.id", "GEO.id2", "GEO.display-label"]):
            expected.update((name[-17:-13], k, column, v or None) for k, v in zip(table["GEO.id2"], table[column]))
    assert Counter(map(tuple, subject_delivery_load(spark, sf001).collect())) == expected
