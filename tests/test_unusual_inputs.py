"""Inputs that are rare but valid: bodies, cells and tables made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tractwise.functions.values import is_count, is_decimal
from tractwise.plans.models import nearest_neighbour_votes
from tractwise.plans.statistics import TIER, cohort_association
from tractwise.sources.crosswalk import parse_responses
from tractwise.sources.tables import read_table


def test_tables_show_files_added_later(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    assert read_table(spark, str(tmp_path), "t").count() == 3
    spark.range(4).write.mode("append").parquet(path)
    assert read_table(spark, str(tmp_path), "t").count() == 7


@pytest.mark.parametrize("body, status, rows", [
    ('{"rows": [{"tract": "1", "blockgroup": 2.0}]}', "ok", [(1, 2)]),
    (' {"rows": []} \n', "ok", []),
    ('{"rows": [7]}', "ok", [(None, None)]),
    ('{"rows": []} x', "unparseable", None),
    ('{"rows": []}]', "unparseable", None),
    ('{"rows": []}}', "unparseable", None),
    ('{"rows": []}, 1', "unparseable", None),
    ('{"rows": [', "unparseable", None),
    ("", "unparseable", None),
    ('{"error": null}', "error_body", None),
    ('{"rows": {}, "Error": 1}', "no_rows_array", None),
    ("[1]", "no_rows_array", None),
    ("null", "no_rows_array", None)])
def test_crosswalk_bodies(spark, body, status, rows):
    row = parse_responses(spark.createDataFrame([(body,)], "body string")).first()
    assert (row["body_status"], row["rows"] and [tuple(r) for r in row["rows"]] or row["rows"]) == (status, rows)


def test_numbers_end_where_the_text_ends(spark):
    cells = spark.createDataFrame([("12",), ("12\n",), ("1.5",), ("1.5\r\n",)], "c string")
    assert [tuple(r) for r in cells.coalesce(1).select(is_count("c"), is_decimal("c")).collect()] == [
        (True, True), (False, False), (False, True), (False, False)]


def test_empty_cohorts_give_one_row_of_nulls(spark, sf001):
    from tractwise.plans.features import features_from
    row = cohort_association(features_from(spark, sf001).limit(0), "low_income_hispanic", "high_income_hispanic").first()
    assert (row["n"], row["statistic"], row["p_value"]) == (0, None, None)


def test_neighbours_answer_every_test_row(spark):
    rows = spark.createDataFrame([(str(i), i % 2, float(i), float(i)) for i in range(8)], "blockgroup string, actual int, income_median double, pop_tot double")
    features = ["income_median", "pop_tot"]
    alone = nearest_neighbour_votes(rows.limit(0), rows, features)
    assert [r["predicted"] for r in alone.collect()] == [None] * 8
    assert nearest_neighbour_votes(rows, rows, features).where("predicted IS NOT NULL").count() == 8
