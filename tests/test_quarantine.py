"""Splitting survey extracts into usable and set-aside rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tractwise.plans import quality


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sent", [0, 100])
def test_ids_are_not_gathered_in_one_place_to_judge_rows(spark, monkeypatch, sent):
    # Made-up survey rows: repeated, conflicting also by a null only, with a wrong id and without a total.
    usable = [("1500000US610290000011", "610290000011", "5", "a", None)] * 2 + [("1500000US610290000012", "610290000012", "6", None, "a")]
    aside = [("1500000US610290000013", "610290000013", "7", "a", None), ("1500000US610290000013", "610290000013", "7", None, "a"),
             ("x", "610290000014", "8", "a", "b"), ("1500000US610290000015", "610290000015", None, "a", "b")]
    extract = spark.createDataFrame(usable + aside + aside[:1], "geo_id string, geo_id2 string, hd01_vd01 string, hd02_vd01 string, hd01_vd02 string")
    monkeypatch.setattr(quality, "SENT_KEYS", sent)
    passed, set_aside = quality.quarantine(extract, "acs_race")
    assert Counter(map(tuple, passed.select(extract.columns).collect())) == Counter(usable)
    assert sorted(tuple(r)[1:] for r in set_aside.collect()) == [
        ("610290000013", "conflict", 1), ("610290000013", "conflict", 2), ("610290000014", "bad_key", 1), ("610290000015", "bad_total", 1)]
    assert "Join" not in _plan(set_aside)
    assert ("BroadcastHashJoin" in _plan(passed)) == (sent > 0)
