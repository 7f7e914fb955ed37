"""Properties over generated inputs: bins conserve totals, splits are stable."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tractwise.plans.models import split_of
from tractwise.plans.profiles import coarse_income_shares, fine_income_shares
from tractwise.sources.survey import area_rows

from .helpers import extract

brackets = st.lists(st.integers(min_value=0, max_value=500), min_size=16, max_size=16)


@settings(max_examples=5, deadline=None)
@given(st.lists(brackets, min_size=1, max_size=20))
def test_exhaustive_brackets_give_shares_that_add_to_one(spark, areas):
    rows = []
    for i, counts in enumerate(areas):
        total = sum(counts)
        row = {"geo_id2": f"{i:012d}", "hd01_vd01": str(total)}
        row.update({f"hd01_vd{j:02d}": str(c) for j, c in zip(range(2, 18), counts)})
        rows.append(row)
    df = extract(spark, rows, 17)
    kept = [c for c in areas if sum(c) > 99]
    for shares in (coarse_income_shares(df), fine_income_shares(df).drop("households")):
        out = shares.collect()
        assert len(out) == len(kept)
        for r in out:
            assert abs(sum(r[1:]) - 1.0) < 1e-9


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789", min_size=12, max_size=12), min_size=1,
                max_size=50, unique=True))
def test_split_depends_only_on_the_key(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "blockgroup string")
    one = {r.blockgroup: r.s for r in df.select("blockgroup", split_of("blockgroup", 0.3).alias("s"))
           .collect()}
    many = {r.blockgroup: r.s for r in df.repartition(7).select(
        "blockgroup", split_of("blockgroup", 0.3).alias("s")).collect()}
    assert one == many and set(one.values()) <= {"train", "test"}


def test_cleaning_ignores_row_order_and_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/acs_race.parquet")
    a = area_rows(raw)
    b = area_rows(raw.repartition(5, F.rand(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
