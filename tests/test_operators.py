"""Reusable operators against direct computations on made-up data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractwise.operators.aggregates import group_mean_all, null_profile
from tractwise.operators.joins import prefix_columns
from tractwise.operators.quantiles import approx_group_quantiles, exact_group_quantiles
from tractwise.operators.resample import bootstrap_mean_intervals


def _made_up_groups(spark, n=6000, seed=3):
    # Made-up values for the test: group "big" holds most rows and a long run of
    # one repeated value; "one" has a single value; some values are NULL.
    rng = np.random.default_rng(seed)
    groups = rng.choice(["big", "small", "one"], size=n, p=[0.8, 0.2, 0.0]).tolist()
    values = rng.normal(50, 10, n).round(1)
    values[: n // 3] = 70.0
    rows = [(f"k{i:06d}", g, float(v)) for i, (g, v) in enumerate(zip(groups, values))]
    rows += [("k_one", "one", 5.0), ("k_null", "small", None)]
    return spark.createDataFrame(rows, "key string, g string, v double").repartition(13)


def test_exact_quantiles_match_numpy(spark):
    df = _made_up_groups(spark)
    got = {r.g: r for r in exact_group_quantiles(df, ["g"], "v").collect()}
    pdf = df.toPandas().dropna()
    for g, part in pdf.groupby("g"):
        vals = np.sort(part.v.to_numpy())
        want = np.percentile(vals, [0, 25, 50, 75, 100])
        r = got[g]
        assert r.n == len(vals)
        assert [r.min, r.q1, r.median, r.q3, r.max] == pytest.approx(want.tolist())


def test_sketch_quantiles_bounds(spark):
    df = _made_up_groups(spark)
    for r in approx_group_quantiles(df, ["g"], "v").collect():
        assert r.min <= r.q1 <= r.median <= r.q3 <= r.max


def test_bootstrap_single_value_and_bounds(spark):
    df = _made_up_groups(spark)
    out = {r.g: r for r in bootstrap_mean_intervals(df, "g", "v", replicates=200).collect()}
    assert out["one"].lower == out["one"].upper == 5.0
    assert out["big"].lower <= out["big"].mean <= out["big"].upper


def test_bootstrap_draws_each_distinct_value_once(spark):
    """A hundred thousand rows of nine values give the interval of the mean, whatever the partitions."""
    rows = spark.range(100_000).select(F.when(F.col("id") % 4 > 0, "g").alias("g"), (F.col("id") % 9).alias("v"))
    first, again = ({r.g: tuple(r) for r in bootstrap_mean_intervals(df, "g", "v").collect()} for df in (rows, rows.repartition(3)))
    assert first == again and set(first) == {"g", None}
    for _, n, mean, lower, upper in first.values():
        error = 1.96 * (60 / 9 / n) ** 0.5
        assert abs(lower - mean + error) < 0.25 * error and abs(upper - mean - error) < 0.25 * error


def test_group_mean_all_and_null_profile(spark):
    df = spark.createDataFrame([("a", 1, 2.0, "x"), ("a", 3, None, "y"), ("b", 5, 4.0, None)],
                               "k string, i int, d double, s string")
    means = {r.k: (r.i, r.d) for r in group_mean_all(df, ["k"]).collect()}
    assert means == {"a": (2.0, 2.0), "b": (5.0, 4.0)}
    prof = {r.column_name: (r.data_type, r.n_null, r.n_non_null)
            for r in null_profile(df).collect()}
    assert prof["d"] == ("double", 1, 2) and prof["s"] == ("string", 1, 2)


def test_prefix_columns_keeps_the_key(spark):
    df = spark.createDataFrame([("a", 1)], "blockgroup string, hd01_vd01 int")
    assert prefix_columns(df, "acs_race", keep=["blockgroup"]).columns == [
        "blockgroup", "acs_race_hd01_vd01"]
