"""Models checked against independent solutions and the laws their results must obey."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from tractwise.operators import clustering
from tractwise.operators.density import kernel_density
from tractwise.plans import models, statistics
from tractwise.plans.features import features_from
from tractwise.plans.profiles import FINE_SHARE_COLUMNS, fine_income_shares
from tractwise.sources.tables import read_table


def _newton_logit(X: np.ndarray, y01: np.ndarray) -> np.ndarray:
    """Minimise ½|w|² + Σ log(1 + exp(-y(w·x + b))) with b unpenalised."""
    y = np.where(y01 == 1, 1.0, -1.0)
    Xa = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xa.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(y * (Xa @ w)))
        g = -(Xa.T @ (y * p))
        g[:-1] += w[:-1]
        H = Xa.T @ (Xa * (p * (1 - p))[:, None])
        H[np.arange(X.shape[1]), np.arange(X.shape[1])] += 1
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_regression_reaches_the_penalised_optimum(spark, sf001):
    model, data = models.income_logit(spark, sf001)
    train = data.where("split = 'train'").select(*FINE_SHARE_COLUMNS, "actual").toPandas()
    w = _newton_logit(train[list(FINE_SHARE_COLUMNS)].to_numpy(float), train.actual.to_numpy())
    got = np.append(np.array(model.coefficients), model.intercept)
    assert np.abs(got - w).max() < 1e-4


def test_kmeans_assignment_and_cost(spark, sf001):
    shares = fine_income_shares(read_table(spark, sf001, "acs_income_brackets")).na.drop()
    labelled = models.cluster_incomes(shares).join(shares, "blockgroup").toPandas()
    X = labelled[list(FINE_SHARE_COLUMNS)].to_numpy(float)
    labels = labelled.income_cluster.to_numpy()
    centres = np.array([X[labels == c].mean(0) for c in range(3)])
    d = ((X[:, None, :] - centres[None]) ** 2).sum(2)
    assert (d[np.arange(len(X)), labels] <= d.min(1) + 1e-12).all()
    high = [FINE_SHARE_COLUMNS.index(c) for c in models.HIGH_INCOME_SHARES]
    assert list(np.argsort(centres[:, high].sum(1))) == [0, 1, 2]
    wss = d[np.arange(len(X)), labels].sum()
    data = models._assemble(shares, FINE_SHARE_COLUMNS).cache()
    best = min(KMeans(k=3, seed=s, maxIter=300, tol=0.0).fit(data).summary.trainingCost
               for s in range(10))
    assert wss <= 1.02 * best


def test_tree_segments_partition_the_training_rows(spark, sf001):
    segs = models.tree_segments(spark, sf001).collect()
    rows = models.binary_tier_rows(features_from(spark, sf001)).where("split = 'train'")
    n_train = rows.count()
    assert 1 <= len(segs) <= 8 and sum(s.n_train for s in segs) == n_train
    hits = rows.select(sum(F.expr(s.rule).cast("int") for s in segs).alias("h"))
    assert hits.where("h != 1").count() == 0
    for s in segs:
        assert s.predicted == (1 if 2 * s.n_positive > s.n_train else 0)


def test_tree_predictions_follow_the_leaves(spark, sf001):
    model, data = models.fit_tree(models.binary_tier_rows(features_from(spark, sf001)))
    scored = models.score_tree(model, data)
    per_leaf = scored.groupBy("leaf").agg(F.countDistinct("predicted").alias("k"))
    assert per_leaf.where("k > 1").count() == 0
    report = {r.split: r for r in models.binary_metrics(scored).collect()}
    assert set(report) == {"train", "test"}


def test_bootstrap_intervals_are_near_the_normal_interval(spark, sf001):
    boot = {r.pcat_10x1_mean: r for r in statistics.bootstrap_mean_interval(spark, sf001).collect()}
    normal = {r.pcat_10x1_mean: r for r in statistics.group_mean_interval(spark, sf001).collect()}
    spread = {r.pcat_10x1_mean: r for r in statistics.group_distribution(spark, sf001)
              .where("measure = 'income_median'").collect()}
    for tier, b in boot.items():
        n = normal[tier]
        assert b.n == n.n and b.mean_income == pytest.approx(n.mean_income)
        assert spread[tier].min <= b.lower <= b.mean_income <= b.upper <= spread[tier].max
        if b.n >= 30:
            half = (n.upper - n.lower) / 2 / 1.96
            assert abs(b.lower - n.lower) <= 0.25 * half
            assert abs(b.upper - n.upper) <= 0.25 * half


def test_sketch_quartiles_are_within_rank_error(spark, sf001):
    feats = features_from(spark, sf001).toPandas()
    for r in statistics.approx_group_quantiles(spark, sf001).collect():
        values = np.sort(feats.loc[feats.pcat_10x1_mean == r.pcat_10x1_mean, r.measure]
                         .dropna().to_numpy(float))
        n = len(values)
        assert r.n == n and r.min == values[0] and r.max == values[-1]
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = np.nonzero(values == q)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_nearest_neighbours_are_exact_on_clustered_rows(spark):
    # Made-up rows for the test: a third share one income and population, as
    # top-coded areas might, the rest are spread out.
    rng = np.random.default_rng(7)
    n = 900
    income = np.where(np.arange(n) % 3 == 0, 250000.0, rng.uniform(5000, 200000, n).round())
    pop = np.where(np.arange(n) % 3 == 0, 1200.0, rng.integers(100, 5000, n).astype(float))
    share = rng.uniform(0, 1, n).round(4)
    label = (rng.uniform(0, 1, n) < 0.4).astype(int)
    keys = [f"{i:012d}" for i in range(n)]
    rows = list(zip(keys, income.tolist(), pop.tolist(), share.tolist(), label.tolist()))
    df = spark.createDataFrame(rows, "blockgroup string, income_median double, pop_tot double, "
                               "white_p double, actual int")
    test_idx = set(range(0, n, 4))
    train = df.where(~F.col("blockgroup").isin([keys[i] for i in test_idx]))
    test = df.where(F.col("blockgroup").isin([keys[i] for i in test_idx]))
    got = {r.blockgroup: r.predicted for r in models.nearest_neighbour_votes(
        train, test, ["income_median", "pop_tot", "white_p"]).collect()}
    X = np.column_stack([income, pop, share])
    train_idx = np.array([i for i in range(n) if i not in test_idx])
    for i in sorted(test_idx):
        d2 = ((X[train_idx] - X[i]) ** 2).sum(1)
        order = np.lexsort((np.array(keys)[train_idx], d2))[:5]
        assert got[keys[i]] == int(label[train_idx][order].sum() >= 3)
    assert len(got) == len(test_idx)


def test_equal_points_are_compared_once(spark):
    # Made-up rows for the test: half of them are the same point, some lack a feature.
    rng = np.random.default_rng(3)
    rows = [(f"{i:05d}", *((50000.0, 900.0, 0.5) if i % 2 else rng.integers(1, 60, 3).astype(float).tolist()), int(rng.integers(0, 2)))
            for i in range(1200)]
    schema = "blockgroup string, income_median double, pop_tot double, white_p double, actual int"
    train, test = spark.createDataFrame(rows[:900], schema), spark.createDataFrame(rows[900:] + [("x", None, 1.0, 1.0, 1)], schema)
    got = {r.blockgroup: r.predicted for r in models.nearest_neighbour_votes(
        train, test, ["income_median", "pop_tot", "white_p"]).collect()}
    want = {"x": None}
    for key, *point, _ in rows[900:]:
        near = sorted((sum((a - b) ** 2 for a, b in zip(point, other[1:4])), other[0], other[4]) for other in rows[:900])[:5]
        want[key] = int(sum(label for *_, label in near) >= 3)
    assert got == want


def test_many_starts_find_the_best_of_several_optima(spark):
    # Made-up points for the test: nine tight groups, where single starts often end in a worse split.
    rng = np.random.default_rng(5)
    centres = np.array([(x, y) for x in (0, 10, 21) for y in (0, 12, 25)], dtype=float)
    points = np.repeat(centres, 3000, axis=0) + rng.normal(0, 0.3, (27000, 2))
    df = spark.createDataFrame(pd.DataFrame({"id": range(len(points)), "a": points[:, 0], "b": points[:, 1]})).cache()
    found = clustering.kmeans_centres(df, ["a", "b"], 9, "id", seed=1)
    assert np.abs(found[np.lexsort(found.round().T[::-1])] - centres).max() < 0.1
    assert len(clustering.kmeans_centres(df.limit(0), ["a", "b"], 9, "id")) == 0
    assert len(clustering.kmeans_centres(df.where("id = 3"), ["a", "b"], 9, "id")) == 1


def test_density_equals_the_direct_sum(spark):
    # Made-up values for the test: a dense group, a far outlier, and groups without a density.
    rng = np.random.default_rng(8)
    values = {"far": np.append(rng.normal(0, 1, 4000), 12.0), "two": np.array([1.0, 2.0]),
              "same": np.array([3.0, 3.0]), "one": np.array([4.0])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs] + [("two", None)], "g string, value double")
    got = kernel_density(df, ["g"]).toPandas()
    assert set(got.g) == {"far", "two"} and len(got) == 200
    for g, rows in got.groupby("g"):
        v = values[g]
        h = v.std(ddof=1) * len(v) ** -0.2
        direct = np.exp(-0.5 * ((rows.x.to_numpy()[:, None] - v) / h) ** 2).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(rows.density, direct, rtol=1e-9)
