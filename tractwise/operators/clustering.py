"""K-means that tries many starts without reading all rows for each.

A weighted sample that favours points far from the mean stands for the whole
table: its size is bounded, and its weighted cost is near the cost over all rows
for any centres.  Many starts run on the sample.  The cost over all rows decides
between the best of them, and the winner's centres are moved over all rows until
they rest, one grouped aggregation per step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Expected size of the sample, whatever the size of the table.
SAMPLE_ROWS = 10_000
STARTS = 20
FINALISTS = 3
MAX_STEPS = 300
#: Movement of a centre, relative to the largest coordinate, that is rounding only.
AT_REST = 1e-12


def _distance2(features: list[str], centre) -> str:
    return "(" + " + ".join(f"pow(`{c}` - ({float(v)!r}D), 2)" for c, v in zip(features, centre)) + ")"


def _distances(features: list[str], centres: np.ndarray) -> str:
    return "array(" + ", ".join(_distance2(features, c) for c in centres) + ")"


def _sample(points: DataFrame, features: list[str], key: str, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights of the sample; a small table is taken whole."""
    n, *moments = points.agg(F.count("*"), *(F.avg(c) for c in features), *(F.var_pop(c) for c in features)).first()
    if not n:
        return np.zeros((0, len(features))), np.zeros(0)
    mean, spread = moments[:len(features)], sum(moments[len(features):])
    far = f"{_distance2(features, mean)} / {float(spread)!r}D" if spread > 0 else "1D"
    drawn = (points.withColumn("_chance", F.expr(f"least(1D, {SAMPLE_ROWS / (2 * n)!r}D * (1 + {far}))"))
             .where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) / F.lit(float(1 << 52)) < F.col("_chance"))
             .orderBy(key).select(*features, (1 / F.col("_chance")).alias("_weight")).toPandas().to_numpy(float))
    return drawn[:, :-1], drawn[:, -1]


def _one_start(points: np.ndarray, weights: np.ndarray, k: int, draw: np.random.Generator) -> tuple[float, np.ndarray]:
    """Cost and centres reached from one random start, far points likelier to begin a cluster."""
    apart = lambda centres: ((points[:, None] - centres) ** 2).sum(2)
    centres = points[[draw.choice(len(points), p=weights / weights.sum())]]
    while len(centres) < k:
        chance = apart(centres).min(1) * weights
        if not chance.sum():
            break
        centres = np.vstack([centres, points[draw.choice(len(points), p=chance / chance.sum())]])
    for _ in range(MAX_STEPS):
        owner = apart(centres).argmin(1)
        moved = np.stack([np.average(points[owner == j], axis=0, weights=weights[owner == j]) if (owner == j).any() else centre
                          for j, centre in enumerate(centres)])
        if np.array_equal(moved, centres):
            break
        centres = moved
    return float(apart(centres).min(1) @ weights), centres


def kmeans_centres(points: DataFrame, features, k: int, key: str, seed: int = 0) -> np.ndarray:
    """Centres of ``k`` clusters of complete rows; fewer if there are fewer distinct points.

    ``points`` is read once per step, so pass a stored or checkpointed table.
    """
    features = list(features)
    sample, weights = _sample(points, features, key, seed)
    if not len(sample):
        return np.zeros((0, len(features)))
    draw = np.random.default_rng(seed)
    found = sorted((_one_start(sample, weights, k, draw) for _ in range(STARTS)), key=lambda start: start[0])
    distinct = {round(cost, 9): centres for cost, centres in reversed(found)}
    finalists = [distinct[cost] for cost in sorted(distinct)][:FINALISTS]
    costs = points.agg(*(F.expr(f"sum(array_min({_distances(features, c)}))") for c in finalists)).first()
    centres = finalists[int(np.argmin(costs))]
    for _ in range(MAX_STEPS):
        means = points.groupBy(nearest_centre(features, centres).alias("_owner")).agg(*(F.avg(c) for c in features)).collect()
        moved = centres.copy()
        for owner, *mean in means:
            moved[owner] = mean
        still = np.abs(moved - centres).max() <= AT_REST * max(np.abs(centres).max(), 1e-300)
        centres = moved
        if still:
            break
    return centres


def nearest_centre(features, centres: np.ndarray):
    """Column: index of the centre nearest to a row, the first of equally near ones."""
    # Half the squared distance, less the part that is the same for all centres.
    apart = (f"struct({float(centre @ centre) / 2!r}D" + "".join(f" - `{c}` * ({float(v)!r}D)" for c, v in zip(features, centre))
             + f" AS apart, {j} AS centre)" for j, centre in enumerate(centres))
    return F.expr(f"array_min(array({', '.join(apart)})).centre")
