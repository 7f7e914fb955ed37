"""Models of broadband adoption: splits, trees, logistic regression, k-means, nearest neighbours.

Fits run in MLlib, which aggregates statistics on executors each iteration;
only model-sized results reach Spark's driver.  Every split is a hash of the
block-group key, so it does not change with partitioning or retries.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.values import above, pad_id
from tractwise.operators.clustering import kmeans_centres, nearest_centre
from tractwise.operators.nearest import nearest_rows
from tractwise.plans.features import TIER_ABOVE_3_CUT, stored_features
from tractwise.plans.profiles import FINE_SHARE_COLUMNS, fine_income_shares
from tractwise.session import materialize
from tractwise.sources.crosswalk import BLOCKGROUP_WIDTH
from tractwise.sources.tables import read_table

SEED = 123
TEST_SHARE = 0.30
MODEL_TEST_SHARE = 0.25
TREE_DEPTH = 3
TREE_BINS = 256
KMEANS_K = 3
NEIGHBOURS = 5

# Demographic features of the tier models, in the order the models see them.
DEMOGRAPHIC_FEATURES = (
    "pop_tot", "income_median", "income_0_19k_p", "income_20_24k_p", "income_25_39k_p",
    "income_40_59k_p", "income_60k_plus_p", "white_p", "african_american_p",
    "native_american_p", "asian_p", "hawaiian_pac_islander_p", "hispanic_latino_p",
)
# The centroid components summed to order clusters: incomes of $60,000 and more.
HIGH_INCOME_SHARES = FINE_SHARE_COLUMNS[-6:]


# Splits and metrics.

def split_of(key: str | Column, test_share: float, seed: int = SEED) -> Column:
    """'test' when the first 8 hex digits of md5('<seed>:<key>') mod 10000 fall below the share."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    bucket = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(10000))
    return F.when(bucket < F.lit(int(round(test_share * 10000))), F.lit("test")).otherwise(
        F.lit("train"))


def binary_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted"
                   ) -> DataFrame:
    """Per split: n, accuracy, F1 of class 1 and the four confusion counts."""
    a, p = F.col(actual) == 1, F.col(predicted) == 1
    counts = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(a & p).alias("tp"),
        F.count_if(~a & p).alias("fp"), F.count_if(a & ~p).alias("fn"),
        F.count_if(~a & ~p).alias("tn"))
    f1 = F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    return counts.select("split", "n",
                         ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
                         f1.cast("double").alias("f1"), "tp", "fp", "fn", "tn")


def accuracy_by_split(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"))


def confusion(scored: DataFrame, split: str = "test") -> DataFrame:
    """Counts per (actual, predicted) in {0, 1}², empty cells as 0."""
    rows = scored.where(F.col("split") == split)
    cells = rows.agg(*[F.count_if((F.col("actual") == a) & (F.col("predicted") == p))
                       .alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)])
    return cells.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.col(f"c{a}{p}").alias("n")) for a in (1, 0) for p in (1, 0)])))


def _assemble(df: DataFrame, columns) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


# Decision trees on the demographic features.

def tier_rows(features: DataFrame, label: Column) -> DataFrame:
    """Rows with every demographic feature present, with label and 25% test split."""
    complete = features.na.drop(subset=list(DEMOGRAPHIC_FEATURES))
    return complete.select("blockgroup", *DEMOGRAPHIC_FEATURES, label.alias("actual"),
                           split_of("blockgroup", MODEL_TEST_SHARE).alias("split"))


def fit_tree(rows: DataFrame, seed: int = SEED):
    """Fit a depth-3 Gini tree on the train rows; return (model, assembled rows)."""
    data = materialize(_assemble(rows, DEMOGRAPHIC_FEATURES)
                       .withColumn("label", F.col("actual").cast("double")))
    # 256 candidate thresholds per feature keep splits close to exact-split trees;
    # the split statistics grow with bins x features x nodes, not with rows.
    tree = DecisionTreeClassifier(maxDepth=TREE_DEPTH, impurity="gini", seed=seed,
                                  maxBins=TREE_BINS, leafCol="leaf")
    model = tree.fit(data.where(F.col("split") == "train"))
    return model, data


def score_tree(model, data: DataFrame) -> DataFrame:
    return model.transform(data).select(
        "blockgroup", "split", "actual", F.col("prediction").cast("int").alias("predicted"),
        F.col("leaf").cast("int").alias("leaf"))


def binary_tier_rows(features: DataFrame) -> DataFrame:
    return tier_rows(features, above("pcat_10x1_mean", TIER_ABOVE_3_CUT))


def multiclass_tier_rows(features: DataFrame) -> DataFrame:
    rows = features.where(F.col("pcat_10x1_mean").isNotNull())
    return tier_rows(rows, F.round("pcat_10x1_mean", 0).cast("int"))


_NODE = re.compile(r"^(\s*)(If|Else|Predict)(.*)$")
_TEST = re.compile(r"\(feature (\d+) (<=|>) ([^)]+)\)")


def _leaf_rules(model, names) -> list[str]:
    """Leaf rules by walking the indented debug text with an explicit stack."""
    rules: list[str] = []
    stack: list[tuple[int, str]] = []
    for line in model.toDebugString.splitlines()[1:]:
        m = _NODE.match(line)
        if not m:
            continue
        indent, kind = len(m.group(1)), m.group(2)
        while stack and stack[-1][0] > indent:
            stack.pop()
        if kind == "Predict":
            rules.append(" AND ".join(t for _, t in stack) if stack else "TRUE")
            continue
        test = _TEST.search(m.group(3))
        text = f"{names[int(test.group(1))]} {test.group(2)} {test.group(3)}"
        if kind == "If":
            stack.append((indent, text))
        else:
            stack[-1] = (indent, text)
    return rules


def segments(model, data: DataFrame, spark: SparkSession) -> DataFrame:
    """One row per leaf: rule, training rows reaching it, positives, majority class."""
    rules = _leaf_rules(model, DEMOGRAPHIC_FEATURES)
    rule_table = spark.createDataFrame(list(enumerate(rules)), "leaf_id int, rule string")
    counts = score_tree(model, data.where(F.col("split") == "train")).groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n_train"), F.count_if(F.col("actual") == 1).alias("n_positive"))
    return (rule_table.join(counts, rule_table["leaf_id"] == counts["leaf"], "left")
            .select("leaf_id", "rule", F.coalesce("n_train", F.lit(0)).alias("n_train"),
                    F.coalesce("n_positive", F.lit(0)).alias("n_positive"))
            .withColumn("predicted", F.when(2 * F.col("n_positive") > F.col("n_train"), 1)
                        .otherwise(0)))


def _tree_tests(model) -> list[tuple[int, float]]:
    """Feature number and threshold of every test in the tree."""
    tests = (_TEST.search(line) for line in model.toDebugString.splitlines() if line.lstrip().startswith("If"))
    return [(int(test[1]), float(test[3])) for test in tests]


def shuffled_accuracy(model, data: DataFrame, names) -> DataFrame:
    """Per feature: how often the tree tests it, its accuracy, and the accuracy expected once the feature is shuffled.

    The tree sees of a feature only which thresholds it passes.  Shuffled, a row's value falls between
    two thresholds as often as values of all rows do, so the mean over all orders is exact: the
    accuracy with every row moved between two thresholds, weighted by the share of rows found there.
    No column is gathered or sorted, and each row is scored at most once per threshold and feature.
    """
    spark = data.sparkSession
    tests = _tree_tests(model)
    between = []
    for feature in sorted({f for f, _ in tests}):
        cuts = [-math.inf, *sorted({cut for f, cut in tests if f == feature}), math.inf]
        between += [(feature, low, high) for low, high in zip(cuts, cuts[1:])]
    right = (F.col("prediction") == F.col("actual")).cast("double")
    accuracy = model.transform(data).agg(F.avg(right)).first()[0]
    counts = spark.createDataFrame([(i, name, sum(f == i for f, _ in tests)) for i, name in enumerate(names)],
                                   "place int, feature string, n_splits int")
    if not between:
        same = F.lit(accuracy).cast("double")
        return counts.select("feature", "n_splits", same.alias("accuracy"), same.alias("shuffled_accuracy"))
    spans = F.array(*[F.struct(F.lit(f).alias("place"), F.lit(low).alias("low"), F.lit(high).alias("high")) for f, low, high in between])
    moved = data.select("actual", *names, F.inline(spans))
    own = F.element_at(F.array(*[F.col(name).cast("double") for name in names]), F.col("place") + 1)
    moved = moved.withColumn("found", ((own > F.col("low")) & (own <= F.col("high"))).cast("double")).select(
        "actual", "place", "high", "found",
        *[F.when(F.col("place") == i, F.col("high")).otherwise(F.col(name)).alias(name) for i, name in enumerate(names)])
    expected = (model.transform(_assemble(moved, names)).groupBy("place", "high")
                .agg((F.avg(right) * F.avg("found")).alias("part")).groupBy("place").agg(F.sum("part").alias("shuffled")))
    return counts.join(expected, "place", "left").select(
        "feature", "n_splits", F.lit(accuracy).cast("double").alias("accuracy"),
        F.when(F.col("n_splits") == 0, F.lit(accuracy)).otherwise(F.col("shuffled")).cast("double").alias("shuffled_accuracy"))


# Logistic regression on income shares, with the supplied label.

def supplied_labels(labels: DataFrame) -> DataFrame:
    """Labels keyed by padded block group; NULL labels dropped, exact repeats once."""
    return (labels.where(F.col("bcat_10x1").isNotNull())
            .select(pad_id("blockgroup", BLOCKGROUP_WIDTH).alias("blockgroup"),
                    F.col("bcat_10x1").cast("int").alias("actual"))
            .distinct())


def income_rows(shares: DataFrame, labels: DataFrame) -> DataFrame:
    complete = shares.na.drop(subset=list(FINE_SHARE_COLUMNS))
    return complete.join(supplied_labels(labels), "blockgroup").select(
        "blockgroup", *FINE_SHARE_COLUMNS, "actual",
        split_of("blockgroup", MODEL_TEST_SHARE).alias("split"))


def fit_penalized_logit(data: DataFrame):
    """Minimise ½|w|² + Σ log(1 + exp(-y(w·x + b))) over train rows, b unpenalised.

    MLlib minimises (1/n) Σ loss + λ/2 |w|², so λ = 1/n gives the same optimum;
    without standardisation the penalty applies to the raw coefficients.
    """
    train = data.where(F.col("split") == "train")
    n_train = train.count()
    lr = LogisticRegression(regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=500,
                            tol=1e-10, family="binomial")
    return lr.fit(train)


def score_logit(model, data: DataFrame) -> DataFrame:
    prob = vector_to_array(F.col("probability"))[1]
    return model.transform(data).select(
        "blockgroup", "split", "actual", prob.alias("probability"),
        F.when(prob > 0.5, 1).otherwise(0).alias("predicted"))


def income_logit(spark: SparkSession, base_dir: str):
    rows = income_rows(fine_income_shares(read_table(spark, base_dir, "acs_income_brackets")),
                       read_table(spark, base_dir, "area_labels"))
    data = materialize(_assemble(rows, FINE_SHARE_COLUMNS)
                       .withColumn("label", F.col("actual").cast("double")))
    return fit_penalized_logit(data), data


# K-means on income shares.

def cluster_incomes(shares: DataFrame, k: int = KMEANS_K, seed: int = SEED) -> DataFrame:
    """blockgroup and income_cluster, clusters numbered by their high-income share."""
    complete = shares.na.drop(subset=list(FINE_SHARE_COLUMNS))
    data = materialize(complete.select("blockgroup", *FINE_SHARE_COLUMNS))
    centres = kmeans_centres(data, FINE_SHARE_COLUMNS, k, "blockgroup", seed)
    if not len(centres):
        return data.select("blockgroup", F.lit(None).cast("int").alias("income_cluster"))
    high = [FINE_SHARE_COLUMNS.index(c) for c in HIGH_INCOME_SHARES]
    centres = centres[centres[:, high].sum(axis=1).argsort(kind="stable")]
    return data.select("blockgroup", nearest_centre(FINE_SHARE_COLUMNS, centres).alias("income_cluster"))


def cluster_rows(clusters: DataFrame, labels: DataFrame, k: int = KMEANS_K) -> DataFrame:
    onehot = [(F.col("income_cluster") == i).cast("double").alias(f"cluster_{i}")
              for i in range(k)]
    return clusters.join(supplied_labels(labels), "blockgroup").select(
        "blockgroup", *onehot, "actual", split_of("blockgroup", MODEL_TEST_SHARE).alias("split"))


# Exact k nearest neighbours.

def nearest_neighbour_votes(train: DataFrame, test: DataFrame, features, k: int = NEIGHBOURS) -> DataFrame:
    """Exact k-NN majority vote of a binary label; distance ties go to the smaller key.

    Test rows with equal features share one search.  Every test row gets a row;
    ``predicted`` is NULL where there is no distance to any training row.
    """
    point = [F.col(c).cast("double").alias(c) for c in features]
    near = nearest_rows(test.select(*point), train.select(F.col("blockgroup").alias("name"), "actual", *point), features, k)
    votes = near.groupBy("a").agg((F.sum("p.actual") >= k // 2 + 1).cast("int").alias("predicted"))
    return test.withColumn("a", F.struct(*point)).join(votes, "a", "left").select(
        "blockgroup", F.col("actual").cast("int").alias("actual"), "predicted")


# Jobs of (spark, base_dir).

def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 30% test split of the feature table."""
    return stored_features(spark, base_dir).select(
        "blockgroup", split_of("blockgroup", TEST_SHARE).alias("split"))


def tier_tree_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-3 tree for mean tier above 3: train and test metrics."""
    model, data = fit_tree(binary_tier_rows(stored_features(spark, base_dir)))
    return binary_metrics(score_tree(model, data))


def tier_tree_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tier tree's prediction for every train and test block group."""
    model, data = fit_tree(binary_tier_rows(stored_features(spark, base_dir)))
    return score_tree(model, data).select("blockgroup", "split", "actual", "predicted")


def multiclass_tier_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-3 tree for the rounded mean tier: accuracy per split."""
    model, data = fit_tree(multiclass_tier_rows(stored_features(spark, base_dir)))
    return accuracy_by_split(score_tree(model, data), "actual", "predicted")


def tree_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaves of the tier tree with their rule, size and class mix."""
    model, data = fit_tree(binary_tier_rows(stored_features(spark, base_dir)))
    return segments(model, data, spark)


def tier_tree_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the tier tree's accuracy on test rows owes to each feature."""
    model, data = fit_tree(binary_tier_rows(stored_features(spark, base_dir)))
    return shuffled_accuracy(model, data.where(F.col("split") == "test"), DEMOGRAPHIC_FEATURES)


def income_logit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalised logistic regression of the supplied label on income shares: metrics."""
    model, data = income_logit(spark, base_dir)
    return binary_metrics(score_logit(model, data))


def income_logit_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """The income model's probability and prediction per block group."""
    model, data = income_logit(spark, base_dir)
    return score_logit(model, data)


def income_logit_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the income model on the test split."""
    model, data = income_logit(spark, base_dir)
    return confusion(score_logit(model, data))


def model_feature_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted weight of each income share, and the intercept."""
    model, _ = income_logit(spark, base_dir)
    weights = [(name, float(w)) for name, w in zip(FINE_SHARE_COLUMNS, model.coefficients)]
    weights.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(weights, "feature string, weight double")


def income_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three income clusters of block groups, 0 the poorest."""
    return cluster_incomes(fine_income_shares(read_table(spark, base_dir, "acs_income_brackets")))


def cluster_then_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression of the supplied label on the income cluster alone: accuracy."""
    clusters = cluster_incomes(fine_income_shares(
        read_table(spark, base_dir, "acs_income_brackets")))
    rows = cluster_rows(clusters, read_table(spark, base_dir, "area_labels"))
    data = materialize(_assemble(rows, [f"cluster_{i}" for i in range(KMEANS_K)])
                       .withColumn("label", F.col("actual").cast("double")))
    model = fit_penalized_logit(data)
    return accuracy_by_split(score_logit(model, data), "actual", "predicted")


def knn_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-nearest-neighbour vote of the tier-above-3 label for test block groups."""
    rows = materialize(binary_tier_rows(stored_features(spark, base_dir)))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    return nearest_neighbour_votes(train, test, DEMOGRAPHIC_FEATURES)
