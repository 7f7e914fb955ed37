"""Classify text quality with a sparse ensemble of readable rules.

Shallow trees are grown on labelled documents; every path through them, whole or
cut short, becomes a rule such as ``symbol_share > 0.2 AND word_length <= 6``.  A
lasso logistic regression weighs the rules and drops most of them, and what is
left is compiled into one Spark column expression over text statistics.

Null and empty texts have all statistics 0 and are scored like any other; with
only one label to learn from, every text scores that label's share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tractwise.llm import text_arrays
from tractwise.llm.tables import saved
from tractwise.llm.text_statistics import MEASURES, describe
from tractwise.sources.tables import read_table

#: Labelled documents per label that the rules are learned from, chosen by a hash of the id.
MAX_LABELLED = 5000
TREES = 12
DEPTH = 3
PENALTY = 0.002


@F.arrow_udf(StructType([StructField(name, DoubleType()) for name in MEASURES]))
def statistics(texts: pa.Array) -> pa.Array:
    """Statistics of each text as one struct."""
    parts = [describe(part).measures() for part in text_arrays.slices(texts)]
    columns = [pa.array(np.concatenate([p[name] for p in parts]) if parts else [], pa.float64()) for name in MEASURES]
    return pa.StructArray.from_arrays(columns, list(MEASURES))


@dataclass
class RuleModel:
    """Intercept, and weight by rule; a rule is SQL text over the statistics."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Probability of good quality, over columns named as in ``MEASURES``."""
        total = " + ".join([repr(self.intercept), *(f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items())])
        return F.expr(f"1 / (1 + exp(-({total})))")


def _paths(node, given: tuple[str, ...] = ()) -> set[str]:
    """Conditions along every path from the root of a fitted tree down to a node."""
    rules = {" AND ".join(given)} if given else set()
    if node.subtreeDepth():
        name, cut = MEASURES[node.split().featureIndex()], node.split().threshold()
        rules |= _paths(node.leftChild(), (*given, f"{name} <= {cut!r}D"))
        rules |= _paths(node.rightChild(), (*given, f"{name} > {cut!r}D"))
    return rules


def train(examples: DataFrame) -> RuleModel:
    """Fit on rows of statistics and ``label`` (0.0 or 1.0)."""
    examples = saved(examples, "quality-examples")
    n, good = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(float(np.log((good + 1) / (n - good + 1))), {})
    inputs = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird").fit(inputs)
    rules = sorted(set().union(*(_paths(tree._call_java("rootNode")) for tree in forest.trees)))
    if not rules:
        return RuleModel(float(np.log((good + 1) / (n - good + 1))), {})
    held = examples.select("label", *(F.expr(f"CAST({rule} AS DOUBLE)").alias(f"r{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=100).fit(held.select("label", "features"))
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), {rule: float(w) for rule, w in zip(rules, weights) if w})


def train_on(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit on a bounded sample of labelled documents: (doc_id, text) and (doc_id, quality)."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("label"))
    order = F.xxhash64(F.lit(3), "doc_id")
    sample = known.where("label = 1").orderBy(order).limit(MAX_LABELLED).unionByName(
        known.where("label = 0").orderBy(order).limit(MAX_LABELLED))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return train(chosen.select("label", statistics("text").alias("s")).select("label", "s.*"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out of training."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    model = train_on(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), statistics("text").alias("s"))
            .select("doc_id", "held_out", "s.*").withColumn("score", model.score())
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
