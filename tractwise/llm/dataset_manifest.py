"""Prove that documents belong to a dataset, by a tree of hashes over all of them.

Each group of documents (for example a source) has a tree of its own: its leaves are
the documents' digests in id order, every ``ARITY`` neighbours hash to their parent, and
the last node left is the group's root.  The group roots, in group order, are the leaves of one more
tree, whose root stands for the dataset.  A document's proof is the list of siblings on its
way up; folding them around the document's digest gives the root again, unless the document
has changed.

Only every ``STORED_LEVELS``-th level is written.  A proof needs the levels between, so each
aligned subtree makes them anew from its stored lowest nodes, hands the siblings to
those nodes and forgets them.  A task holds one subtree of at most ``ARITY ** STORED_LEVELS``
nodes at a time, however large a group is.

Null groups form a group that comes first, as do null ids within a group.  Rows with equal ids are put in
the order of their digests, so repeated rows give the same tree wherever they were
stored.  A group of one document has that document's digest as its root.  An empty table
gives no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tractwise.llm.tables import saved
from tractwise.sources.tables import read_table

ARITY = 3
STORED_LEVELS = 5
_PROOF = ArrayType(StructType().add("before", "string").add("after", "string"))


def digest(*columns: str | Column) -> Column:
    """SHA-256 over columns as lower-case hex; each value goes in with its length, null as ``-``."""
    parts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``at``, each row's place from 0 in the whole order, by one range-partitioned sort."""
    row_id = F.monotonically_increasing_id()
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", row_id), "sorted-leaves")
    part = F.shiftright("at", 33)
    # One row per partition, so the window and the broadcast are small.
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return (rows.withColumn("part", part).join(F.broadcast(before), "part")
            .withColumn("at", F.col("before") + F.col("at") - F.shiftleft("part", 33)).drop("part", "before"))


def _height(leaves: Column) -> Column:
    """Levels above the leaves of a tree."""
    return F.size(F.filter(F.array(*[F.lit(ARITY ** k) for k in range(40)]), lambda full: full < leaves))


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[k:k + ARITY]).encode()).hexdigest() for k in range(0, len(nodes), ARITY)]


def _subtrees(nodes: DataFrame, step: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"place DIV {ARITY ** step}").alias("subtree"))


def _top(step: int, key: tuple, nodes: pa.Table) -> pa.Table:
    """The top node of one subtree."""
    nodes = nodes.sort_by("place")
    level = nodes["node"].to_pylist()
    height = nodes["height"][0].as_py()
    for _ in range(min(step, height)):
        level = _parents(level)
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "height": pa.array([max(0, height - step)], "int32"), "node": level})


def _stored(leaves: DataFrame, step: int) -> list[DataFrame]:
    """Nodes of every ``step``-th level of all trees, the roots last."""
    levels = [leaves]
    for _ in range(0, leaves.agg(F.max("height")).first()[0] or 0, step):
        levels.append(saved(_subtrees(levels[-1].select("tree", "place", "height", "node"), step).applyInArrow(
            lambda key, nodes: _top(step, key, nodes), "tree long, place long, height int, node string"), "tree-level"))
    return levels


def _with_proofs(step: int, nodes: pa.Table, tops: pa.Table) -> pa.Table:
    """Give each node of a subtree its siblings up to the subtree's top, and the top's own proof."""
    nodes = nodes.sort_by("place")
    level = nodes["node"].to_pylist()
    pairs = []
    for _ in range(min(step, nodes["height"][0].as_py())):
        runs = [at - at % ARITY for at in range(len(level))]
        pairs.append([{"before": "".join(level[run:at]), "after": "".join(level[at + 1:run + ARITY])} for at, run in enumerate(runs)])
        level = _parents(level)
    above = tops["proof"][0].as_py()
    proofs = [[siblings[at // ARITY ** k] for k, siblings in enumerate(pairs)] + above for at in range(len(nodes))]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return nodes.append_column("proof", pa.array(proofs, kind))


def _proofs(levels: list[DataFrame], roots: DataFrame, step: int) -> DataFrame:
    """The lowest level with ``proof``, given the proofs of the roots (tree, proof)."""
    found = roots.select("tree", F.lit(0).cast("long").alias("subtree"), "proof")
    for nodes in reversed(levels[:-1]):
        schema = StructType([*nodes.schema.fields, StructField("proof", _PROOF)])
        with_proofs = _subtrees(nodes, step).cogroup(found.groupBy("tree", "subtree")).applyInArrow(
            lambda nodes, tops: _with_proofs(step, nodes, tops), schema)
        if nodes is levels[0]:
            return with_proofs
        found = saved(with_proofs.select("tree", F.col("place").alias("subtree"), "proof"), "tree-proofs")
    return levels[0].join(roots, "tree")


def manifest(leaves: DataFrame, group: str = "source", doc_id: str = "doc_id", leaf: str = "leaf",
             stored_levels: int = STORED_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold a document's digest.

    ``proof`` lists, level by level, the siblings before and after the node on the way to the root.
    Other columns stay, but for any that are named like an added one.
    """
    rows = saved(leaves.select(F.col(group).alias("group"), F.col(doc_id).alias("id"), F.col(leaf).alias("node"),
                               F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "proof")]).alias("row")), "leaves")
    rows = _numbered(rows, F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("node"))
    groups = _numbered(rows.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("leaves")), F.asc("first"))
    groups = groups.select("group", "first", _height(F.col("leaves")).alias("height"), F.col("at").alias("tree"))
    named = groups.withColumnRenamed("group", "own")
    placed = rows.join(named, F.col("group").eqNullSafe(F.col("own"))).select(
        "tree", (F.col("at") - F.col("first")).alias("place"), "height", "node", "row")
    levels = _stored(saved(placed, "placed-leaves"), stored_levels)

    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "node")
    height = _height(F.lit(subroots.count()))
    upper = _stored(saved(subroots.select("tree", "place", height.alias("height"), "node"), "subroots"), stored_levels)
    top = upper[-1].select("tree", F.array().cast(_PROOF).alias("proof"))
    root = upper[-1].first()
    known = saved(_proofs(upper, top, stored_levels).select(F.col("place").alias("tree"), F.col("node").alias("subroot"), "proof"), "subroot-proofs")
    return (_proofs(levels, known.drop("subroot"), stored_levels).join(known.drop("proof"), "tree")
            .select("row.*", "subroot", F.lit(root and root["node"]).alias("root"), "proof"))


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a digest leads to by a proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, siblings: F.sha2(F.concat(siblings["before"], node, siblings["after"]), 256))


def _document_digest(text: Column) -> Column:
    return digest("doc_id", "source", "lang", "n_chars", text)


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dataset's manifest, checked against a copy of which every other document lost its line breaks."""
    text = F.col("text")
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", _document_digest(text).alias("leaf"),
        _document_digest(F.when(altered, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)).alias("copy"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return manifest(leaves).select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                                   fold("copy", "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
