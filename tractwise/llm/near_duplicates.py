"""Find near duplicates: texts whose word shingles agree to at least four fifths.

Every distinct shingle set gets a signature of ``SYMBOLS`` minimum hashes.  Sets
are near when at most ``MAX_APART`` symbols differ, and a multi-index finds every
such pair: the signature is cut into eight chunks of four symbols, and by the
pigeonhole principle one chunk differs in at most one symbol, so looking each
chunk up under all ways to leave one symbol out meets every pair.  Two sets that
agree to exactly four fifths differ in more symbols about once in ten thousand
pairs.  Links are then confirmed on the full sets.

Groups of any size are handled whole.  Equal sets are one node from the start.
Sets that share a lookup key, and later sets of one family of near signatures, are
compared in tasks of bounded size; a larger group is cut into blocks, and every
pair of blocks goes to a task.  Tasks return trees of links, not all pairs.

Words ignore A-Z case.  A text with fewer words than a shingle is one shingle;
a null or empty text has none and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import text_arrays
from tractwise.llm.blocks import in_blocks
from tractwise.llm.graph import components
from tractwise.llm.tables import saved
from tractwise.sources.tables import read_table

SYMBOLS = 32
CHUNK = 4
MAX_APART = 15
#: Members of a lookup key, and shingles of a family, that one task compares at once.
KEY_BLOCK = 2000
FAMILY_BLOCK = 2_000_000

_DRAW = np.random.default_rng(41)
_FACTORS = _DRAW.integers(0, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _DRAW.integers(0, 2**63, SYMBOLS, dtype=np.uint64)


def _distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text, texts in order."""
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _sign(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size, digest and signature of each text's shingle set."""

    def sign(batches):
        for batch in batches:
            for part in text_arrays.slices(batch["text"]):
                hashes, text = text_arrays.shingles(text_arrays.words(part), size)
                text, hashes = _distinct(text, hashes)
                count = np.bincount(text, minlength=part.n_texts)
                some = np.flatnonzero(count)
                starts = (np.cumsum(count) - count)[some]
                sums = np.zeros((2, part.n_texts), np.uint64)
                signature = np.zeros((part.n_texts, SYMBOLS), np.uint16)
                if len(some):
                    sums[0, some] = np.add.reduceat(hashes, starts)
                    sums[1, some] = np.add.reduceat(text_arrays.mix(hashes), starts)
                    for k in range(SYMBOLS):
                        least = np.minimum.reduceat((hashes * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32), starts)
                        signature[some, k] = least.astype(np.uint16)
                own = batch.slice(part.first_row, part.n_texts)
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["row_key"], pa.array(count.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.array([row.tobytes() for row in signature], pa.binary())],
                    ["doc_id", "row_key", "n_shingles", "high", "low", "signature"])

    return sign


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lookup keys: each chunk of the signature with one symbol left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signature = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SYMBOLS).astype(np.uint64)
        keys = []
        for chunk in range(0, SYMBOLS, CHUNK):
            for left_out in range(CHUNK):
                key = np.full(len(signature), chunk * CHUNK + left_out + 1, np.uint64)
                for at in range(chunk, chunk + CHUNK):
                    if at != chunk + left_out:
                        key = key * np.uint64(1 << 16) + signature[:, at]
                keys.append(text_arrays.mix(key).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.tile(batch["node"].to_numpy(), len(keys)))], ["key", "node"])


def _links(rows: DataFrame, weight: Column, per_bucket: int, link: Callable) -> DataFrame:
    """Run ``link`` on every task's rows; small tasks share a bucket."""
    total = rows.agg(F.sum(weight)).first()[0] or 0
    buckets = max(1, -(-int(total) // per_bucket))

    def compare(table: pa.Table) -> pa.Table:
        task = table["task"].to_numpy()
        order = np.argsort(task, kind="stable")
        cuts = np.flatnonzero(np.diff(task[order])) + 1
        pairs = [pair for at in np.split(order, cuts) if len(at) > 1 for pair in link(table, at)]
        found = np.concatenate(pairs, 1) if pairs else np.zeros((2, 0), np.int64)
        return pa.table({"a": found[0], "b": found[1]})

    return rows.withColumn("bucket", F.pmod(F.xxhash64("task"), F.lit(buckets))).groupBy("bucket").applyInArrow(compare, "a long, b long")


def _near_signatures(table: pa.Table, at: np.ndarray) -> Iterator[np.ndarray]:
    """Trees that join signatures at most ``MAX_APART`` symbols from one another."""
    node, first = np.unique(table["node"].to_numpy()[at], return_index=True)
    column = table["signature"]
    signature = np.stack([np.frombuffer(column[int(i)].as_py(), np.uint16) for i in at[first]])
    open_rows = np.arange(len(node))
    while len(open_rows) > 1:
        queue, open_rows = [open_rows[0]], open_rows[1:]
        while queue and len(open_rows):
            row = queue.pop()
            near = (signature[open_rows] != signature[row]).sum(1) <= MAX_APART
            if near.any():
                yield np.stack([np.full(near.sum(), node[row]), node[open_rows[near]]])
                queue.extend(open_rows[near])
                open_rows = open_rows[~near]


def _similar_sets(size: int) -> Callable[[pa.Table, np.ndarray], Iterator[np.ndarray]]:
    """Trees that join sets agreeing to four fifths.

    Such sets share one of their rarest fifth of shingles, so only texts that do
    are counted, and texts already joined are passed over.
    """

    def link(table, at):
        found, nodes = [], []
        texts = table["text"].combine_chunks().take(pa.array(at))
        for part in text_arrays.slices(texts):
            hashes, text = text_arrays.shingles(text_arrays.words(part), size)
            text, hashes = _distinct(text, hashes)
            found.append(hashes)
            nodes.append(text + part.first_row)
        text, hashes = np.concatenate(nodes), np.concatenate(found)
        node = table["node"].to_numpy()[at]
        _, shingle, often = np.unique(hashes, return_inverse=True, return_counts=True)
        rank = np.empty(len(often), np.int64)
        rank[np.argsort(often, kind="stable")] = np.arange(len(often))
        shingle = rank[shingle]
        order = np.lexsort((shingle, text))
        text, shingle = text[order], shingle[order]
        count = np.bincount(text, minlength=len(at))
        starts = np.cumsum(count) - count
        place = np.arange(len(text)) - starts[text]
        rare = place <= count[text] - -(-4 * count[text] // 5)
        by_shingle = np.argsort(shingle[rare], kind="stable")
        holders, holder_keys = text[rare][by_shingle], shingle[rare][by_shingle]
        group = np.arange(len(at))
        marked = np.zeros(len(often), bool)
        for row in range(len(at)):
            own = shingle[starts[row]:starts[row] + count[row]]
            keys = own[:count[row] - -(-4 * count[row] // 5) + 1]
            low, high = np.searchsorted(holder_keys, keys, "left"), np.searchsorted(holder_keys, keys, "right")
            others = np.unique(np.concatenate([holders[a:b] for a, b in zip(low, high)] or [np.zeros(0, np.int64)]))
            others = others[(others > row) & (group[others] != group[row])]
            others = others[(5 * count[others] >= 4 * count[row]) & (5 * count[row] >= 4 * count[others])]
            if not len(others):
                continue
            marked[own] = True
            sizes = count[others]
            spans = np.repeat(starts[others] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            shared = np.add.reduceat(marked[shingle[spans]].astype(np.int64), np.cumsum(sizes) - sizes)
            marked[own] = False
            for other in others[180 * shared >= 80 * (sizes + count[row])]:
                if group[other] != group[row]:
                    group[group == group[other]] = group[row]
                    yield np.array([[node[row]], [node[other]]])

    return link


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5) -> DataFrame:
    """Group of each row: doc_id, row_key, n_shingles and ``component``, null for texts without words.

    ``row_key`` is ``row_key(doc_id, text)`` of the row.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    signed = saved(rows.mapInArrow(_sign(shingle_words), f"doc_id {id_type}, row_key long, n_shingles long, high long, low long, signature binary"), "shingle-signatures")
    identity = ["n_shingles", "high", "low"]
    nodes = saved(signed.where("n_shingles > 0").groupBy(identity)
                  .agg(F.min("row_key").alias("row_key"), F.first("signature").alias("signature"))
                  .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    keys = saved(nodes.select("node", "signature").mapInArrow(_keys, "key long, node long"), "lookup-keys")
    # Written first, so that the join reads plain shuffles, of which Spark splits a hot key's.
    shared = saved(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "key-counts")
    met = saved(in_blocks(keys.join(shared, "key"), "key", F.col("members"), KEY_BLOCK).select("task", "node"), "shared-keys")
    near = _links(met.join(nodes.select("node", "signature"), "node"), F.lit(1), 50_000, _near_signatures)
    families = saved(components(near), "families")

    members = families.join(nodes, "node").select("node", "component", "row_key", "n_shingles")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    tasks = saved(in_blocks(members.join(sizes, "component"), "component", F.col("total"), FAMILY_BLOCK)
                  .select("task", "node", "row_key", "n_shingles"), "family-tasks")
    # Merged by sort at every size: whether the tasks would fit a broadcast depends on the corpus.
    texts = rows.select("row_key", "text").join(tasks.hint("merge"), "row_key")
    linked = components(_links(texts, F.lit(1), 500, _similar_sets(shingle_words)))

    grouped = nodes.select(*identity, "node").join(linked, "node", "left").select(
        *identity, F.coalesce("component", "node").alias("component"))
    return signed.drop("signature").join(grouped, identity, "left").select("doc_id", "row_key", "n_shingles", "component")


def row_key(doc_id: str, text: str) -> Column:
    """Tells rows apart by id and text."""
    return F.xxhash64(doc_id, text)


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, named by its smallest doc_id, on four-word shingles."""
    found = saved(near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=4), "near-duplicates")
    names = found.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (found.join(names, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of every near-duplicate group, that of the smallest id; columns unchanged."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    found = saved(near_duplicates(docs, doc_id, text), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    chosen = found.where("component IS NOT NULL").groupBy("component").agg(first.alias("least")).select(F.col("least.row_key").alias(key))
    keyed = docs.withColumn(key, row_key(doc_id, text))
    no_words = ~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = keyed.where(~no_words).join(chosen, key, "left_semi").dropDuplicates([key]).drop(key)
    return docs.where(no_words).unionByName(kept)
