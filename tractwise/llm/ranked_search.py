"""Find the documents that answer each of many short queries best.

The search runs the other way round: the queries are indexed, not the documents.
An inverted index over the queries' terms goes to every task, and each document's
term counts stream through it once.  A task keeps the ``top`` best documents per query
seen so far, and the tasks' lists are merged at the end, so neither the corpus nor
its vocabulary is ever sorted or shuffled.

Terms are runs of letters, digits and non-ASCII characters, A-Z taken as a-z.  A
term weighs more the fewer documents hold it, and counts less with each repetition
and with the document's length (a whole-number form of BM25).  An earlier pass
counts, for the queries' terms alone, the documents that hold them.

Queries go out in blocks of at most ``BLOCK_ITEMS`` queries and about ``BLOCK_BYTES`` of text,
each compared with all documents.  Equal queries count once; queries that share an id but not their
text are ranked apart.  Null and empty texts have no terms, are found by nothing and
find nothing.  Repeated documents are ranked each for itself; equal scores go by
ascending id, null ids last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.llm import text_arrays
from tractwise.sources.tables import read_table

TOP = 10
BLOCK_ITEMS = 4096
BLOCK_BYTES = 4 << 20
#: Document-query scores that a task holds at once.
CELLS = 1 << 19

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass
class Index:
    """For each term, the queries that hold it and how often; terms are sorted hashes."""

    terms: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    n_items: int

    def matches(self, found: text_arrays.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and count of every indexed term of each document, documents in order."""
        at = np.minimum(np.searchsorted(self.terms, found.hashes), len(self.terms) - 1)
        known = self.terms[at] == found.hashes
        pairs, counts = np.unique(found.text_of[known] * len(self.terms) + at[known], return_counts=True)
        return pairs // len(self.terms), pairs % len(self.terms), counts


def _terms(texts: pa.Array) -> Iterator[tuple[text_arrays.TextSlice, text_arrays.Words]]:
    for part in text_arrays.slices(texts):
        yield part, text_arrays.words(part, word_bytes=_TERM_BYTES)


def index_of(texts: pa.Array) -> Index:
    """Inverted index over the terms of some queries."""
    parts = [(part.first_row + found.text_of, found.hashes) for part, found in _terms(texts)]
    item, term = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, kind) for k, kind in enumerate((np.int64, np.uint64)))
    terms, of = np.unique(term, return_inverse=True)
    postings, repeats = np.unique(of * len(texts) + item, return_counts=True)
    held = np.bincount(postings // max(1, len(texts)), minlength=len(terms))
    return Index(terms, np.concatenate([[0], np.cumsum(held)]), postings % max(1, len(texts)), repeats, len(texts))


@dataclass
class Statistics:
    """Documents with a term, all their terms, and the weight of each indexed term."""

    n_documents: int
    n_terms: int
    weights: np.ndarray


def _statistics(docs: DataFrame, index) -> Statistics:
    """Count over all documents; only the indexed terms are counted one by one."""

    def count(batches):
        held = np.zeros(len(index.value.terms) + 2, np.int64)
        for batch in batches:
            for _, found in _terms(batch["text"]):
                _, term, _ = index.value.matches(found)
                held[:-2] += np.bincount(term, minlength=len(held) - 2)
                held[-2] += np.count_nonzero(np.diff(found.bounds))
                held[-1] += len(found.hashes)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "documents"])

    sums = docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    held = np.zeros(len(index.value.terms) + 2, np.int64)
    table = sums.toArrow()
    held[table["term"].to_numpy()] = table["documents"].to_numpy()
    *documents, n_documents, n_terms = held.tolist()
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in documents]
    return Statistics(n_documents, n_terms, np.array(weights, np.int64))


def _best(found: dict[str, np.ndarray], top: int) -> dict[str, np.ndarray]:
    """The ``top`` first documents of each query."""
    order = np.lexsort((found["doc_id"], found["unnamed"], -found["score"], found["item"]))
    found = {name: values[order] for name, values in found.items()}
    item = found["item"]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < top
    return {name: values[kept] for name, values in found.items()}


def _scores(index: Index, known: Statistics, found: text_arrays.Words) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of some documents at a time by all queries, and the first of these documents."""
    length = np.diff(found.bounds)
    norm = 25 + 75 * length * known.n_documents // max(1, known.n_terms)
    doc, term, count = index.matches(found)
    worth = known.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[doc]))
    step = max(1, CELLS // index.n_items)
    for first in range(0, len(length), step):
        low, high = np.searchsorted(doc, [first, first + step])
        begin, many = index.bounds[term[low:high]], np.diff(index.bounds)[term[low:high]]
        posting = np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())
        rows = min(step, len(length) - first)
        scores = np.zeros(rows * index.n_items, np.int64)
        np.add.at(scores, np.repeat((doc[low:high] - first) * index.n_items, many) + index.items[posting],
                  np.repeat(worth[low:high], many) * index.repeats[posting])
        yield first, scores.reshape(rows, index.n_items)


def _search(docs: DataFrame, items: pa.Table, top: int) -> DataFrame:
    """The best documents of each task for a block of queries: item_id, item, doc_id and score."""
    index = docs.sparkSession.sparkContext.broadcast(index_of(items["text"].combine_chunks()))
    known = _statistics(docs, index)
    names = items["item_id"].combine_chunks()

    def search(batches):
        best = {"item": np.zeros(0, np.int64), "score": np.zeros(0, np.int64),
                "doc_id": np.zeros(0, np.int64), "unnamed": np.zeros(0, bool)}
        least = np.ones(index.value.n_items, np.int64)
        for batch in batches:
            unnamed = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            ids = batch["doc_id"].fill_null(0).to_numpy()
            for part, found in _terms(batch["text"]):
                for first, scores in _scores(index.value, known, found):
                    row, item = np.nonzero(scores >= least)
                    if not len(row):
                        continue
                    at = part.first_row + first + row
                    new = {"item": item, "score": scores[row, item], "doc_id": ids[at], "unnamed": unnamed[at]}
                    best = _best({name: np.concatenate([best[name], new[name]]) for name in best}, top)
                    full, last = np.unique(best["item"][::-1], return_index=True)
                    many = np.bincount(best["item"], minlength=len(least))[full]
                    least[full] = np.where(many == top, best["score"][::-1][last], 1)
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(best["item"])), pa.array(best["item"]), pa.array(best["doc_id"], mask=best["unnamed"]), pa.array(best["score"])],
            ["item_id", "item", "doc_id", "score"])

    kind = "string" if pa.types.is_string(names.type) else "long"
    return docs.mapInArrow(search, f"item_id {kind}, item long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The queries in pieces small enough to send to every task."""
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-count // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()


def best_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each query: item_id, rank from 1, doc_id and score.

    Document ids are whole numbers; query ids are whole numbers or texts.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    if named.schema["item_id"].dataType.typeName() != "string":
        named = named.withColumn("item_id", F.col("item_id").cast("long"))
    kind = named.schema["item_id"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for block in _blocks(named.where(F.col("text").rlike(TERM)).distinct()):
        ranked = _search(docs, block, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        out = out.unionByName(ranked.select("item_id", "rank", "doc_id", "score"))
    return out


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, for a look at what the benchmark shares with the corpus."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
