"""Find benchmark passages in training documents, changed words included.

Seeds are runs of eight words hashed under fixed masks that leave some positions
out, so a seed still matches when the left-out words were replaced.  Documents
are compared with the benchmark's seeds; around each hit the two texts are laid
side by side, and an overlap counts when ``WINDOW`` words in a row (or the whole
item, if shorter) hold at least ``MIN_EQUAL`` of equal words in place.

The benchmark goes to the tasks in blocks of bounded size, each compared with all
documents; documents are never shuffled.  Words compare without regard to A-Z
case.  Items of five to seven words are too short for masks and match where they
stand word for word; shorter ones are common phrases and match nothing.  Null and
empty texts hold no overlap, equal items or documents are each reported, and an
empty benchmark leaves every document as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import text_arrays
from tractwise.sources.tables import read_table

#: Positions of an eight-word run that each mask compares.
MASKS = ((0, 1, 2, 3, 4), (3, 4, 5, 6, 7), (0, 1, 3, 6, 7), (0, 2, 4, 5, 7), (0, 2, 3, 5, 6), (1, 2, 4, 6, 7),
         (0, 2, 3, 6, 7))
SPAN = 8
#: Fewest words of an item that can be told from a common phrase.
MIN_ITEM_WORDS = 5
WINDOW = 13
MIN_EQUAL = 0.8
BLOCK_BYTES = 32 << 20


def _seeds(hashes: np.ndarray, mask: tuple[int, ...], salt: int, span: int) -> np.ndarray:
    """Masked hash of the run of ``span`` words that begins at each word."""
    n = max(0, len(hashes) - span + 1)
    out = np.full(n, salt + 1, dtype=np.uint64)
    for at in mask:
        out *= np.uint64(0x9FB21C651E98DF25)
        out += hashes[at:at + n]
    return text_arrays.mix(out)


class SeedIndex:
    """Seeds and words of a block of benchmark items, for lookups by document words."""

    def __init__(self, items: pa.Array) -> None:
        parts = [text_arrays.words(part) for part in text_arrays.slices(items)]
        self.words = np.concatenate([p.hashes for p in parts] or [np.zeros(0, np.uint64)])
        self.bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.bounds) for p in parts] or [[0]]))]).astype(np.int64)
        self.item_of = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        lengths = np.diff(self.bounds)
        masked = np.flatnonzero(np.arange(len(self.words)) <= self.bounds[1:][self.item_of] - SPAN)
        runs = [(mask, SPAN, masked) for mask in MASKS]
        runs += [(tuple(range(n)), n, self.bounds[:-1][lengths == n]) for n in range(MIN_ITEM_WORDS, SPAN)]
        self.masks = []
        for salt, (mask, span, at) in enumerate(runs):
            if len(at):
                seeds = _seeds(self.words, mask, salt, span)
                at = at[np.argsort(seeds[at], kind="stable")]
                self.masks.append((mask, span, salt, seeds[at], at, self._filter(seeds[at])))

    @staticmethod
    def _filter(keys: np.ndarray) -> np.ndarray:
        """Which leading 22 bits occur, to pass over most document words at once."""
        there = np.zeros(1 << 22, dtype=bool)
        there[(keys >> np.uint64(42)).astype(np.int64)] = True
        return there

    def hits(self, found: text_arrays.Words) -> np.ndarray:
        """Distinct (document word at which the item would begin, item) pairs."""
        pairs = [np.zeros((0, 2), np.int64)]
        ends = found.bounds[1:]
        for mask, span, salt, keys, at, there in self.masks:
            seeds = _seeds(found.hashes, mask, salt, span)
            place = np.flatnonzero(there[(seeds >> np.uint64(42)).astype(np.int64)])
            low = np.searchsorted(keys, seeds[place], "left")
            many = np.searchsorted(keys, seeds[place], "right") - low
            place, low, many = place[many > 0], low[many > 0], many[many > 0]
            inside = place + span <= ends[np.searchsorted(ends, place, "right")]
            place, low, many = place[inside], low[inside], many[inside]
            entry = at[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
            item = self.item_of[entry]
            text = np.searchsorted(ends, np.repeat(place, many), "right")
            pairs.append(np.stack([np.repeat(place, many) - (entry - self.bounds[item]), item, text], 1)
                         if len(entry) else np.zeros((0, 3), np.int64))
        pairs = [p for p in pairs if len(p)]
        return np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 3), np.int64)

    def overlaps(self, found: text_arrays.Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Verified overlaps: text, item, first word in the text, words, equal words."""
        for begin, item, text in self.hits(found):
            first, stop = self.bounds[item], self.bounds[item + 1]
            low = max(begin, found.bounds[text])
            high = min(begin + stop - first, found.bounds[text + 1])
            equal = found.hashes[low:high] == self.words[first + low - begin:first + high - begin]
            window = min(WINDOW, stop - first)
            if len(equal) < window:
                continue
            sums = np.concatenate([[0], np.cumsum(equal)])
            good = np.flatnonzero(sums[window:] - sums[:-window] >= MIN_EQUAL * window)
            if len(good):
                start, end = good[0], good[-1] + window
                yield int(text), int(item), int(low + start - found.bounds[text]), int(end - start), int(sums[end] - sums[start])


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[pa.Table]:
    """The benchmark in pieces small enough to send to every task."""
    items = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // BLOCK_BYTES)
    for block in range(n):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).toArrow()


_index: tuple[object, SeedIndex] | None = None


def _index_of(sent) -> tuple[pa.Table, SeedIndex]:
    """The seed index of a broadcast block, built once per Python worker."""
    global _index
    if _index is None or _index[0] != sent.id:
        _index = (sent.id, SeedIndex(sent.value["text"].combine_chunks()))
    return sent.value, _index[1]


class _Sent:
    """A broadcast value with an identity that survives shipping to workers."""

    def __init__(self, spark: SparkSession, value: pa.Table) -> None:
        self._broadcast = spark.sparkContext.broadcast(value)
        self.id = (spark.sparkContext.applicationId, self._broadcast._jbroadcast.id())

    def __getstate__(self):
        return {"_broadcast": self._broadcast, "id": self.id}

    @property
    def value(self) -> pa.Table:
        return self._broadcast.value


def find_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per overlap: doc_id, item_id, first_word, n_words and n_equal."""
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ids = benchmark.select(F.col(item_id).alias("item_id")).schema["item_id"].dataType.simpleString()
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {ids}, first_word int, n_words int, n_equal int"
    out = spark.createDataFrame([], schema)
    for table in _blocks(benchmark, item_id, item_text):
        sent = _Sent(spark, table)

        def search(batches, sent=sent):
            items, index = _index_of(sent)
            for batch in batches:
                found = [(part.first_row + row, *rest) for part in text_arrays.slices(batch["text"])
                         for row, *rest in index.overlaps(text_arrays.words(part))]
                if found:
                    row, item, *numbers = (pa.array(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(row), items["item"].combine_chunks().take(item), *(x.cast("int32") for x in numbers)],
                        ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        out = out.unionByName(rows.mapInArrow(search, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged."""
    for table in _blocks(benchmark, item_id, item_text):
        sent = _Sent(docs.sparkSession, table)

        def keep(batches, sent=sent, at=docs.columns.index(text)):
            _, index = _index_of(sent)
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for part in text_arrays.slices(batch.column(at)):
                    for row, *_ in index.overlaps(text_arrays.words(part)):
                        clean[part.first_row + row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return find_overlaps(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
