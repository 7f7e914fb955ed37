"""Leave out passages of ``WINDOW`` words or more that another document already holds.

A window is ``WINDOW`` consecutive words of one document.  Words covered by a window
that also stands in a document of smaller id are left out, so the first document keeps
its text whole; all windows are judged on the texts as given.

Most windows occur once, and a count-min sketch keeps them out of the exact count.
Every task sketches its texts, and the merged sketch goes to all tasks as one bit per
cell: was it hit more than once?  A sketch can only count too much, so no repeated window
is missed.  Neighbouring windows mostly share the least hash of the ``ANCHOR``-word runs
within them, and equal windows always do; the sketch counts that anchor once for all of them,
about a twentieth of the work.

A second pass lists the runs of windows whose anchor may be repeated, and exact grouping finds the
first document of each.  Equal runs are settled together, so a passage in a third of all
documents is looked at once, not once per document.  The sketch grows with the corpus up
to ``MAX_CELLS``; beyond that more windows are grouped exactly, at most about as many bytes as the texts have.

Words are runs of characters other than ASCII white space and compare exactly.  Texts with fewer
words than a window, empty texts and null texts (no words) lose nothing.  Ids are whole numbers; a null id comes after all
others.  Rows of equal id don't take words from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import text_arrays
from tractwise.llm.near_duplicates import row_key
from tractwise.llm.tables import saved
from tractwise.sources.tables import read_table

WINDOW = 50
ANCHOR = 16
#: Cells of the sketch per byte of text, and at most: one bit each when sent to the tasks.
CELLS_PER_BYTE = 1 / 8
MIN_CELLS, MAX_CELLS = 1 << 18, 1 << 29
PAGE = 1 << 18
_PAGES_PER_TASK = 64
_ROWS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_LAST = 2**63 - 1


def _runs(found: text_arrays.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each run of windows that share their anchor."""
    n = len(found.hashes) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(found.hashes) - ANCHOR + 1)
    least = text_arrays.sequence_hashes(found.hashes, at, at + ANCHOR)
    inside, width = WINDOW - ANCHOR + 1, 1
    while width < inside:
        step = min(width, inside - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    window = np.flatnonzero(np.arange(n) + WINDOW <= found.bounds[1:][found.text_of[:n]])
    new = np.ones(len(window), bool)
    new[1:] = (np.diff(window) != 1) | (least[window[1:]] != least[window[:-1]])
    first = np.flatnonzero(new)
    return window[first], np.diff(first, append=len(window)), least[window[first]]


def _cells(anchors: np.ndarray, cells: int) -> np.ndarray:
    """The anchors' cells, one in each row of the sketch."""
    half = np.uint64(cells // len(_ROWS))
    rows = np.arange(len(_ROWS), dtype=np.uint64)[:, None] * half
    return (text_arrays.mix(anchors * _ROWS[:, None]) % half + rows).astype(np.int64)


def _exact_words(texts: pa.Array) -> Iterator[tuple[text_arrays.TextSlice, text_arrays.Words]]:
    for part in text_arrays.slices(texts):
        yield part, text_arrays.words(part, fold_case=False)


def _sketch(docs: DataFrame, cells: int) -> np.ndarray:
    """One bit per cell: whether the anchors of all texts hit it more than once."""

    def pages(hits: list[np.ndarray]) -> pa.RecordBatch:
        cell, count = np.unique(np.concatenate(hits), return_counts=True)
        page, first = np.unique(cell // PAGE, return_index=True)
        place = (cell % PAGE).astype(np.uint32)
        parts = [(p[c == 1].tobytes(), p[c > 1].tobytes()) for p, c in zip(np.split(place, first[1:]), np.split(count, first[1:]))]
        return pa.RecordBatch.from_arrays([pa.array(page), *(pa.array(part, pa.binary()) for part in zip(*parts))], ["page", "once", "more"])

    def count(batches):
        hits, size = [], 0
        for batch in batches:
            for _, found in _exact_words(batch["text"]):
                hits.append(_cells(_runs(found)[2], cells).ravel())
                size += len(hits[-1])
                if size > 1 << 22:
                    yield pages(hits)
                    hits, size = [], 0
        if size:
            yield pages(hits)

    def merge(batches):
        counts = {}
        for batch in batches:
            for page, once, more in zip(*(column.to_pylist() for column in batch.columns)):
                own = counts.setdefault(page, np.zeros(PAGE, np.uint8))
                place = np.frombuffer(once, np.uint32)
                own[place] = np.minimum(own[place] + 1, 2)
                own[np.frombuffer(more, np.uint32)] = 2
        for page, own in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([page]), pa.array([np.packbits(own > 1).tobytes()])], ["page", "bits"])

    merged = (docs.select("text").mapInArrow(count, "page long, once binary, more binary")
              .repartition(-(-cells // (PAGE * _PAGES_PER_TASK)), "page").mapInArrow(merge, "page long, bits binary")).toArrow()
    bits = np.zeros((cells // PAGE, PAGE // 8), np.uint8)
    for page, own in zip(merged["page"].to_pylist(), merged["bits"]):
        bits[page] = np.frombuffer(own.as_buffer(), np.uint8)
    return bits.ravel()


def _candidates(docs: DataFrame) -> DataFrame:
    """Runs of windows that may be repeated: where they start, their anchor, digest and window hashes."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = MIN_CELLS * len(_ROWS)
    while cells < min(size * CELLS_PER_BYTE, MAX_CELLS):
        cells *= 2
    repeated = docs.sparkSession.sparkContext.broadcast(_sketch(docs, cells))

    def find(batches):
        for batch in batches:
            for part, found in _exact_words(batch["text"]):
                first, many, anchor = _runs(found)
                cell = _cells(anchor, cells)
                seen = (repeated.value[cell >> 3] >> (7 - (cell & 7)) & 1).all(0)
                first, many, anchor = first[seen], many[seen], anchor[seen]
                stops = np.cumsum(many)
                window = np.repeat(first - stops + many, many) + np.arange(many.sum())
                hashes = text_arrays.sequence_hashes(found.hashes, window, window + WINDOW)
                text = found.text_of[first]
                rows = batch.slice(part.first_row, part.n_texts).select(["row_key", "place"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array((first - found.bounds[text]).astype(np.int32)), pa.array(anchor.view(np.int64)),
                     pa.array(text_arrays.sequence_hashes(found.hashes, first, first + many + WINDOW - 1).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]).astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    ["row_key", "place", "start", "anchor", "run", "windows"])

    return docs.mapInArrow(find, "row_key long, place long, start int, anchor long, run long, windows array<long>")


def _repeated_windows(docs: DataFrame) -> DataFrame:
    """First words of the windows that each row has to give up: row_key and ``starts``."""
    found = saved(_candidates(docs), "window-runs")
    runs = saved(found.groupBy("anchor", "run").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.any_value("windows").alias("windows")), "distinct-runs")
    anchors = saved(runs.groupBy("anchor").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last").select("anchor"), "shared-anchors")
    windows = saved(runs.join(anchors, "anchor").select("anchor", "run", "first", "last", F.posexplode("windows").alias("offset", "window")), "shared-windows")
    owners = saved(windows.groupBy("anchor", "window").agg(F.min("first").alias("owner"), F.max("last").alias("latest")).where("owner < latest").drop("latest"), "window-owners")
    owned = saved(windows.join(owners, ["anchor", "window"]).where("owner < last").groupBy("anchor", "run")
                  .agg(F.collect_list(F.struct("offset", "owner")).alias("owned")), "owned-runs")
    starts = F.transform(F.filter("owned", lambda window: window["owner"] < F.col("place")), lambda window: F.col("start") + window["offset"])
    return (found.drop("windows").join(owned, ["anchor", "run"]).select("row_key", starts.alias("starts")).where(F.size("starts") > 0)
            .groupBy("row_key").agg(F.flatten(F.collect_list("starts")).alias("starts")))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the words that no repeated window covers by single spaces."""
    for batch in batches:
        for part, found in _exact_words(batch["text"]):
            own = batch.slice(part.first_row, part.n_texts)
            starts = own["starts"]
            row = np.repeat(np.arange(part.n_texts), pc.list_value_length(starts).fill_null(0).to_numpy())
            first = found.bounds[row] + starts.flatten().to_numpy()
            covers = np.bincount(first, minlength=len(found.hashes) + 1) - np.bincount(first + WINDOW, minlength=len(found.hashes) + 1)
            kept = np.cumsum(covers)[:-1] == 0
            text = found.text_of[kept]
            begin, end = found.starts[kept], found.ends[kept]
            # A kept word brings the white space behind it along, as a space, unless it is its text's last.
            data = np.append(part.data, np.uint8(0x20))
            data[found.ends] = np.where(np.isin(found.ends, part.offsets), data[found.ends], 0x20)
            end = end + np.append(text[1:] == text[:-1], False)[:len(end)]
            size = end - begin
            take = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            length = np.bincount(text, size, part.n_texts).astype(np.int64)
            words, left = np.diff(found.bounds), np.bincount(text, minlength=part.n_texts)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [own["doc_id"], own["row_key"], pa.array(words), pa.array(words - left),
                 pa.StringArray.from_buffers(part.n_texts, pa.py_buffer(offsets), pa.py_buffer(data[take]))],
                ["doc_id", "row_key", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and ``kept_text``, the words left, joined by single spaces."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    repeats = _repeated_windows(rows.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))))
    kind = rows.schema["doc_id"].dataType.simpleString()
    # Merged by sort at every size: whether the repeats would fit a broadcast depends on the corpus.
    return (rows.join(repeats.hint("merge"), "row_key", "left").select("doc_id", "row_key", "text", "starts")
            .mapInArrow(_kept, f"doc_id {kind}, row_key long, n_words long, n_removed long, kept_text string").drop("row_key"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    kept = without_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
