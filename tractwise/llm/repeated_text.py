"""Remove passages that occur more than once, to the byte.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts anywhere
else, in the same text or another.

Most text can't repeat, and is set aside by hashes: equal windows share an anchor
and the bytes on one side of it, so only spans whose key occurs twice are looked
at.  Spans equal from end to end repeat as a whole.  The rest, one copy of each,
are merged like Burrows-Wheeler transforms: the rows of all pieces stand in one
interleaved order, each round distributes them by the symbol before them, which
sorts them by two more bytes without comparing suffixes, and the places where
neighbours part are kept.  A row alone in its interval leaves.  After
``LENGTH / 2`` rounds the intervals left are the strings that repeat.

Keys with many different spans are merged in pairs of blocks.  Null and empty
texts lose nothing; equal rows repeat one another; ties can't arise, since every
occurrence goes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import text_arrays
from tractwise.llm.blocks import in_blocks
from tractwise.llm.tables import saved
from tractwise.sources.tables import read_table

LENGTH = 200
GRAM = 32
SIDE = (LENGTH - GRAM) // 2
#: Different spans of one key that a task merges at once, and bytes of pieces per task.
KEY_BLOCK = 5000
TASK_BYTES = 4 << 20


def anchored_spans(part: text_arrays.TextSlice) -> dict[str, np.ndarray]:
    """Cut each text's window starts into spans that equal windows share.

    The least hash among a window's 32-byte grams is its anchor, the same for equal
    windows.  An equal pair also agrees in the 84 bytes on one side of the anchor;
    those with the anchor are the span's key.
    """
    n = len(part.data)
    sizes = np.diff(part.offsets)
    starts = part.offsets[:-1][sizes >= LENGTH]
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in ("text", "key", "first", "last", "digest")}
    sums = text_arrays.prefix_hashes(part.data)
    at = np.arange(n - GRAM + 1)
    least = text_arrays.span_hashes(sums, at, at + GRAM)
    least = (least & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    for step in (1, 2, 4, 8, 16, 32, 64, LENGTH - GRAM + 1 - 128):
        least = np.minimum(least[:-step], least[step:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.zeros(n + 1, np.int8)
    np.add.at(valid, starts, 1)
    np.add.at(valid, part.offsets[1:][sizes >= LENGTH] - LENGTH + 1, -1)
    place = np.flatnonzero(np.cumsum(valid[:len(anchor)]))
    anchor = anchor[place]
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    anchor, first, last = anchor[new], place[new], place[np.append(new[1:], len(place)) - 1]
    left, right = first <= anchor - SIDE, last > anchor - SIDE
    key = np.concatenate([text_arrays.span_hashes(sums, anchor[left] - SIDE, anchor[left] + GRAM),
                          ~text_arrays.span_hashes(sums, anchor[right], anchor[right] + GRAM + SIDE)])
    begin = np.concatenate([first[left], np.maximum(first, anchor - SIDE + 1)[right]])
    stop = np.concatenate([np.minimum(last, anchor - SIDE)[left], last[right]])
    digest = text_arrays.span_hashes(sums, begin, stop + LENGTH)
    text = np.searchsorted(part.offsets, begin, "right") - 1
    return {"text": text, "key": key.view(np.int64), "first": begin - part.offsets[text], "last": stop - part.offsets[text],
            "digest": digest.view(np.int64)}


def _spans(batches):
    for batch in batches:
        for part in text_arrays.slices(batch["text"]):
            found = anchored_spans(part)
            rows = batch["row_key"].slice(part.first_row, part.n_texts).take(pa.array(found["text"]))
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(found["key"]), pa.array(found["digest"]), pa.array(found["first"]), pa.array(found["last"])],
                ["row_key", "key", "digest", "first", "last"])


def repeated_windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of the window starts whose ``LENGTH`` bytes equal another's, by interleave refinement."""
    symbols = np.zeros(len(data), np.uint16)
    symbols[:-1] = data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]
    place = starts + LENGTH
    interval = np.zeros(len(place), np.int32)
    for _ in range(LENGTH // 2):
        place = place - 2
        before = symbols[place]
        order = np.argsort(before, kind="stable")
        before, interval, place = before[order], interval[order], place[order]
        parted = np.ones(len(place) + 1, bool)
        parted[1:-1] = (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(parted[:-1], dtype=np.int32)
        alone = parted[:-1] & parted[1:]
        if alone.any():
            place, interval = place[~alone], interval[~alone]
    return np.sort(place)


def _merge(table: pa.Table) -> pa.Table:
    """Ranges of repeated windows in each piece; a piece that several tasks brought counts once."""
    names = np.stack([table["key"].to_numpy(), table["digest"].to_numpy()], 1)
    table = table.take(pa.array(np.unique(names, axis=0, return_index=True)[1]))
    pieces = table["piece"].combine_chunks()
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1].astype(np.int64)
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    counts = np.diff(offsets) - LENGTH + 1
    starts = np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    found = repeated_windows(data, starts)
    piece = np.searchsorted(offsets, found, "right") - 1
    begins = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(piece) != 0))) if len(found) else found
    ends = np.append(begins[1:], len(found)) - 1 if len(found) else found
    own = piece[begins]
    return pa.table({"key": table["key"].take(pa.array(own)), "digest": table["digest"].take(pa.array(own)),
                     "low": found[begins] - offsets[own], "high": found[ends] - offsets[own]})


def _cut(batches):
    """Pieces named by (key, digest, first, last) out of their texts."""
    for batch in batches:
        texts, out = batch["text"].cast("binary"), []
        for row, wanted in enumerate(batch["wanted"].to_pylist()):
            whole = texts[row].as_py()
            out += [(w["task"], w["key"], w["digest"], whole[w["first"]:w["last"] + LENGTH]) for w in wanted]
        task, key, digest, piece = zip(*out) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(task, pa.int64()), pa.array(key, pa.int64()), pa.array(digest, pa.int64()),
                                          pa.array(piece, pa.binary())], ["task", "key", "digest", "piece"])


def repeated_ranges(rows: DataFrame) -> DataFrame:
    """Ranges of repeated window starts per text: row_key and ``ranges``; from rows of (row_key, text)."""
    spans = rows.mapInArrow(_spans, "row_key long, key long, digest long, first long, last long")
    shared = spans.groupBy("key").count().where("count > 1").select("key")
    spans = saved(spans.join(shared.hint("merge"), "key"), "shared-spans")
    pieces = saved(spans.groupBy("key", "digest").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "first", "last")).alias("holder")), "pieces")
    mixed = pieces.groupBy("key").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = in_blocks(pieces.join(mixed, "key"), "key", F.col("variants"), KEY_BLOCK, row="digest")
    n_bytes = wanted.agg(F.sum(F.expr("holder.last - holder.first + 1") + LENGTH)).first()[0] or 0
    per_text = wanted.groupBy("holder.row_key").agg(F.collect_list(
        F.struct("task", "key", "digest", "holder.first", "holder.last")).alias("wanted"))
    cut = (rows.join(per_text.hint("merge"), "row_key").select("text", "wanted")
           .mapInArrow(_cut, "task long, key long, digest long, piece binary"))
    merged = (cut.groupBy(F.pmod(F.xxhash64("task"), F.lit(-(-int(n_bytes) // TASK_BYTES) or 1)))
              .applyInArrow(_merge, "key long, digest long, low long, high long"))
    partly = merged.join(pieces.where("n = 1").select("key", "digest"), ["key", "digest"], "left_semi")
    whole = pieces.where("n > 1").select("key", "digest", F.lit(0).cast("long").alias("low"), F.expr("holder.last - holder.first").alias("high"))
    return (spans.join(whole.unionByName(partly), ["key", "digest"])
            .groupBy("row_key").agg(F.collect_set(F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))).alias("ranges")))


def _strip(batches):
    for batch in batches:
        texts, out = batch["text"].cast("binary"), []
        for row, ranges in enumerate(batch["ranges"].to_pylist()):
            whole = texts[row].as_py() or b""
            gone = np.zeros(len(whole) + 1, np.int64)
            for r in ranges or ():
                gone[r["low"]] += 1
                gone[r["high"] + LENGTH] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            kept = np.frombuffer(whole, np.uint8)[~gone].tobytes()
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(whole), len(whole) - len(kept), runs, kept))
        n, removed, runs, kept = zip(*out) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: doc_id, n_bytes, n_removed, n_spans and the bytes ``kept``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    ranges = repeated_ranges(rows.select("row_key", "text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.join(ranges.hint("merge"), "row_key", "left").select("doc_id", "text", "ranges")
            .mapInArrow(_strip, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses to repeated passages, and the digest of what stays."""
    return without_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
