"""Keep texts whose lines are mostly content, by labelling lines in sequence.

A linear-chain conditional random field weighs what each line looks like and how
line kinds follow one another; Viterbi decoding marks every line as content or
boilerplate.  A text stays when at least ``MIN_CONTENT`` of its words stand in
content lines, unless a base rule rejects it first: fewer than 50 words, or more
than half of the words in three-word runs that repeat within the text.

The field is trained on labelled documents: lines of low-quality documents are
examples of boilerplate, lines of good ones of content.  Since such a document never
changes from one kind to the other, short runs of lines from all documents are also
joined in a mixed order, so that single boilerplate lines in good texts are told.

Null and empty texts have no words and fail the base rule; without both labels every
line is content.  Repeated rows each get their own result, and texts of any length are
read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import text_arrays
from tractwise.llm.text_statistics import Description, describe
from tractwise.sources.tables import read_table

MIN_WORDS = 50
MIN_CONTENT = 0.5
#: Labelled documents per label that train the field, chosen by a hash of the id.
MAX_LABELLED = 2000
#: Lines per training sequence; longer documents give several.
SEGMENT = 48
#: Longest run of lines that stays together in the mixed sequences.
MAX_RUN = 8


def line_features(d: Description) -> np.ndarray:
    """What each line looks like, as numbers of about unit size."""
    rows = d.lines
    count = lambda name: (d.sums[name][rows.ends] - d.sums[name][rows.starts]).astype(np.float64)
    chars = np.maximum(count("leads"), 1)
    distance = np.abs(np.log(chars / rows.n_words / 6))
    return np.stack([np.ones(len(chars)), np.minimum(np.log1p(rows.n_words) / 4, 2), np.minimum(distance, 3),
                     np.minimum(count("n_symbols") / chars * 10, 3), count("upper") / chars * 3, count("digits") / chars * 3,
                     np.minimum(count("marks") / chars * 5, 3), np.minimum(count("stops") / rows.n_words, 3),
                     rows.repeated.astype(float)], 1)


N_FEATURES = 9


class LineField:
    """Chain over two line kinds, boilerplate (0) and content (1)."""

    def __init__(self) -> None:
        self.emit = np.zeros(N_FEATURES)
        self.follow = np.zeros((2, 2))
        self.emit[0] = 1.0

    @staticmethod
    def _grid(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of every step of every sequence, longest sequences first."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        return order, np.diff(bounds)[order]

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Most likely kind of each line; ``bounds`` gives the first line of each text."""
        gain = features @ self.emit
        order, lengths = self._grid(bounds)
        kinds = np.zeros(len(gain), np.int8)
        steps = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(1, steps + 1), "right")
        first = bounds[:-1][order]
        best, came = np.zeros((len(order), 2)), np.zeros((len(gain), 2), np.int8)
        for t in range(steps):
            n = active[t]
            at = first[:n] + t
            if t:
                paths = best[:n, :, None] + self.follow
                came[at] = paths.argmax(1)
                best[:n] = paths.max(1)
            best[:n, 1] += gain[at]
        last = best.argmax(1).astype(np.int8)
        for t in reversed(range(steps)):
            n = active[t]
            at = first[:n] + t
            kinds[at] = last[:n]
            last[:n] = came[at, last[:n]]
        return kinds

    def fit(self, features: np.ndarray, bounds: np.ndarray, kinds: np.ndarray, rounds: int = 150, rate: float = 0.1) -> None:
        """Raise the likelihood of known kinds by gradient steps over forward and backward sums."""
        order, lengths = self._grid(bounds)
        steps = int(lengths[0])
        mask = np.arange(steps)[:, None] < lengths
        place = np.where(mask, bounds[:-1][order] + np.arange(steps)[:, None], 0)
        x, y = features[place] * mask[..., None], kinds[place]
        both = mask[1:]
        seen_emit = (x * y[..., None]).sum((0, 1))
        seen_follow = np.array([[((y[:-1] == a) & (y[1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)], float)
        moment, square = [0, 0], [0, 0]
        for turn in range(1, rounds + 1):
            score = np.zeros((steps, len(order), 2))
            score[..., 1] = x @ self.emit
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[0] = score[0]
            for t in range(1, steps):
                ahead[t] = np.where(mask[t, :, None], score[t] + np.logaddexp.reduce(ahead[t - 1][:, :, None] + self.follow, 1), ahead[t - 1])
            for t in reversed(range(steps - 1)):
                onward = np.logaddexp.reduce((score[t + 1] + back[t + 1])[:, None, :] + self.follow, 2)
                back[t] = np.where(mask[t + 1, :, None], onward, 0)
            total = np.logaddexp.reduce(ahead[-1], 1)
            content = np.exp(ahead[..., 1] + back[..., 1] - total) * mask
            pairs = np.exp(ahead[:-1, :, :, None] + self.follow + (score[1:] + back[1:])[:, :, None, :] - total[:, None, None]) * both[..., None, None]
            slopes = ((seen_emit - (x * content[..., None]).sum((0, 1))) / mask.sum() - 1e-4 * self.emit,
                      (seen_follow - pairs.sum((0, 1))) / mask.sum() - 1e-4 * self.follow)
            for k, (name, slope) in enumerate(zip(("emit", "follow"), slopes)):
                moment[k] = 0.9 * moment[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope ** 2
                move = (moment[k] / (1 - 0.9 ** turn)) / (np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-8)
                setattr(self, name, getattr(self, name) + rate * move)


def train(texts: pa.Array, good: np.ndarray) -> LineField:
    """Fit on labelled texts, ``good`` being 1 for quality and 0 for junk."""
    field = LineField()
    if len(set(good)) < 2:
        return field
    features, kinds, bounds, base = [], [], [], 0
    for part in text_arrays.slices(texts):
        d = describe(part)
        first = np.searchsorted(d.lines.text_of, np.arange(part.n_texts))
        own = np.arange(len(d.lines.text_of)) - first[d.lines.text_of]
        bounds.append(base + np.flatnonzero(own % SEGMENT == 0))
        features.append(line_features(d))
        kinds.append(good[part.first_row + d.lines.text_of])
        base += len(own)
    if base:
        x, y, starts = np.concatenate(features), np.concatenate(kinds).astype(np.int64), np.concatenate(bounds)
        lines = _mixed_runs(base)
        field.fit(np.concatenate([x, x[lines]]), np.concatenate([starts, np.arange(base, 2 * base, SEGMENT), [2 * base]]),
                  np.concatenate([y, y[lines]]))
    return field


def _mixed_runs(n_lines: int) -> np.ndarray:
    """All line numbers once, in runs of up to ``MAX_RUN`` neighbours, the runs in random order."""
    draw = np.random.default_rng(7)
    run = np.repeat(np.arange(n_lines), draw.integers(1, MAX_RUN + 1, n_lines))[:n_lines]
    return np.argsort(draw.permutation(n_lines)[run], kind="stable")


def train_on(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit on a bounded sample of labelled documents: (doc_id, text) and (doc_id, quality)."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    order = F.xxhash64(F.lit(5), "doc_id")
    sample = known.where("quality = 1").orderBy(order).limit(MAX_LABELLED).unionByName(
        known.where("quality = 0").orderBy(order).limit(MAX_LABELLED))
    table = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").select("text", "quality").toArrow()
    return train(table["text"].combine_chunks(), table["quality"].to_numpy())


def judge(docs: DataFrame, field: LineField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, base rule, share of words in content lines and verdict per text."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in counts)
              + ", base_failed boolean, content_share double, kept boolean")

    def label(batches):
        for batch in batches:
            for part in text_arrays.slices(batch["text"]):
                d = describe(part)
                kinds = field.decode(line_features(d), np.searchsorted(d.lines.text_of, np.arange(part.n_texts + 1)))
                content = np.bincount(d.lines.text_of, kinds * d.lines.n_words, part.n_texts)
                n = d.counts["n_words"]
                failed = (n < MIN_WORDS) | (100 * d.counts["n_repeat_words"] > 50 * n)
                share = content / np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first_row, part.n_texts), *(pa.array(d.counts[c].astype(np.int64)) for c in counts),
                     pa.array(failed), pa.array(share), pa.array(~failed & (share >= MIN_CONTENT))],
                    ["doc_id", *counts, "base_failed", "content_share", "kept"])

    return rows.mapInArrow(label, schema)


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base counts and verdict of every document."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    return judge(docs, train_on(docs, labels))
