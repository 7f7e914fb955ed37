"""Score texts for toxicity with a bidirectional recurrent network over all their words.

A text is read in windows of ``WINDOW`` words that overlap by half.  Every word
enters the network as a whole and by its characters: how much more often the
word, its beginnings of four, six and eight bytes and its last five bytes stand in
toxic texts than in clean ones.  A gated recurrent layer runs over the window in
both directions, attention pools it, and the text's score is that of its worst
window, so a short insult counts in a long text.

The network is trained on texts whose word weights come from the other texts of
the labelled sample, so words that were toxic by chance don't count as evidence.
Null and empty texts score 0; without both labels no text is toxic.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import gru, text_arrays
from tractwise.sources.tables import read_table

WINDOW = 128
STRIDE = 64
HIDDEN = 8
#: Labelled texts per label that train the model, chosen by a hash of the id.
MAX_LABELLED = 3000
#: Windows of those texts that train the network.
MAX_WINDOWS = 40_000
#: Windows per training step; few windows are cut into eight steps at least, or they would teach little.
BATCH = 512
FOLDS = 4
MIN_TEXTS = 3
MIN_WEIGHT = 0.25
#: Bytes of the word beginnings that are inputs beside the whole word and its last five bytes.
BEGINNINGS = (4, 6, 8)
INPUTS = 2 + len(BEGINNINGS)
TOXIC = 0.3
#: ASCII bytes that are neither letters nor digits.
_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _input_keys(part: text_arrays.TextSlice, found: text_arrays.Words) -> list[np.ndarray]:
    """Hashes of each word, its beginnings and its last five bytes.

    Up to four marks such as ``.`` or ``!`` on either side don't count.
    """
    starts, ends = found.starts.copy(), found.ends.copy()
    for _ in range(4):
        ends -= _MARK[part.data[ends - 1]] & (ends - starts > 1)
        starts += _MARK[part.data[starts]] & (ends - starts > 1)
    sums = text_arrays.prefix_hashes(part.data, fold_case=True)
    spans = [(starts, ends), *((starts, np.minimum(starts + size, ends)) for size in BEGINNINGS),
             (np.maximum(ends - 5, starts), ends)]
    return [text_arrays.span_hashes(sums, *span) for span in spans]


@dataclass
class Model:
    """Weights of words and of their parts, as (sorted hashes, weights), and the network."""

    weights: list[tuple[np.ndarray, np.ndarray]]
    network: gru.Parameters | None = None

    def inputs(self, part: text_arrays.TextSlice, found: text_arrays.Words) -> np.ndarray:
        """``INPUTS`` numbers per word."""
        out = np.zeros((len(found.hashes), INPUTS), np.float32)
        if len(out):
            for column, (hashes, (keys, weights)) in enumerate(zip(_input_keys(part, found), self.weights)):
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    out[:, column] = np.where(keys[at] == hashes, weights[at], 0)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score of each text: that of its worst window."""
        out = np.zeros(len(texts))
        if self.network is None:
            return out
        p = self.network
        for part in text_arrays.slices(texts):
            found = text_arrays.words(part)
            x = np.concatenate([self.inputs(part, found), np.zeros((1, INPUTS), np.float32)])
            projected = {way: x @ p[f"{way}_in"] + p[f"{way}_bias"] for way in ("forward", "backward")}
            starts, text, stops = windows(found.bounds)
            for low in range(0, len(starts), 1024):
                begin, stop, of = starts[low:low + 1024], stops[low:low + 1024], text[low:low + 1024]
                place = begin + np.arange(WINDOW)[:, None]
                mask = place < stop
                place[~mask] = len(x) - 1
                score = 1 / (1 + np.exp(-gru.logits(p, projected, place, mask).astype(np.float64)))
                np.maximum.at(out, part.first_row + of, score)
        return out


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and end of the text for every window of a slice."""
    counts = np.diff(bounds)
    many = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), many)
    turn = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    return bounds[text] + turn * STRIDE, text, bounds[text + 1]


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log of the frequency ratio, drawn towards 0 where few texts speak for it."""
    seen = toxic + clean
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    return (ratio * seen / (seen + 0.01 * (n_toxic + n_clean))).astype(np.float32)


def _input_weights(texts: pa.Array, toxic: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """How much more often words and their parts stand in toxic texts than in clean ones."""
    seen = [([], []) for _ in range(INPUTS)]
    for part in text_arrays.slices(texts):
        found = text_arrays.words(part)
        label = toxic[part.first_row:part.first_row + part.n_texts].astype(bool)
        for (own, kinds), hashes in zip(seen, _input_keys(part, found)):
            order = np.lexsort((hashes, found.text_of))
            text, hashes = found.text_of[order], hashes[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            own.append(hashes[new])
            kinds.append(label[text[new]])
    n_bad = int(toxic.sum())
    out = []
    for own, kinds in seen:
        keys, of = np.unique(np.concatenate(own), return_inverse=True)
        hits = np.concatenate(kinds)
        bad, good = np.bincount(of, hits, len(keys)), np.bincount(of, 1 - hits, len(keys))
        weights = _log_odds(bad, good, n_bad, len(toxic) - n_bad)
        telling = (bad + good >= MIN_TEXTS) & (np.abs(weights) >= MIN_WEIGHT)
        out.append((keys[telling], weights[telling]))
    return out


def _examples(model: Model, texts: pa.Array, toxic: np.ndarray) -> Iterator[tuple[text_arrays.TextSlice, np.ndarray, np.ndarray, np.ndarray]]:
    """First word, end and label of windows that stand for their texts, slice by slice.

    Of a toxic text the window with the strongest words is the toxic one; of a clean text
    that window and every fourth other show what harmless text looks like.
    """
    for part in text_arrays.slices(texts):
        found = text_arrays.words(part)
        starts, text, stops = windows(found.bounds)
        if not len(starts):
            continue
        before = np.concatenate([[0], np.cumsum(model.inputs(part, found).sum(1, dtype=np.float64))])
        strength = before[np.minimum(starts + WINDOW, stops)] - before[starts]
        order = np.lexsort((-strength, text))
        first = np.zeros(len(text), bool)
        first[order[np.unique(text[order], return_index=True)[1]]] = True
        own = toxic[part.first_row + text]
        chosen = first | ((own == 0) & (np.arange(len(text)) % 4 == 0))
        yield part, starts[chosen], stops[chosen], own[chosen]


def train(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fit on texts in a fixed order, dealt to ``FOLDS`` parts in turn."""
    fold = np.arange(len(toxic)) % FOLDS
    toxic = toxic.astype(np.float32)
    if any(len(set(toxic[fold != k])) < 2 for k in range(FOLDS)):
        return Model([])
    examples = []
    for k in range(FOLDS):
        others = Model(_input_weights(texts.filter(pa.array(fold != k)), toxic[fold != k]))
        examples += [(others, *e) for e in _examples(others, texts.filter(pa.array(fold == k)), toxic[fold == k])]
    if not examples:
        return Model([])
    # Inputs are made for the drawn windows only, so memory does not grow with the texts' length.
    label = np.concatenate([own for *_, own in examples])
    order = np.random.default_rng(5).permutation(len(label))[:MAX_WINDOWS]
    column = np.full(len(label), -1)
    column[order] = np.arange(len(order))
    x, mask = np.zeros((WINDOW, len(order), INPUTS), np.float32), np.zeros((WINDOW, len(order)), bool)
    for (others, part, starts, stops, _), at in zip(examples, np.split(column, np.cumsum([len(e[-1]) for e in examples])[:-1])):
        inputs = others.inputs(part, text_arrays.words(part))
        place = starts[at >= 0] + np.arange(WINDOW)[:, None]
        inside = place < stops[at >= 0]
        mask[:, at[at >= 0]] = inside
        x[:, at[at >= 0]] = np.where(inside[..., None], inputs[np.minimum(place, len(inputs) - 1)], 0)
    network = gru.fit(gru.new_parameters(INPUTS, HIDDEN, seed=3), x, mask, label[order],
                      epochs=max(4, min(40, 120_000 // len(order))), batch=min(BATCH, len(order) // 8 + 1))
    return Model(_input_weights(texts, toxic), network)


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on a bounded sample of labelled documents: (doc_id, text) and (doc_id, toxic).

    The sample trains the model in one task, so that the Spark driver holds no more than the model.
    """

    def fit(batches):
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            ids = table["doc_id"].to_numpy()
            table = table.take(pa.array(np.lexsort((ids // 2, mixed_order(ids)))))
            model = train(table["text"].combine_chunks(), table["toxic"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    order = F.xxhash64(F.lit(7), "doc_id")
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    sample = known.where("toxic = 1").orderBy(order).limit(MAX_LABELLED).unionByName(
        known.where("toxic = 0").orderBy(order).limit(MAX_LABELLED))
    fitted = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else Model([])


def mixed_order(ids: np.ndarray) -> np.ndarray:
    return text_arrays.mix(ids.astype(np.int64).view(np.uint64))


def toxicity(text: str | Column, model: Model) -> Column:
    """Score column, 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def _fold() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))


def default_model(spark: SparkSession, base_dir: str) -> Model:
    """Fit on the labelled documents outside the held-out fold."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    return train_on(docs, labels.where(_fold() != 2))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out of training."""
    model = default_model(spark, base_dir)
    return (read_table(spark, base_dir, "documents")
            .select("doc_id", F.coalesce(_fold() == 2, F.lit(False)).alias("held_out"), toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def without_toxic(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The documents below the toxicity threshold, columns unchanged."""
    return docs.where(toxicity(text, model) < TOXIC)
