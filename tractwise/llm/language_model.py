"""Score texts with a weighted backoff automaton over words.

Every word of the training texts is a state: that in which the next word is read.
A word that followed it there has an arc of its own, however rare the pair.  For any other
word the failure arc leads to the root, at a cost, and the root has an arc for every known
word and one for all new words together.  A text is walked once from left to right; the
state carries over from word to word and the arcs' log-probabilities add up.

After ``a``, the chance of ``b`` is its count there plus ``PRIOR`` times its chance at the
root, over the count of ``a`` plus ``PRIOR``.  At the root each known word gives up ``DISCOUNT``
of its count to new words.  So the chances in each state add up to one.

The automaton of a large corpus fits no single machine, and no text needs all of it.  Texts
are dealt to groups of about ``GROUP_BYTES``.  A group sends its distinct words and pairs with their
counts to the tasks that each hold one range of hashes, and gets the corpus-wide counts
back in the same order.  From these it compiles the part of the automaton that its own texts can
reach.  No word, pair or context is left out at any size.

Words ignore A-Z case.  Each text ends with an end mark, which is a word, and
begins in the end mark's state; null and empty texts are a single end mark.  Without training texts there is
one event, a new word, and every score is 0.  Repeated rows are counted and scored each for itself.  Pairs are told apart
by 32 bits within their range, so about one new pair in a thousand passes for a known one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tractwise.llm import text_arrays
from tractwise.llm.tables import saved
from tractwise.sources.tables import read_table

#: What each known word's count gives up to new words.
DISCOUNT = 0.6
#: How many sightings after a word its overall frequencies are worth.
PRIOR = 100.0
#: Text whose words and pairs one task compares at once, and text per range of hashes.
GROUP_BYTES = 8 << 20
RANGE_BYTES = 32 << 20

ADDED = {"n_tokens": LongType(), "n_known": LongType(), "train_tokens": LongType(), "base_score": DoubleType(), "score": DoubleType()}


@dataclass
class Tokens:
    """Distinct words and word pairs of some texts as sorted hashes, and where each token's stand among them."""

    text: np.ndarray
    words: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in text_arrays.slices(texts):
            found = text_arrays.words(part)
            # 0 stands for the end mark behind each text.
            words.append(np.insert(found.hashes, found.bounds[1:], np.uint64(0)))
            owners.append(part.first_row + np.repeat(np.arange(part.n_texts), np.diff(found.bounds) + 1))
        hashes = np.concatenate(words)
        words, word = np.unique(hashes, return_inverse=True)
        word = word.astype(np.int32)
        # Every text begins behind an end mark, the least of all hashes.
        before = np.concatenate([np.zeros(1, np.int32), word[:-1]])[:len(word)]
        pairs, pair = np.unique(text_arrays.mix(text_arrays.mix(words[before] + np.uint64(1)) + hashes), return_inverse=True)
        return cls(np.concatenate(owners), words, word, before, pairs, pair.astype(np.int32))


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of hashes begins among sorted keys, and their end."""
    part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    return np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))


def _ask(ranges: int, group: int, texts: pa.Table) -> pa.Table:
    """A group's words and pairs by range, with their counts in training texts."""
    tokens = Tokens.of(texts["text"].combine_chunks())
    learned = texts["learns"].to_numpy()[tokens.text].astype(np.float64)
    columns = {"part": np.arange(ranges)}
    for name, keys, at, kind in (("word", tokens.words, tokens.word, np.uint64), ("pair", tokens.pairs, tokens.pair, np.uint32)):
        cuts = _cuts(keys, ranges)
        counts = np.bincount(at, learned, len(keys)).astype(np.uint32)
        columns[f"{name}s"] = [keys[a:b].astype(kind).tobytes() for a, b in zip(cuts, cuts[1:])]
        columns[f"{name}_counts"] = [counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
    table = pa.table({"group": np.full(ranges, group), **columns})
    return table.filter(pa.array([bool(w or p) for w, p in zip(columns["words"], columns["pairs"])]))


def _answer(asked: pa.Table) -> pa.Table:
    """Corpus-wide counts for every group that asked about a range, and how many words it holds."""
    out = {"group": asked["group"]}
    for name, kind in (("word", np.uint64), ("pair", np.uint32)):
        keys = [np.frombuffer(k.as_buffer(), kind) for k in asked[f"{name}s"]]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, np.concatenate([np.frombuffer(n.as_buffer(), np.uint32) for n in asked[f"{name}_counts"]]))
        ends = np.cumsum([len(k) for k in keys])
        out[f"{name}_totals"] = [own.tobytes() for own in np.split(totals.astype(np.int64)[at], ends[:-1])]
        if name == "word":
            once = np.arange(len(asked)) == 0
            out |= {"part": asked["part"], "tokens": np.where(once, int(totals.sum()), 0), "kinds": np.where(once, np.count_nonzero(totals), 0)}
    return pa.table(out).select(["group", "part", "word_totals", "pair_totals", "tokens", "kinds"])


@dataclass
class Automaton:
    """Log10 weights of arcs between words: from the root, of the failure arcs, and between pairs that were seen."""

    root: np.ndarray
    failure: np.ndarray
    arcs: np.ndarray

    @classmethod
    def compile(cls, tokens: Tokens, words: np.ndarray, pairs: np.ndarray, n_tokens: int, n_words: int) -> Automaton:
        """The part that some texts can reach, by corpus-wide counts of their words and pairs."""
        chance = np.where(words > 0, words - DISCOUNT, DISCOUNT * n_words) / n_tokens if n_tokens else np.ones(len(words))
        arcs = np.full(len(pairs), np.nan)
        _, first = np.unique(tokens.pair, return_index=True)
        seen = pairs > 0
        a, b = tokens.before[first[seen]], tokens.word[first[seen]]
        arcs[seen] = np.log10((pairs[seen] + PRIOR * chance[b]) / (words[a] + PRIOR))
        return cls(np.log10(chance), np.log10(PRIOR / (words + PRIOR)), arcs)

    def walk(self, tokens: Tokens) -> np.ndarray:
        """Log10 probability of every token, read in the state that the token before it leads to.

        That state is known from the one word, so all steps of all texts are taken at once.
        """
        own = self.arcs[tokens.pair]
        return np.where(np.isnan(own), self.failure[tokens.before] + self.root[tokens.word], own)


def _score(n_tokens: int, n_words: int, texts: pa.Table, answers: pa.Table) -> pa.Table:
    tokens = Tokens.of(texts["text"].combine_chunks())
    answers = answers.sort_by("part")
    words, pairs = (np.concatenate([np.frombuffer(n.as_buffer(), np.int64) for n in answers[c]]) for c in ("word_totals", "pair_totals"))
    base = np.log10((words + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
    steps = Automaton.compile(tokens, words, pairs, n_tokens, n_words).walk(tokens)
    count = lambda values: np.bincount(tokens.text, values, len(texts))
    return pa.table({"row": texts["row"], "n_tokens": np.bincount(tokens.text, minlength=len(texts)),
                     "n_known": count(words[tokens.word] > 0).astype(np.int64), "train_tokens": np.full(len(texts), n_tokens),
                     "base_score": count(base[tokens.word]), "score": count(steps)})


def score_texts(docs: DataFrame, learns: Column, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to every row but its text.

    ``learns`` tells which rows are training texts.  ``base_score`` judges each word by its frequency alone.
    Columns named like an added one are replaced.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups, ranges = -(-size // GROUP_BYTES) or 1, -(-size // RANGE_BYTES) or 1
    others = F.struct(F.lit(0).alias(text), *[c for c in docs.columns if c != text and c not in ADDED])
    # Rows are dealt by content, so a text is in the same group each time it is read.
    content = [name for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    rows = docs.select(F.pmod(F.xxhash64(*content), F.lit(groups)).alias("group"), F.coalesce(learns, F.lit(False)).alias("learns"),
                       F.col(text).alias("text"), others.alias("row"))
    asked = rows.select("group", "learns", "text").groupBy("group").applyInArrow(
        lambda key, texts: _ask(ranges, key[0].as_py(), texts),
        "group long, part long, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = saved(asked.groupBy("part").applyInArrow(
        _answer, "group long, part long, word_totals binary, pair_totals binary, tokens long, kinds long"), "automaton-counts")
    n_tokens, n_words = (int(n or 0) for n in answers.agg(F.sum("tokens"), F.sum("kinds")).first())
    schema = StructType([rows.schema["row"], *(StructField(name, kind) for name, kind in ADDED.items())])
    scored = rows.select("group", "text", "row").groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        lambda texts, own: _score(n_tokens, n_words, texts, own), schema)
    return scored.select("row.*", *ADDED).drop(text)


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the documents outside the held-out fold."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    docs = read_table(spark, base_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
