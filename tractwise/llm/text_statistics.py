"""Counts that describe a text and its lines, computed for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tractwise.llm import text_arrays


def _class(members: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in members]] = True
    return table


SYMBOLS = _class("#*$%&|<>")
UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _class("0123456789")
STOPS = _class(".!?")
MARKS = _class("!\"'(),-./:;=?@[]_{}~")
#: Bytes that begin a character in UTF-8.
_LEADS = (np.arange(256) & 0xC0) != 0x80


def counted(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Running count of a byte class: the difference of two entries counts a range."""
    out = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(table[data], out=out[1:])
    return out


def repeats(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal one in their group, and which of those come later."""
    keys = text_arrays.mix(hashes ^ (groups.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_equal = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_equal[order[1:][same]] = True
    any_equal[order[:-1][same]] = True
    return any_equal, later


@dataclass
class Lines:
    """Lines that hold a word: byte range, text, number of words, and repetition."""

    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    n_words: np.ndarray
    repeated: np.ndarray
    later_copy: np.ndarray


def lines(part: text_arrays.TextSlice, found: text_arrays.Words, sums: np.ndarray) -> Lines:
    """Split texts at line feeds; ``sums`` are the prefix hashes of the bytes."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(part.data)]
    text = np.searchsorted(part.offsets, starts, "right") - 1
    following = np.searchsorted(breaks, starts)
    ends = np.minimum(np.append(breaks, len(part.data))[following], part.offsets[text + 1])
    n_words = np.searchsorted(found.starts, ends) - np.searchsorted(found.starts, starts)
    some = n_words > 0
    starts, ends, text, n_words = starts[some], ends[some], text[some], n_words[some]
    return Lines(starts, ends, text, n_words, *repeats(text, text_arrays.span_hashes(sums, starts, ends)))


def repeated_words(found: text_arrays.Words, sizes: int = 3) -> np.ndarray:
    """Which words stand in a run of ``sizes`` words found twice or more in their text."""
    total = len(found.hashes)
    out = np.zeros(total, bool)
    n = total - sizes + 1
    if n < 1:
        return out
    runs = np.zeros(n, np.uint64)
    for k in range(sizes):
        runs = runs * np.uint64(0xC2B2AE3D27D4EB4F) + found.hashes[k:k + n]
    text = found.text_of
    whole = np.flatnonzero(text[:n] == text[sizes - 1:])
    again = whole[repeats(text[whole], runs[whole])[0]]
    for k in range(sizes):
        out[again + k] = True
    return out


#: Counts of a text, then shares and means derived from them.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("log_words", "word_length", "symbol_share", "upper_share", "digit_share", "mark_share", "stop_share",
            "dup_line_share", "repeat_share", "distinct_share", "words_per_line", "short_share")


@dataclass
class Description:
    """Words, lines and statistics of the texts of a slice."""

    found: text_arrays.Words
    lines: Lines
    sums: dict[str, np.ndarray]
    counts: dict[str, np.ndarray]

    def measures(self) -> dict[str, np.ndarray]:
        """Shares and means per text; 0 where a text has no words."""
        c = self.counts
        texts = len(c["n_words"])
        per = lambda count, whole: count / np.maximum(whole, 1)
        of = self.found.text_of
        keys = text_arrays.mix(self.found.hashes ^ (of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        n_lines = np.bincount(self.lines.text_of, minlength=texts)
        short = np.bincount(of[(self.found.ends - self.found.starts) <= 3], minlength=texts)
        return {"log_words": np.log1p(c["n_words"]), "word_length": per(c["word_chars"], c["n_words"]),
                "symbol_share": per(c["n_symbols"], c["word_chars"]), "upper_share": per(c["upper"], c["word_chars"]),
                "digit_share": per(c["digits"], c["word_chars"]), "mark_share": per(c["marks"], c["word_chars"]),
                "stop_share": per(c["stops"], c["n_words"]), "dup_line_share": per(c["n_dup_lines"], n_lines),
                "repeat_share": per(c["n_repeat_words"], c["n_words"]),
                "distinct_share": per(np.bincount(of[order[new]], minlength=texts), c["n_words"]),
                "words_per_line": np.log1p(per(c["n_words"], n_lines)), "short_share": per(short, c["n_words"])}


def describe(part: text_arrays.TextSlice) -> Description:
    """Count words, characters, symbols and repetition, with case kept."""
    found = text_arrays.words(part, fold_case=False)
    rows = lines(part, found, text_arrays.prefix_hashes(part.data))
    leads = counted(_LEADS, part.data)
    sums = {name: counted(table, part.data) for name, table in
            (("n_symbols", SYMBOLS), ("upper", UPPER), ("digits", DIGITS), ("stops", STOPS), ("marks", MARKS))}
    texts = part.n_texts
    counts = {name: np.diff(total[part.offsets]) for name, total in sums.items()}
    counts |= {"n_words": np.diff(found.bounds),
               "word_chars": np.bincount(found.text_of, leads[found.ends] - leads[found.starts], texts).astype(np.int64),
               "n_dup_lines": np.bincount(rows.text_of[rows.later_copy], minlength=texts),
               "n_repeat_words": np.bincount(found.text_of[repeated_words(found)], minlength=texts)}
    return Description(found, rows, sums | {"leads": leads}, counts)
