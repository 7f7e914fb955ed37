"""Words of Arrow string columns as NumPy arrays, without a Python object per word.

A word is a run of bytes other than space and the control characters tab to
carriage return.  Texts are read from the Arrow buffers in slices of about
``SLICE_BYTES``, always whole texts, so memory stays bounded by the slice or by
the longest single text.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""
    global _powers, _inverses
    if len(_powers) < size:
        n = max(size, 2 * len(_powers), SLICE_BYTES + 1)
        steps = np.full(n, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, _MASK + 1)
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


@dataclass
class TextSlice:
    """Some whole texts: their bytes end to end, and where each text begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice: byte range and hash of each, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Split a string column into slices of whole texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextSlice(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial hash; ``span_hashes`` turns two of its entries into a hash."""
    powers, _ = _power_tables(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _VALUES)[data] * powers[:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, equal for equal bytes wherever they stand."""
    _, inverses = _power_tables(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverses[starts])


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ranges of a hash array, equal for equal sequences wherever they stand."""
    powers, _ = _power_tables(len(values) + 1)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=prefix[1:])
    return span_hashes(prefix, starts, ends)


def words(part: TextSlice, fold_case: bool = True, word_bytes: np.ndarray = _IS_WORD) -> Words:
    """Find and hash the words of a slice; ``fold_case`` treats A-Z as a-z.

    ``word_bytes`` tells for each of the 256 byte values whether words hold it.
    """
    if not len(part.data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(part.n_texts + 1, np.int64))
    inside = word_bytes[part.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    first = part.offsets[:-1][np.diff(part.offsets) > 0]
    begins[first] = inside[first]
    stops[first[1:] - 1] = inside[first[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(prefix_hashes(part.data, fold_case), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the text of each run.

    A text with fewer words, but at least one, has its whole word sequence as
    its only run.
    """
    counts = np.diff(found.bounds)
    total = len(found.hashes)
    runs = np.zeros(total, dtype=np.uint64)
    multiplier = np.uint64(0xC2B2AE3D27D4EB4F)
    for k in range(size):
        runs[:total - k] = runs[:total - k] * multiplier + found.hashes[k:]
    index = np.arange(total)
    text = found.text_of
    whole = index + size <= found.bounds[1:][text]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = counts[row]
        for word in found.hashes[found.bounds[row]:found.bounds[row + 1]]:
            value = np.uint64((int(value) * int(multiplier) + int(word)) & _MASK)
        runs[found.bounds[row]] = value
        whole[found.bounds[row]] = True
    return mix(runs[whole]), text[whole]
