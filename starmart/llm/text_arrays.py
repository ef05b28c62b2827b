"""Whole-column text work in numpy, for use inside Spark tasks.

Arrow hands a task its texts as one byte buffer with offsets. The helpers
here find words and hash words, word shingles and byte windows over that
buffer at once, without a Python loop over texts or words.

Words are runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Hashes have 64 bits and are the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
"""Texts are worked on in slices of about this many bytes (a longer text makes its own slice)."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class PowerTables(dict):
    """Powers by their base. They travel to tasks empty, as each process computes its own faster than it loads them."""

    def __reduce__(self):
        return type(self), ()


_powers = PowerTables()


@dataclass
class TextSlice:
    """Consecutive texts: rows ``first`` to ``first + len(offsets) - 1`` of a batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word positions in a slice; ``first_word[i]`` to ``first_word[i + 1]`` belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first_word)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of an Arrow column (NULL reads as empty) in slices of bounded size."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1)
        yield TextSlice(row, raw[ends[row] : ends[last]], ends[row : last + 1] - ends[row])
        row = last


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < size:
        grown = np.full(max(size, SLICE_BYTES + 1024), base, dtype=np.uint64)
        grown[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(grown)
    return have


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``range_hashes`` reads the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end); equal bytes hash equally wherever they stand."""
    shift = _power_table(_INVERSE, len(sums))
    return mixed((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def find_words(part: TextSlice) -> Words:
    """All words of a slice; none spans two texts."""
    solid = ~_SPACE[part.data]
    edge = np.zeros(len(part.data) + 1, dtype=bool)
    edge[part.offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(solid) else solid
    after = np.concatenate((solid[1:], [False])) if len(solid) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def word_hashes(part: TextSlice, words: Words) -> np.ndarray:
    """One hash for each word, taken over its bytes with A-Z in lower case."""
    return range_hashes(prefix_hashes(lower_ascii(part.data)), words.starts, words.ends)


def shingle_hashes(hashes: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and each run's first word.

    A text with fewer words, but at least one, counts as one run of all its words.
    """
    counts = np.diff(first_word)
    total = len(hashes)
    sums = np.zeros(max(0, total - width + 1), dtype=np.uint64)
    factor = np.uint64(1)
    for k in range(width):
        with np.errstate(over="ignore"):
            factor = np.uint64((int(factor) * int(_BASE)) & 0xFFFFFFFFFFFFFFFF)
        sums += hashes[k : total - width + 1 + k] * factor if total >= width else np.uint64(0)
    inside = np.zeros(total, dtype=bool)
    text_of = np.repeat(np.arange(len(counts)), counts)
    if total >= width:
        inside[: total - width + 1] = text_of[: total - width + 1] == text_of[width - 1 :]
    at = np.flatnonzero(inside)
    found = mixed(sums[at])
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = []
        for text in short:
            value = len(hashes[first_word[text] : first_word[text + 1]])
            for h in hashes[first_word[text] : first_word[text + 1]]:
                value = ((value ^ int(h)) * int(_BASE) + 1) & 0xFFFFFFFFFFFFFFFF
            whole.append(value)
        at = np.concatenate((at, first_word[short]))
        found = np.concatenate((found, mixed(np.array(whole, dtype=np.uint64))))
        order = np.argsort(at, kind="stable")
        at, found = at[order], found[order]
    return found, at


_PLAIN = _LOWER.copy()
_PLAIN[[b for b in range(33, 128) if not chr(b).isalnum()]] = 32


def without_marks(part: TextSlice) -> TextSlice:
    """The slice with A-Z in lower case and a space for every ASCII punctuation mark."""
    return TextSlice(part.first, _PLAIN[part.data], part.offsets)
