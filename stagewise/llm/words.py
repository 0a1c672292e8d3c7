"""Words of many texts at once, as 64-bit hashes.

Spark hands a task its rows as Arrow batches.  A text column is one run of
UTF-8 bytes there, so numpy finds and hashes every word of a slice in a few
array steps, without a Python object for each word.  Which bytes make up a
word is a table of 256 flags; bytes from 0x80 on always belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C13)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def byte_flags(*separators: tuple[int, int]) -> np.ndarray:
    """True for each byte that belongs to a word; separators are inclusive ranges."""
    flags = np.ones(256, dtype=bool)
    for first, last in separators:
        flags[first : last + 1] = False
    return flags


#: Runs of anything but ASCII white space.
SPACED = byte_flags((0x20, 0x20), (0x09, 0x0D))
#: Runs of ASCII letters, digits and all characters beyond ASCII.
LETTERS = byte_flags((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX[0]
    values ^= values >> np.uint64(27)
    values *= _MIX[1]
    values ^= values >> np.uint64(31)
    return values


def lower_ascii() -> np.ndarray:
    """The 256 bytes with A-Z mapped to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_LOWER = lower_ascii()
_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Powers:
    """Powers of an odd base and their inverses modulo 2**64, made longer as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < length:
            size = max(length, SLICE_BYTES)
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class TextSlice:
    """Some rows of a batch: their bytes, and where each row begins and ends in them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Hashes and byte spans of the words of a slice; row i owns words bounds[i]:bounds[i+1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole rows; a row longer than a slice is one of its own.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.empty(0, np.uint8)
    row = 0
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def find_words(
    texts: TextSlice,
    flags: np.ndarray,
    lower: bool = True,
    prefix: int | None = None,
    cut: tuple[np.ndarray, np.ndarray] | None = None,
) -> Words:
    """All words of a slice.

    With ``prefix``, only that many first bytes of each word are hashed.
    ``cut`` holds two byte tables: words are also cut where a byte of the
    first is followed by one of the second.
    """
    data, offsets = texts.data, texts.offsets
    inside = flags[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    if cut:
        seams = cut[0][data[:-1]] & cut[1][data[1:]]
        begins[1:] |= seams
        finishes[:-1] |= seams
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first] = inside[first]
    finishes[last] = inside[last]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(finishes) + 1
    bounds = np.searchsorted(starts, offsets)
    return Words(hash_spans(data, starts, ends, flags, lower, prefix), starts, ends, bounds)


def hash_spans(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    flags: np.ndarray,
    lower: bool = True,
    prefix: int | None = None,
) -> np.ndarray:
    """One hash for each span of word bytes; equal bytes give equal hashes wherever they stand."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    table = np.where(flags, _BYTE_HASH[_LOWER] if lower else _BYTE_HASH, np.uint64(0))
    up, down = _POWERS.upto(len(data))
    terms = table[data]
    terms *= up[: len(data)]
    if prefix is None:
        sums = np.add.reduceat(terms, starts)
    else:
        cuts = np.empty(2 * len(starts), dtype=np.int64)
        cuts[0::2], cuts[1::2] = starts, np.minimum(starts + prefix, ends)
        if cuts[-1] == len(data):
            terms = np.append(terms, np.uint64(0))
        sums = np.add.reduceat(terms, cuts)[0::2]
    return mix(sums * down[starts])


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and the bounds of each row's runs.

    A row with fewer words, but not none, has its whole sequence as its one run.
    """
    hashes, counts = words.hashes, np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    if not len(hashes):
        return np.empty(0, dtype=np.uint64), bounds
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + padded[k : k + len(hashes)]
    total = mix(total)
    place = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    out = total[place]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        short = np.array([counts[row]], dtype=np.uint64)
        for k in range(words.bounds[row], words.bounds[row + 1]):
            short = mix(short * _BASE + hashes[k : k + 1])
        out[bounds[row]] = short[0]
    return out, bounds


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """The row that each item belongs to, given the rows' bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
