"""Find stretches of a text that repeat a few words over and over, and cut them to one copy.

A run with period q is a stretch in which every word equals the one q places
on.  Then the text from its first word on and the text from q words later on
agree for the rest of the run, and no place between them starts as long an
agreement.  So runs show when the places of a text are grouped by how far they
agree: starting with the longest agreements, groups are united, and whenever
two places become neighbours in a group, and are no further apart than a run of
their agreement allows, they may begin a run.

Spark deals the documents out.  Within a task, numpy ranks all places of a slice
of texts, and only places whose next few words occur twice in their text take
part in the grouping.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stagewise.llm.words import SPACED, TextSlice, Words, find_words, mix, row_numbers, text_slices

#: A run has at least this many words, and repeats its period this often.
LEAST_WORDS = 6
LEAST_COPIES = 4
#: The shortest agreement between a run's first word and the next period's.
_LEAST_SHARED = min(max(LEAST_WORDS - q, (LEAST_COPIES - 1) * q) for q in range(1, LEAST_WORDS))

RESULT = "doc_id {id}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _repeating_texts(words: Words, rows: np.ndarray) -> np.ndarray:
    """Marks the words of texts in which some stretch of ``_LEAST_SHARED`` words occurs twice."""
    size = _LEAST_SHARED
    n = len(words.hashes) - size + 1
    if n < 2:
        return np.zeros(len(words.hashes), dtype=bool)
    stretch = mix(rows[:n].astype(np.uint64) + np.uint64(1))
    for k in range(size):
        stretch = mix(stretch ^ words.hashes[k : k + n])
    whole = rows[:n] == rows[size - 1 :]
    stretch, owner = stretch[whole], rows[:n][whole]
    order = np.argsort(stretch)
    twice = order[1:][stretch[order[1:]] == stretch[order[:-1]]]
    repeating = np.zeros(len(words.bounds) - 1, dtype=bool)
    repeating[owner[twice]] = True
    return repeating[rows]


def _rank_tables(hashes: np.ndarray, rows: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Table k ranks each place by its next 2**k words; the last one has no ties."""
    places = np.arange(len(hashes))
    ranks = np.unique(mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))), return_inverse=True)[1]
    tables, step = [ranks], 1
    while ranks.max() + 1 < len(ranks):
        ahead = places + step
        inside = ahead < ends
        following = np.zeros(len(ranks), dtype=np.int64)
        following[inside] = ranks[ahead[inside]] + 1
        ranks = np.unique(ranks * (len(ranks) + 1) + following, return_inverse=True)[1]
        tables.append(ranks)
        step *= 2
    return tables


def _agreements(tables: list[np.ndarray], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places next to each other in the order of their texts, and how many words they share."""
    order = np.empty(len(ends), dtype=np.int64)
    order[tables[-1]] = np.arange(len(ends))
    one, other = order[:-1], order[1:]
    shared = np.zeros(len(one), dtype=np.int64)
    for k in range(len(tables) - 2, -1, -1):
        a, b = one + shared, other + shared
        inside = np.flatnonzero((a < ends[one]) & (b < ends[other]))
        equal = inside[tables[k][a[inside]] == tables[k][b[inside]]]
        shared[equal] += 1 << k
    return one, other, shared


def _new_neighbours(one: list[int], other: list[int], shared: list[int]) -> list[tuple[int, int, int]]:
    """Unite groups of places, longest agreement first; list new neighbours that are near enough.

    Each place knows its group, a sorted list.  The smaller group joins the
    larger one, so a place changes groups only a few times.
    """
    groups: dict[int, list[int]] = {}
    found = []
    apart = LEAST_COPIES - 1
    for a, b, length in zip(one, other, shared, strict=True):
        large, small = groups.get(a) or [a], groups.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        reach = length // apart
        last = len(small) - 1
        for k, place in enumerate(small):
            at = bisect_left(large, place)
            if at:
                left = large[at - 1]
                if place - left <= reach and not (k and small[k - 1] > left):
                    found.append((left, place, length))
            if at < len(large):
                right = large[at]
                if right - place <= reach and not (k < last and small[k + 1] < right):
                    found.append((place, right, length))
            groups[place] = large
        if last:
            large += small
            large.sort()
        else:
            large.insert(at, place)
        groups[a] = groups[b] = large
    return found


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (of the slice), length and period of every run, by first word, then period."""
    rows = row_numbers(words.bounds)
    kept = np.flatnonzero(_repeating_texts(words, rows))
    if not len(kept):
        return (np.empty(0, dtype=np.int64),) * 3
    # Whole texts are kept, so places in a text stay next to each other.
    hashes, rows = words.hashes[kept], rows[kept]
    ends = np.searchsorted(rows, rows, side="right")
    tables = _rank_tables(hashes, rows, ends)
    one, other, shared = _agreements(tables, ends)
    order = np.argsort(-shared, kind="stable")
    order = order[shared[order] >= _LEAST_SHARED]
    found = _new_neighbours(one[order].tolist(), other[order].tolist(), shared[order].tolist())
    first, again, length = np.array(found, dtype=np.int64).reshape(-1, 3).T
    period = again - first
    length = length + period
    # The word before must break the period, or the run began earlier.
    opens = (first == 0) | (rows[first - 1] != rows[first]) | (tables[0][first - 1] != tables[0][again - 1])
    chosen = np.flatnonzero(opens & (length >= LEAST_WORDS))
    chosen = chosen[np.lexsort((period[chosen], first[chosen]))]
    return kept[first[chosen]], length[chosen], period[chosen]


def _joined_words(texts: TextSlice, words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    starts, ends = words.starts[kept], words.ends[kept]
    sizes = ends - starts + 1
    after = np.cumsum(sizes)
    source = np.arange(after[-1] if len(after) else 0) + np.repeat(starts - (after - sizes), sizes)
    out = np.append(texts.data, np.uint8(32))[source]
    out[after - 1] = 32
    counts = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    # The space after a text's last word goes.
    last = counts[1:][np.diff(counts) > 0] - 1
    solid = np.ones(len(out), dtype=bool)
    solid[after[last] - 1] = False
    bounds = np.concatenate([[0], after])[counts] - np.concatenate([[0], np.cumsum(np.diff(counts) > 0)])
    return pa.StringArray.from_buffers(
        texts.rows, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out[solid])
    )


def _describe(texts: TextSlice) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without the repeats."""
    words = find_words(texts, SPACED, lower=False)
    first, length, period = find_runs(words)
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, first + period, 1)
    np.add.at(change, first + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    row = np.searchsorted(words.bounds, first, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(first - words.bounds[row]), pa.array(length), pa.array(period)], ["start", "length", "period"]
    )
    bounds = np.searchsorted(first, words.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), runs), _joined_words(texts, words, kept)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row of ``docs``.

    Words are what stands between white space, counted from 0.  ``runs`` has
    every longest stretch of 6 words or more that repeats its period at least 4
    times: its first word, its length and the period, both in words.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces.  Null and empty texts have no runs and collapse to
    an empty text.  Repeated rows are reported each, rows without a ``doc_id``
    too, an empty table gives no rows, and other columns are ignored.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id")[texts.first_row : texts.first_row + texts.rows]
                yield pa.RecordBatch.from_arrays([ids, *_describe(texts)], names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, RESULT.format(id=kind))
