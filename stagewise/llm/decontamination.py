"""Find benchmark passages in documents.

A passage is a window of consecutive words of a benchmark item.  All words of
a window must occur, so its rarest shingle must: each window is indexed under
that one shingle, and only places where a document has it are looked at.  The
shingle's place in the window tells where the window would begin and end; what
does not fit into the document is dropped, and the rest is compared word by
word.  Rarity is counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.words import LETTERS, find_words, row_numbers, shingle_hashes, text_slices
from stagewise.session import work_root

WINDOW = 13
SHINGLE = 3
BLOCK_WINDOWS = 200_000
_FILTER = np.uint64((1 << 20) - 1)


class Members:
    """Looks up many hashes in a small sorted set; a table of flags turns most away at once."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self.flags = np.zeros(int(_FILTER) + 1, dtype=bool)
        self.flags[hashes & _FILTER] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the values that are members, and which members they are."""
        at = np.flatnonzero(self.flags[values & _FILTER])
        member = np.searchsorted(self.hashes, values[at])
        member[member == len(self.hashes)] = 0
        hit = self.hashes[member] == values[at] if len(self.hashes) else np.zeros(0, bool)
        return at[hit], member[hit]


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    id_type = benchmark.schema["item_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = find_words(texts, LETTERS)
                counts = np.diff(words.bounds)
                rows, found = [], []
                for row in np.flatnonzero(counts):
                    own = words.hashes[words.bounds[row] : words.bounds[row + 1]].view(np.int64)
                    size = min(window, len(own))
                    for start in range(len(own) - size + 1):
                        rows.append(texts.first_row + row)
                        found.append(own[start : start + size])
                ids = batch.column("item_id").take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(found, pa.list_(pa.int64()))], names=["item_id", "words"]
                )

    return benchmark.select("item_id", "text").mapInArrow(cut, f"item_id {id_type}, words array<long>")


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Shingle hashes of one window, the same as those of the document it stands in."""
    from stagewise.llm.words import Words

    return shingle_hashes(Words(words, words, words, np.array([0, len(words)])), size)[0]


def _frequencies(docs: DataFrame, shingles: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each of the given shingles occurs in all documents, by shingle size."""
    members = {size: Members(hashes) for size, hashes in shingles.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(m.hashes), dtype=np.int64) for size, m in members.items()}
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = find_words(texts, LETTERS)
                for size, known in members.items():
                    _, member = known.find(shingle_hashes(words, size)[0])
                    totals[size] += np.bincount(member, minlength=len(known.hashes))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), size, np.int32)), pa.array(seen), pa.array(total[seen])],
                names=["size", "shingle", "n"],
            )

    counted = docs.select("text").mapInArrow(count, "size int, shingle long, n long")
    out = {size: np.zeros(len(hashes), dtype=np.int64) for size, hashes in shingles.items()}
    for size, shingle, n in counted.groupBy("size", "shingle").agg(F.sum("n")).collect():
        out[size][shingle] = n
    return out


class WindowIndex:
    """Windows of some benchmark items, each under the shingle that is rarest among the documents."""

    def __init__(self, docs: DataFrame, items: list, windows: list[np.ndarray]) -> None:
        self.items = items
        self.lengths = np.array([len(w) for w in windows])
        self.words = np.zeros((len(windows), max(self.lengths)), dtype=np.uint64)
        by_size: dict[int, list[np.ndarray]] = {}
        shingles = []
        for number, words in enumerate(windows):
            self.words[number, : len(words)] = words
            shingles.append(_shingles(words, min(SHINGLE, len(words))))
            by_size.setdefault(min(SHINGLE, len(words)), []).append(shingles[-1])
        known = {size: np.unique(np.concatenate(parts)) for size, parts in by_size.items()}
        counts = _frequencies(docs, known)
        keys: dict[int, list[tuple[int, int, int]]] = {size: [] for size in known}
        for number, own in enumerate(shingles):
            size = min(SHINGLE, int(self.lengths[number]))
            places = np.searchsorted(known[size], own)
            place = int(np.argmin(counts[size][places]))
            keys[size].append((int(own[place]), number, place))
        self.lists = {}
        for size, entries in keys.items():
            entries.sort()
            hashes = np.array([e[0] for e in entries], dtype=np.uint64)
            first = np.flatnonzero(np.diff(hashes, prepend=hashes[0] + np.uint64(1)))
            self.lists[size] = (
                Members(hashes[first]),
                np.append(first, len(hashes)),
                np.array([e[1] for e in entries]),
                np.array([e[2] for e in entries]),
            )

    def occurrences(self, words) -> tuple[np.ndarray, np.ndarray]:
        """Where in the slice's words windows begin, and which windows those are."""
        rows = row_numbers(words.bounds)
        starts, numbers = [], []
        for size, (members, first, window, place) in self.lists.items():
            hashes, bounds = shingle_hashes(words, size)
            at, member = members.find(hashes)
            row = np.searchsorted(bounds, at, side="right") - 1
            at = at - bounds[row] + words.bounds[row]
            many = first[member + 1] - first[member]
            entry = np.arange(many.sum()) + np.repeat(first[member] - np.cumsum(many) + many, many)
            start = np.repeat(at, many) - place[entry]
            row, number = np.repeat(row, many), window[entry]
            fits = start >= words.bounds[row]
            fits &= start + self.lengths[number] <= words.bounds[row + 1]
            start, number = start[fits], number[fits]
            for k in range(self.words.shape[1]):
                beyond = self.lengths[number] <= k
                at_k = np.minimum(start + k, len(rows) - 1)
                same = beyond | (words.hashes[at_k] == self.words[number, k])
                start, number = start[same], number[same]
            starts.append(start)
            numbers.append(number)
        return np.concatenate(starts), np.concatenate(numbers)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for each document.

    ``n_hit`` counts the words that stand inside any occurrence of a window,
    and ``item_ids`` lists the items, once each, with such windows.  An item of
    fewer words than ``window`` is one window; one without words is never
    found.  Null and empty texts have no words, repeated rows and repeated
    items are judged each on their own, an empty benchmark leaves every
    document clean, and other columns are ignored.  A benchmark of more than
    ``block_windows`` windows is searched block by block, with the words found
    so far kept in the checkpoint folder between blocks.
    """
    work_root(docs.sparkSession)
    windows = _item_windows(benchmark, window).checkpoint()
    blocks = max(1, -(-windows.count() // block_windows))
    block = F.pmod(F.xxhash64("words"), F.lit(blocks))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    state = docs.select(
        "doc_id",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.lit(None).cast("binary").alias("covered"),
        F.array().cast(f"array<{item_type}>").alias("item_ids"),
    )
    schema = (
        f"doc_id {id_type}, text string, n_words long, n_hit long, covered binary, "
        f"item_ids array<{item_type}>"
    )
    for number in range(blocks):
        rows = windows.where(block == number).toArrow()
        items = rows["item_id"].to_pylist()
        found = [np.array(w, dtype=np.int64).view(np.uint64) for w in rows["words"].to_pylist()]
        index = WindowIndex(docs, items, found) if found else None
        shared = docs.sparkSession.sparkContext.broadcast(index)
        state = state.mapInArrow(_search(shared, keep=number < blocks - 1), schema)
        if number < blocks - 1:
            state = state.checkpoint()
    return state.select("doc_id", "n_words", "n_hit", F.array_distinct("item_ids").alias("item_ids"))


def _search(shared, keep: bool):
    """Add one block's occurrences to what earlier blocks have found; ``keep`` passes the texts on."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: WindowIndex | None = shared.value
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            item_type = column["item_ids"].type
            for texts in text_slices(column["text"]):
                words = find_words(texts, LETTERS)
                part = slice(texts.first_row, texts.first_row + texts.rows)
                edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                items = column["item_ids"][part].to_pylist()
                if index:
                    starts, numbers = index.occurrences(words)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + index.lengths[numbers], -1)
                    rows = np.searchsorted(words.bounds, starts, side="right") - 1
                    for row, number in sorted(set(zip(rows.tolist(), numbers.tolist(), strict=True))):
                        items[row] = [*items[row], index.items[number]]
                covered = np.cumsum(edge[:-1]) > 0
                for row, bits in enumerate(column["covered"][part].to_pylist()):
                    if bits:
                        own = slice(words.bounds[row], words.bounds[row + 1])
                        size = int(own.stop - own.start)
                        covered[own] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
                total = np.concatenate([[0], np.cumsum(covered)])[words.bounds]
                spans = zip(words.bounds[:-1], words.bounds[1:], strict=True)
                bits = [np.packbits(covered[a:b]).tobytes() for a, b in spans] if keep else None
                yield pa.RecordBatch.from_arrays(
                    [
                        column["doc_id"][part],
                        column["text"][part] if keep else pa.nulls(texts.rows, pa.string()),
                        pa.array(np.diff(words.bounds), pa.int64()),
                        pa.array(np.diff(total), pa.int64()),
                        pa.array(bits, pa.binary()) if keep else pa.nulls(texts.rows, pa.binary()),
                        pa.array(items, item_type),
                    ],
                    names=batch.schema.names,
                )

    return search
