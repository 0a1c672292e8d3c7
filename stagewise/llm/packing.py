"""Pack documents into token sequences of a fixed size, with a proof of how tight the packing is.

Each task tokenizes its documents and packs them by best-fit decreasing.  Dual
feasible functions then give a number of sequences that no packing of these
pieces can go below.  While all blocks together need more than that, they hand
over every sequence with room; the handed-over pieces are mixed across blocks
and packed anew, and the new packing is kept where it needs fewer sequences.
Only rows that describe pieces are ever shuffled, never texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.tokens import default_tokenizer, word_tokenizer
from stagewise.llm.words import text_slices
from stagewise.session import work_root

CAPACITY = 4096
BLOCK_PIECES = 100_000
#: Sequences are handed over at most this often; it ends sooner once that saves none.
ROUNDS = 16
_BIN_BITS, _BLOCK_BITS, _ROUND_BITS = 18, 12, 58


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it for each length, longest first into the fullest bin it fits."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), dtype=np.int64)
    places = np.empty(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: some bin has room r
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, target, made = capacity, made, made + 1
        bins[item], places[item] = target, capacity - room
        left = room - length
        if left:
            by_room[left].append(target)
            rooms |= 1 << left
    return bins, places


def bin_bound(lengths: np.ndarray, capacity: int, numbers: np.ndarray | None = None) -> float:
    """A number of bins that no packing of these lengths, each occurring once or ``numbers`` times, can go below.

    The largest sum over dual feasible functions: the volume, rounding down to
    multiples of 1/k, and counting pieces over 1 - e as whole while dropping
    those under e.
    """
    if not len(lengths):
        return 0.0
    counts = np.bincount(lengths, numbers, minlength=capacity + 1).astype(np.float64)
    sizes = np.arange(capacity + 1)
    best = float((counts * sizes).sum() / capacity)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        values = np.where(scaled % capacity == 0, sizes / capacity, (scaled // capacity) / k)
        best = max(best, float((counts * values).sum()))
    volume = np.concatenate([[0.0], np.cumsum(counts * sizes)])
    number = np.concatenate([[0.0], np.cumsum(counts)])
    small = np.arange(1, capacity // 2 + 1)
    whole = number[-1] - number[capacity - small + 1]
    middle = (volume[capacity - small + 1] - volume[small]) / capacity
    return max(best, float((whole + middle).max()))


def _pieces(ids: np.ndarray, bounds: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Row, number, start, length and checksum of the pieces that texts are cut into."""
    counts = -(-np.diff(bounds) // capacity)
    rows = np.repeat(np.arange(len(counts)), counts)
    piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = piece * capacity
    length = np.minimum(np.diff(bounds)[rows] - start, capacity)
    raw, at = memoryview(ids.astype("<u4").tobytes()), bounds[rows] + start
    spans = zip((at * 4).tolist(), ((at + length) * 4).tolist(), strict=True)
    sums = np.array([zlib.crc32(raw[a:b]) for a, b in spans], dtype=np.int64)
    return rows, piece, start, length, sums


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """One row per piece of each document, with the sequence and the offset that hold it.

    A document is its token ids and an end id; only one of over ``capacity``
    ids is cut, into pieces of ``capacity`` ids and a last one of the rest.
    Null and empty texts are the end id alone.  Repeated rows are packed as
    often as they occur, and an empty table gives no rows.  Columns beyond
    ``doc_id`` and ``text`` are ignored.  Pieces of one sequence follow each
    other without gaps from offset 0.
    """
    work_root(docs.sparkSession)
    path = tokenizer or default_tokenizer()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
        "sequence_id long, offset long, room long"
    )

    def packed(columns: list, ids: pa.Array, base: int) -> pa.RecordBatch:
        bins, places = best_fit_decreasing(columns[2], capacity)
        return pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(columns[0], pa.int32()),
                *(pa.array(c, pa.int64()) for c in columns[1:]),
                pa.array(base + bins, pa.int64()),
                pa.array(places, pa.int64()),
                pa.array(capacity - np.bincount(bins, columns[2]).astype(np.int64)[bins]),
            ],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "room"],
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, block, held, held_ids = TaskContext.get().partitionId(), 0, [], []
        encoder = word_tokenizer(path)

        def flush() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            base = (partition << (_BIN_BITS + _BLOCK_BITS)) + (block << _BIN_BITS)
            return packed(columns, pa.concat_arrays(held_ids), base)

        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows, *columns = _pieces(*encoder.encode(texts), capacity)
                held.append(columns)
                held_ids.append(batch.column("doc_id").take(pa.array(texts.first_row + rows)))
                if sum(map(len, held_ids)) >= block_pieces:
                    yield flush()
                    block, held, held_ids = block + 1, [], []
        if held:
            yield flush()

    def repack(turn: int):
        def pack_group(key: tuple, table: pa.Table) -> pa.Table:
            table = table.combine_chunks()
            old = table["sequence_id"].to_numpy()
            columns = [table[c].to_numpy() for c in ("piece", "start", "length", "ids_crc32")]
            ids = table["doc_id"].combine_chunks()
            ids = pa.concat_arrays(ids.chunks) if isinstance(ids, pa.ChunkedArray) else ids
            base = (turn << _ROUND_BITS) + (int(key[0].as_py()) << (_BIN_BITS + _BLOCK_BITS))
            new = pa.Table.from_batches([packed(columns, ids, base)])
            if len(np.unique(new["sequence_id"].to_numpy())) < len(np.unique(old)):
                return new
            return table.select(new.column_names)

        return pack_group

    pieces = docs.select("doc_id", "text").mapInArrow(pack_partition, schema).checkpoint()
    opened = F.count_if(F.col("offset") == 0)  # each sequence has one piece there
    sizes = pieces.groupBy("length").agg(F.count("*").alias("n"), opened.alias("opened")).toArrow()
    least = bin_bound(sizes["length"].to_numpy(), capacity, sizes["n"].to_numpy())
    excess = sizes["opened"].to_numpy().sum() - np.ceil(least - 1e-6)
    settled = []
    for turn in range(1, ROUNDS + 1):
        loose = pieces.where("room > 0")
        waiting, before = loose.agg(F.count("*"), opened).first()
        if excess <= 0 or not waiting:
            break
        groups = -(-waiting // block_pieces)
        settled.append(pieces.where("room = 0"))
        pieces = (
            loose.withColumn("group", F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(groups)))
            .groupBy("group")
            .applyInArrow(repack(turn), schema)
            .checkpoint()
        )
        saved = before - pieces.where("offset = 0").count()
        if groups == 1 or not saved:
            break
        excess -= saved
    for part in settled:
        pieces = pieces.unionByName(part)
    return pieces.drop("room")
