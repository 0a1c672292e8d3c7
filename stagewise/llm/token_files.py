"""Write token ids as compressed files that many tasks can decode at once.

Ids are coded with a range asymmetric numeral system.  A segment of some
million tokens has one frequency table.  Its blocks of 65,536 tokens are coded
independently: each spreads its tokens over 256 interleaved coder states,
which numpy moves forward together.  The block table holds the checkpoints
that a decoder starts from: where the block's words begin, its coder states,
and a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.llm.files import read_range, write_whole
from stagewise.llm.tokens import default_tokenizer, word_tokenizer
from stagewise.llm.words import text_slices
from stagewise.session import work_root

SCALE = 20
LANES = 256
STEPS = 256
BLOCK = LANES * STEPS
SEGMENT_TOKENS = 4_000_000
#: Reading tasks take about this many segments each.
SEGMENTS_PER_TASK = 4
_LOW = np.uint64(1 << 31)
_SHIFT, _WORD = np.uint64(SCALE), np.uint64(32)
_MASK = np.uint64((1 << SCALE) - 1)
_HEADER = "<4sQQ"
_HEADER_SIZE = struct.calcsize(_HEADER)
_SEGMENTS = "file int, segment int, path string, offset long, size long, before long, tokens long"


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and their frequencies scaled to add up to 2**SCALE, none below 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    spare = (1 << SCALE) - len(symbols)
    if spare < 0:
        raise ValueError(f"more than {1 << SCALE} distinct ids")
    scaled = 1 + (counts * spare) // counts.sum()
    scaled[np.argmax(counts)] += (1 << SCALE) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint64)


def encode_blocks(ids: np.ndarray) -> bytes:
    """Frequency table, block table and coded words of a run of ids."""
    symbols, frequency = frequency_table(ids)
    starts = np.cumsum(frequency) - frequency
    blocks = -(-len(ids) // BLOCK)
    place = np.searchsorted(symbols, ids)
    padded = np.full(blocks * BLOCK, np.argmax(frequency), dtype=np.int64)
    padded[: len(ids)] = place
    steps = padded.reshape(blocks, STEPS, LANES).transpose(1, 0, 2).reshape(STEPS, -1)
    state = np.full(blocks * LANES, _LOW, dtype=np.uint64)
    owner = np.repeat(np.arange(blocks), LANES)
    words, owners = [], []
    for step in range(STEPS - 1, -1, -1):
        own, first = frequency[steps[step]], starts[steps[step]]
        full = (state >> np.uint64(63 - SCALE)) >= own
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        owners.append(owner[full])
        state[full] >>= _WORD
        part = state // own
        state = (part << _SHIFT) + (state - part * own) + first
    stream, owners = np.concatenate(words[::-1]), np.concatenate(owners[::-1])
    stream = stream[np.argsort(owners, kind="stable")]
    sizes = np.bincount(owners, minlength=blocks).astype(np.uint32)
    raw = memoryview(ids.astype("<u4").tobytes())
    sums = [zlib.crc32(raw[4 * BLOCK * b : 4 * BLOCK * (b + 1)]) for b in range(blocks)]
    table = zlib.compress(symbols.astype("<u4").tobytes() + frequency.astype("<u4").tobytes())
    return b"".join(
        [
            struct.pack("<QQQQ", len(ids), len(symbols), len(table), blocks),
            table,
            sizes.astype("<u4").tobytes(),
            np.array(sums, dtype="<u4").tobytes(),
            state.astype("<u8").tobytes(),
            stream.astype("<u4").tobytes(),
        ]
    )


def decode_blocks(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; all by default), checked against their sums."""
    count, kinds, table_size, blocks = struct.unpack_from("<QQQQ", data)
    at = 32
    table = np.frombuffer(zlib.decompress(data[at : at + table_size]), dtype="<u4")
    symbols, frequency = table[:kinds], table[kinds:].astype(np.uint64)
    at += table_size
    sizes = np.frombuffer(data, "<u4", blocks, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", blocks, at + 4 * blocks)
    states = np.frombuffer(data, "<u8", blocks * LANES, at + 8 * blocks).reshape(blocks, LANES)
    stream = np.frombuffer(data, "<u4", -1, at + 8 * blocks + 8 * blocks * LANES)
    last = blocks if last is None else min(last, blocks)
    starts = np.cumsum(frequency) - frequency
    slot_symbol = np.repeat(np.arange(kinds), frequency.astype(np.int64))
    state = states[first:last].astype(np.uint64)
    pointer = (np.cumsum(sizes) - sizes)[first:last]
    out = np.empty((last - first, STEPS, LANES), dtype=np.uint32)
    for step in range(STEPS):
        slot = state & _MASK
        place = slot_symbol[slot]
        out[:, step] = symbols[place]
        state = frequency[place] * (state >> _SHIFT) + slot - starts[place]
        low = state < _LOW
        taken = np.cumsum(low, axis=1)
        source = (pointer[:, None] + taken - 1)[low]
        if len(source) and source.max() >= len(stream):
            raise ValueError("a damaged block asks for more words than there are")
        state[low] = (state[low] << _WORD) | stream[source]
        pointer = pointer + taken[:, -1]
    ids = out.reshape(-1)[: count - first * BLOCK]
    raw = memoryview(ids.astype("<u4").tobytes())
    for block in range(last - first):
        if zlib.crc32(raw[4 * BLOCK * block : 4 * BLOCK * (block + 1)]) != sums[first + block]:
            raise ValueError(f"block {first + block} is damaged")
    return ids


def _segment(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    """Document ids and token counts, packed, in front of the coded blocks."""
    named = np.array([i is not None for i in doc_ids], dtype=np.uint8)
    numbers = np.array([i or 0 for i in doc_ids], dtype="<i8")
    index = zlib.compress(named.tobytes() + numbers.tobytes() + counts.astype("<i8").tobytes())
    return struct.pack(_HEADER, b"TOKR", len(doc_ids), len(index)) + index + encode_blocks(ids)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all texts in ascending ``doc_id`` order and return the list of segments.

    ``doc_id`` is an integer.  Each text is followed by an end id; null and
    empty texts are that id alone.  Rows without an id come first, rows of
    equal id stand next to each other, an empty table writes no file, and other
    columns are ignored.  ``before`` counts the tokens of earlier segments of
    the same file.
    """
    work_root(docs.sparkSession)
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, encoder = TaskContext.get().partitionId(), word_tokenizer(path)
        doc_ids: list[int | None] = []
        counts: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        rows: list[tuple] = []
        held = before = 0

        def flush() -> None:
            nonlocal doc_ids, counts, ids, held, before
            data = _segment(doc_ids, np.concatenate(counts), np.concatenate(ids))
            name = f"{folder}/tokens-{file:06d}-{len(rows):06d}.rans"
            write_whole(name, [data])
            rows.append((file, len(rows), name, 0, len(data), before, held))
            before += held
            doc_ids, counts, ids, held = [], [], [], 0

        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found, bounds = encoder.encode(texts)
                doc_ids += batch.column("doc_id")[texts.first_row : texts.first_row + texts.rows].to_pylist()
                counts.append(np.diff(bounds))
                ids.append(found)
                held += len(found)
                if held >= SEGMENT_TOKENS:
                    flush()
        if doc_ids:
            flush()
        if rows:
            types = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                names=["file", "segment", "path", "offset", "size", "before", "tokens"],
            )

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, _SEGMENTS).checkpoint()


def read_token_files(segments: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, decoded from the files.

    ``start`` is the number of tokens of all documents before it.  Segments are
    decoded independently of each other; only the one total per file is summed
    up across files.
    """
    files = segments.groupBy("file").agg(F.sum("tokens").alias("all"))
    earlier = F.sum("all").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    placed = segments.join(files, "file").select("path", "offset", "size", (F.col("earlier") + F.col("before")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = read_range(row["path"], row["offset"], row["size"])
                magic, rows, index_size = struct.unpack_from(_HEADER, data)
                if magic != b"TOKR":
                    raise ValueError(f"{row['path']} is not a token file")
                index = zlib.decompress(data[_HEADER_SIZE : _HEADER_SIZE + index_size])
                named = np.frombuffer(index, np.uint8, rows).astype(bool)
                numbers = np.frombuffer(index, "<i8", rows, rows)
                counts = np.frombuffer(index, "<i8", rows, 9 * rows)
                raw = memoryview(decode_blocks(data[_HEADER_SIZE + index_size :]).astype("<u4").tobytes())
                ends = np.cumsum(counts)
                spans = zip((4 * (ends - counts)).tolist(), (4 * ends).tolist(), strict=True)
                sums = [zlib.crc32(raw[a:b]) for a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(numbers, mask=~named),
                        pa.array(row["start"] + ends - counts),
                        pa.array(counts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = placed.repartition(-(-segments.count() // SEGMENTS_PER_TASK) or 1, "path", "offset")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
