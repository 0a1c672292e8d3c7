"""Archive web pages as WARC records in seekable Zstandard bundles, and read them back.

A bundle is a row of independent Zstandard frames of about a megabyte, each
with whole records, and ends in a seek table in the public seekable format:
any Zstandard tool can unpack the file, and a reader that knows a record's
frame unpacks that frame alone.  The index maps each page to its bundle, its
frame and its place in the unpacked frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.files import read_range, write_whole
from stagewise.session import work_root

FRAME_BYTES = 1_000_000
BUNDLE_BYTES = 64_000_000
#: At most this many repeated pages are sent to all executors; more are joined by shuffle.
BROADCAST_REPEATS = 500_000
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id string, bundle string, frame int, offset long, length long"
_RECORD = "page_id string, record_type string, payload_bytes long, payload_digest string, refers_to string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that names the page with the same one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or 'about:blank').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        fields.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Header fields, payload and stated payload size of each record in unpacked bytes."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        start = head_end + 4
        end = start + int(fields["Content-Length"])
        http_end = data.index(b"\r\n\r\n", start, end)
        http = dict(line.split(": ", 1) for line in data[start:http_end].decode().split("\r\n")[1:])
        yield fields, data[http_end + 4 : end], int(http["Content-Length"])
        at = end + 4


def _seek_table(frames: list[tuple[int, int]]) -> bytes:
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    body += struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(bundle: str) -> list[tuple[int, int]]:
    """Where each frame of a bundle begins, and its packed size."""
    count, _, magic = struct.unpack("<IBI", read_range(bundle, -9, 9))
    if magic != _SEEKABLE:
        raise ValueError(f"{bundle} has no seek table")
    sizes = read_range(bundle, -9 - 8 * count, 8 * count)
    frames, at = [], 0
    for packed, _ in struct.iter_unpack("<II", sizes):
        frames.append((at, packed))
        at += packed
    return frames


def repeated_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, refers_to`` for each page whose payload a page of smaller id has too."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    digests = digests.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
    first = (
        digests.groupBy("digest", "size")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return digests.join(first, ["digest", "size"]).where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as bundles under ``folder`` and return their index.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id is stored and the others refer to it.  A null page text is an
    empty payload, a page without an id is stored as it is, and further columns
    are ignored.  An empty table writes nothing.
    """
    work_root(pages.sparkSession)
    repeats = repeated_pages(pages, least_bytes).checkpoint()
    few = repeats.count() <= BROADCAST_REPEATS
    rows = pages.select("page_id", "url", "html").join(F.broadcast(repeats) if few else repeats, "page_id", "left")
    rows = rows.select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html", F.col("refers_to").cast("string").alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        partition, number = TaskContext.get().partitionId(), 0
        frames: list[bytes] = []
        sizes: list[tuple[int, int]] = []
        open_frame: list[bytes] = []
        open_size = 0
        entries: list[tuple] = []

        def name() -> str:
            return f"{folder}/part-{partition:06d}-{number:04d}.warc.zst"

        def close_frame() -> None:
            nonlocal open_frame, open_size
            if open_frame:
                frames.append(packer.compress(b"".join(open_frame)))
                sizes.append((len(frames[-1]), open_size))
                open_frame, open_size = [], 0

        def close_bundle() -> pa.RecordBatch:
            nonlocal frames, sizes, entries, number
            close_frame()
            write_whole(name(), [*frames, _seek_table(sizes)])
            index = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*entries, strict=True), (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                names=["page_id", "bundle", "frame", "offset", "length"],
            )
            frames, sizes, entries, number = [], [], [], number + 1
            return index

        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                record = format_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date)
                entries.append((page_id.as_py(), name(), len(frames), open_size, len(record)))
                open_frame.append(record)
                open_size += len(record)
                if open_size >= FRAME_BYTES:
                    close_frame()
                    if sum(packed for packed, _ in sizes) >= BUNDLE_BYTES:
                        yield close_bundle()
        if entries:
            yield close_bundle()

    return rows.mapInArrow(write, _INDEX).checkpoint()


def _rows(records: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string())
    columns = zip(*records, strict=True) if records else [[]] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
        names=["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to"],
    )


def _describe(fields: dict[str, str], payload: bytes, size: int) -> tuple:
    """What a record says about its page; a stored payload is measured and must match its digest."""

    def page(name: str) -> str | None:
        return fields[name][len("<urn:page:") : -1] or None if name in fields else None

    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (payload_digest(payload) != stated or len(payload) != size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return page("WARC-Record-ID"), fields["WARC-Type"], size, stated, page("WARC-Refers-To")


def _spread(rows: DataFrame, index: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out to about as many tasks as there are bundles.

    The rows are few and small, so Spark would put them all in one task, which
    would then read every archive.  It leaves a set number of partitions alone.
    """
    return rows.repartition(max(1, index.select("bundle").distinct().count()), *keys)


def read_archives(index: DataFrame) -> DataFrame:
    """Read all bundles of an index, frame by frame, one row for each record."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for bundle in batch.column("bundle").to_pylist():
                for start, size in read_seek_table(bundle):
                    frame = unpacker.decompress(read_range(bundle, start, size))
                    yield _rows([_describe(*record) for record in parse_records(frame)])

    return _spread(index.select("bundle").distinct(), index, "bundle").mapInArrow(read, _RECORD)


def fetch_records(index: DataFrame) -> DataFrame:
    """Read only the records that the given index rows name, each from its own frame."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, last, frame = zstandard.ZstdDecompressor(), None, b""
        for batch in batches:
            for row in batch.to_pylist():
                if last != (row["bundle"], row["frame"]):
                    last = (row["bundle"], row["frame"])
                    start, size = read_seek_table(row["bundle"])[row["frame"]]
                    frame = unpacker.decompress(read_range(row["bundle"], start, size))
                record = frame[row["offset"] : row["offset"] + row["length"]]
                yield _rows([_describe(*r) for r in parse_records(record)])

    return _spread(index, index, "bundle", "frame").sortWithinPartitions("bundle", "frame").mapInArrow(fetch, _RECORD)
