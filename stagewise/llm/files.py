"""Files that tasks write and read themselves, in any store that pyarrow can open."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it; Hadoop's ``s3a`` and plain paths are understood too."""
    uri = uri.replace("s3a://", "s3://", 1) if uri.startswith("s3a://") else uri
    return fs.FileSystem.from_uri(uri)


def write_whole(uri: str, chunks: list[bytes]) -> None:
    """Write a file under another name first, so that it only ever appears complete.

    A task that runs again writes the same bytes under the same final name.
    """
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for chunk in chunks:
            out.write(chunk)
    store.move(draft, path)


def read_range(uri: str, start: int, length: int) -> bytes:
    """Some bytes of a file; a negative start counts from its end."""
    store, path = open_store(uri)
    with store.open_input_file(path) as source:
        source.seek(start if start >= 0 else max(0, source.size() + start))
        return source.read(length)
