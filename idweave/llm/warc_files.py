"""Byte-level access to archive files from within a task, on any filesystem that PyArrow supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

from idweave.llm.warc_records import RangeReader


@contextmanager
def open_range(uri: str, start: int, end: int) -> Iterator[RangeReader]:
    """Yield a reader for the whole file, prefetching the bytes from ``start`` to ``end`` in a single request."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        size = file.size()
        prefetched = file.read_at(end - start, start)

        def read(offset: int, length: int) -> bytes:
            if start <= offset and offset + length <= end:
                return prefetched[offset - start : offset - start + length]
            return (
                file.read_at(min(length, size - offset), offset)
                if offset < size
                else b""
            )

        yield read


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file, which is renamed to ``name`` on success and left behind on failure."""
    fs, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
