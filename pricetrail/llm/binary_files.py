"""Raw files on shared storage, written and read from inside tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs

from pricetrail.llm.arrays import find_run_starts

_REQUEST_BYTES = 4 << 20


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and give it its own when complete, so a lost or doubled task cannot tear it."""
    file_system, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    file = file_system.open_output_stream(draft)
    try:
        with file:
            yield file
    except BaseException:
        file_system.delete_file(draft)
        raise
    file_system.move(draft, path)


def read_ranges(
    file: pa.NativeFile, offsets: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[slice, list[bytes]]]:
    """Read byte ranges that are ordered by offset, neighbours in one request. Yields which ranges, and their bytes."""
    firsts = find_run_starts(offsets // _REQUEST_BYTES).tolist()
    for some in map(slice, firsts, [*firsts[1:], len(offsets)]):
        starts = offsets[some] - offsets[some.start]
        stops = starts + sizes[some]
        data = file.read_at(int(stops.max()), int(offsets[some.start]))
        if len(data) < stops.max():
            raise OSError("a file of the store is shorter than its index says")
        yield some, [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system for a path as Hadoop writes it: unescaped, and with its own scheme for S3."""
    if local := re.fullmatch(r"(?:file:)?/*(/.*)", uri):
        return fs.LocalFileSystem(), local[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
