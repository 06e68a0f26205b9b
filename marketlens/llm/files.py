"""Binary files in shared storage, written and read by Spark's Python tasks.

Each task attempt writes a file of its own name, and only the rows that a
finished attempt returns name it; files of lost attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a URI or a plain path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


@contextmanager
def new_file(folder: str, name: str) -> Iterator[tuple[str, object]]:
    """The path of a fresh file in ``folder`` and a stream to write it."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    system, inner = locate(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner) as stream:
        yield path, stream


def open_file(path: str):
    """A file to read at any position."""
    system, inner = locate(path)
    return system.open_input_file(inner)


def read_range(file, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)
