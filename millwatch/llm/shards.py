"""Binary files that tasks write and read themselves, on any file system that PyArrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def new_shard(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only when it is complete.

    A task that is lost leaves at most a hidden draft, and its repeat publishes the same content.
    """
    files, folder = FileSystem.from_uri(folder_uri)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    files.move(draft, f"{folder}/{name}")


def open_shard(uri: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    files, path = FileSystem.from_uri(uri)
    return files.open_input_file(path)
