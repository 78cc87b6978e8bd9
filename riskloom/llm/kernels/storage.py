"""Direct file I/O from tasks, on any file system that Arrow supports: local mounts, HDFS or object stores."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop-style URI to an Arrow file system and a path."""
    if local_match := re.fullmatch("file:(?://)?(/.*)", uri):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(uri)


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success. A retried task overwrites the output."""
    filesystem, path = locate(uri)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def read_array_range(uri: str, dtype: str, start: int, count: int) -> np.ndarray:
    """Read a slice of a flat binary array file, using a memory map for local files and a ranged read otherwise."""
    filesystem, path = locate(uri)
    itemsize = np.dtype(dtype).itemsize
    if isinstance(filesystem, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r", start * itemsize, (count,))
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(
            file.read_at(count * itemsize, start * itemsize), dtype, count
        )
