"""Write, read and memory-map files in shared storage from Spark tasks."""

from __future__ import annotations

import functools
import mmap
import os
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from staycast.sources.files import SharedPath
from staycast.sources.scratch import output_folder

_MAX_MAPPED_FILES = 8192


def unique_dir_path(spark: SparkSession, parent: str | None) -> str:
    """Return a unique directory path under `parent` or scratch, fully qualified for the workers.

    Workers cache memory-mapped files by path, so directories must never be reused.
    """
    return SharedPath(
        spark, f"{output_folder(spark, parent)}/{uuid4().hex}"
    ).qualified()


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, even if its task fails or runs twice."""
    filesystem, target = _locate(path)
    temp_path = f"{os.path.dirname(target)}/_{uuid4().hex}"
    filesystem.create_dir(os.path.dirname(target))
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    filesystem.move(temp_path, target)


def open_file(path: str) -> pa.NativeFile:
    filesystem, source = _locate(path)
    return filesystem.open_input_stream(source, compression=None)


def save_arrays(path: str, **arrays: np.ndarray) -> None:
    """Write named one-dimensional arrays to a single Arrow IPC file."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(array)], pa.array(array))
        for name, array in arrays.items()
    }
    batch = pa.record_batch(columns)
    with create_file(path) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)


@functools.lru_cache(_MAX_MAPPED_FILES)
def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Memory-map a file and return read-only views of its arrays. The OS loads pages on demand.

    Files on a mounted filesystem are mapped in place. Remote files are first downloaded to an
    anonymous temporary file, which is deleted when the mapping is released.
    """
    filesystem, source = _locate(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        with pa.memory_map(source) as mapped_file:
            buffer = mapped_file.read_buffer()
    else:
        with open_file(path) as remote_file, tempfile.TemporaryFile() as temp_file:
            shutil.copyfileobj(remote_file, temp_file)
            temp_file.flush()
            buffer = pa.py_buffer(
                mmap.mmap(temp_file.fileno(), 0, access=mmap.ACCESS_READ)
            )
    batch = pa.ipc.open_file(buffer).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop prints paths unescaped, so `#`, `?` and `%` are literal characters in the path.
    escaped = quote(path, safe=":/@")
    uri = urlsplit(escaped)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(uri.path)
    # Hadoop and Arrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(escaped.replace("s3a://", "s3://", 1))
