"""Executor-side binary file I/O for any filesystem that PyArrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from rowcast.sources import storage

# Hadoop URI schemes mapped to their PyArrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its qualified path. Raise if it already exists."""
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    storage.make_folder(spark, path)
    return storage.qualify_path(spark, path)


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to `path` on success.

    This prevents a failed task from leaving a partial file at `path`.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    directory, _, filename = fs_path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
