"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import permutations

from pyspark.sql import SparkSession

# Name prefixes of the files and folders created by Spark's writers.
_OUTPUT_PREFIXES = ("part-", ".part-", "_", "._", ".spark-staging-")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` and delete it on exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path, or the first data file under it, ends in `.parquet`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if hadoop_path.getName().endswith(".parquet"):
        return True
    if fs.exists(hadoop_path):
        files = fs.listFiles(hadoop_path, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name.endswith(".parquet")
    return False


def list_partition_numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers N of the subfolders `name=N`, ascending; none if `path` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    child_names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    name_parts = (child_name.partition("=") for child_name in child_names)
    return sorted(int(value) for key, _, value in name_parts if key == name)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything other than complete or partial output of a previous write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or exists(spark, f"{path}/_SUCCESS"):
        return
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(_OUTPUT_PREFIXES):
            raise ValueError(f"{name} is no earlier output, so {path} is not replaced")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any two paths are equal or nested, since overwriting one would destroy the other."""
    for outer, inner in permutations(
        [f"{qualify_path(spark, path)}/" for path in paths], 2
    ):
        if inner.startswith(outer):
            raise ValueError(f"{inner} must lie outside {outer}")
