"""Helpers for running NumPy and Arrow code on executors over size-bounded batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rowcast
from rowcast.distributed.workspace import new_work_dir
from rowcast.llm.columns import temp_column_name, sanitize_text
from rowcast.sources import storage

type Batches = Iterator[pa.RecordBatch]
type Columns = Sequence[pa.Array | np.ndarray | list]

_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make rowcast importable on all executors, including those added later."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    package_dir = Path(rowcast.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = storage.qualify_path(spark, f"{new_work_dir(spark, 'rowcast')}.zip")
    storage.publish_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc.applicationId)


def with_text_derived_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    slice_bytes: int,
) -> DataFrame:
    """Apply `func` to the `text` column and add its output as the columns in `schema_ddl`.

    Only the text is sent to Python; all other columns stay in the JVM.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def derive_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in _chunk_ranges(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                columns = func(texts[start:stop].cast(pa.string()))
                yield pa.record_batch(
                    list(columns), schema=arrow_schema
                ).to_struct_array()
            _release_memory()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a downstream filter.
    udf = F.arrow_udf(derive_columns, schema).asNondeterministic()
    temp_col = temp_column_name()
    outputs = {field: F.col(temp_col)[field] for field in schema.names}
    return (
        docs.withColumn(temp_col, udf(sanitize_text()))
        .withColumns(outputs)
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns in `schema_ddl` order."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused, so the Arrow and NumPy allocators would otherwise each retain their peak.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, materializing about 1 MB of data at a time."""
    for batch in batches:
        step = max(len(batch) * (1 << 20) // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), step):
            yield from batch.slice(start, step).to_pylist()


def rows_to_columns(rows: Sequence[tuple]) -> Columns:
    return [list(column) for column in zip(*rows)]


def rebatch_by_text_size(batches: Batches, slice_bytes: int) -> Batches:
    """Regroup rows into batches of about `slice_bytes` of `text`, without splitting any text."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, stop in _chunk_ranges(sizes, max(slice_bytes // 8, 1)):
            buffered.append(batch[start:stop])
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= slice_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) ranges whose total size, excluding the last row, is below `limit`."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return pairwise([*starts, len(sizes)])


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a numeric list array."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each numeric list."""
    values, offsets = flatten_lists(lists)
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


def append_to_lists(lists: pa.ListArray, value: int) -> pa.ListArray:
    """Append a number to every list."""
    values, offsets = flatten_lists(lists)
    return to_list_array(
        np.insert(values, offsets[1:], value), offsets + np.arange(len(offsets))
    )


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of `texts` and each text's offset into it."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
