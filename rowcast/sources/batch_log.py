"""A log-structured table with exactly-once commits, keyed by batch ID.

Each batch is written as a new segment and becomes visible when its manifest, a small file listing
the active segments, is published. Segments are merged on read. Whenever `fan_in` segments
accumulate at one level, they are compacted into one segment at the next level. As a result, the
amortized commit cost scales with the batch size, each row is rewritten a logarithmic number of
times, and few segments are active at once.

Files are never modified or deleted, so readers never see a partial write and the snapshot as of
any earlier batch remains readable.
"""

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowcast.sources import storage

type Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Manifest:
    batch_id: int
    writer: str
    schema: dict
    segments: list[tuple[int, str]]


@dataclass(frozen=True)
class BatchLog:
    """A log-structured table stored at `path`. Concurrent writers are not supported.

    `merge` reduces rows with the same key to one row with the same schema. It must be associative:
    the result cannot depend on how rows were grouped in earlier merges.
    """

    spark: SparkSession
    path: str
    merge: Merge
    fan_in: int = 8

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, got {self.fan_in}")

    def commit(self, rows: DataFrame, batch_id: int, writer: str = "") -> bool:
        """Commit a batch, or return False if it was already committed.

        Batch IDs must increase but may have gaps. `writer` identifies the ID sequence. A different
        writer is rejected because its batches would be mistaken for replays.
        """
        version = self._count_versions()
        segments = []
        if version:
            latest = self._manifest(version - 1)
            if writer != latest.writer:
                raise ValueError(
                    f"{self.path} belongs to writer {latest.writer!r}, not {writer!r}"
                )
            if batch_id <= latest.batch_id:
                existing = self._manifest_as_of(batch_id)
                if existing is None or existing.batch_id != batch_id:
                    raise ValueError(
                        f"batch {batch_id} arrives after batch {latest.batch_id}"
                    )
                return False
            segments = latest.segments

        delta = self.merge(rows)
        segments = [*segments, (0, self._write(delta, batch_id))]
        while (
            len(segments) >= self.fan_in
            and segments[-self.fan_in][0] == segments[-1][0]
        ):
            segments, to_compact = segments[: -self.fan_in], segments[-self.fan_in :]
            compacted = self._merged(to_compact, delta.schema)
            segments.append((to_compact[0][0] + 1, self._write(compacted, batch_id)))
        manifest_json = json.dumps(
            asdict(_Manifest(batch_id, writer, delta.schema.jsonValue(), segments))
        )
        storage.publish_bytes(
            self.spark, self._manifest_path(version), manifest_json.encode()
        )
        return True

    def read(self, as_of: int | None = None) -> DataFrame | None:
        """Return the snapshot as of batch `as_of` (default: latest), or None if there is none."""
        manifest = self._manifest_as_of(as_of)
        if manifest is None:
            return None
        return self._merged(manifest.segments, StructType.fromJson(manifest.schema))

    def _write(self, rows: DataFrame, batch_id: int) -> str:
        segment_name = f"{batch_id}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/segments/{segment_name}")
        return segment_name

    def _merged(self, segments: list[tuple[int, str]], schema: StructType) -> DataFrame:
        segment_paths = (f"{self.path}/segments/{name}" for _, name in segments)
        rows = self.spark.read.schema(schema).parquet(*segment_paths)
        return rows if len(segments) == 1 else self.merge(rows)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:012}.json"

    def _manifest(self, version: int) -> _Manifest:
        return _Manifest(
            **json.loads(storage.read_bytes(self.spark, self._manifest_path(version)))
        )

    def _manifest_as_of(self, batch_id: int | None) -> _Manifest | None:
        count = self._count_versions()
        if batch_id is not None:
            count = bisect_right(
                range(count), batch_id, key=lambda n: self._manifest(n).batch_id
            )
        return self._manifest(count - 1) if count else None

    def _count_versions(self) -> int:
        """Count versions by exponential search. They are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)
