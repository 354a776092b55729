"""Segment-level tokenization with caching, to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from rowcast.llm.batches import flatten_lists, to_list_array, utf8_bytes
from rowcast.sources import storage

_CACHE_BYTES = 6 << 20


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file to ship in task closures. A path without a scheme is local."""
    uri = path if urlparse(path).scheme else f"file://{os.path.abspath(path)}"
    return storage.read_bytes(spark, uri)


class SegmentEncoder:
    """Splits texts at boundaries no token can cross and caches the token ids of recent segments.

    `find_boundaries` takes UTF-8 bytes and the text offsets into them, and returns a mask of the
    bytes that may start a segment. `encode_segments` returns the token ids for cache misses.
    Between batches, the cache holds at most `memo_bytes` of segments.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray],
        encode_segments: Callable[[pa.StringArray], pa.ListArray],
        memo_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode_segments = encode_segments
        self._memo_bytes = memo_bytes
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.append(self._find_cuts(data, text_offsets), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        ids, offsets = flatten_lists(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return to_list_array(ids, offsets[np.searchsorted(boundaries, text_offsets)])

    def _look_up(self, unique_segments: pa.StringArray) -> pa.ListArray:
        indices = (
            pc.index_in(unique_segments, value_set=self._segments)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_miss = indices < 0
        if is_miss.any():
            new_segments = unique_segments.filter(is_miss)
            new_ids = self._encode_segments(new_segments)
            indices[is_miss] = len(self._segments) + np.arange(len(new_segments))
            self._segments = pa.concat_arrays([self._segments, new_segments])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        token_ids = self._ids.take(indices)
        if len(utf8_bytes(self._segments)[0]) > self._memo_bytes:
            self._shrink(indices)
        return token_ids

    def _shrink(self, recent_indices: np.ndarray) -> None:
        """Evict down to half capacity, retaining the last batch's segments, then the oldest ones."""
        ranked = np.concatenate(
            [recent_indices, np.delete(np.arange(len(self._segments)), recent_indices)]
        )
        sizes = np.diff(utf8_bytes(self._segments)[1])[ranked]
        retained_indices = ranked[np.cumsum(sizes) <= self._memo_bytes // 2]
        self._segments, self._ids = self._segments.take(
            retained_indices
        ), self._ids.take(retained_indices)
