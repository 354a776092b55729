"""Static rANS entropy coding (Duda 2013) with interleaved lanes (Giesen 2014).

Symbol i of a block belongs to lane i mod `n_lanes`. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so one NumPy step codes a symbol in every lane. At the start of
each span of symbols, a checkpoint records the states, the stream offset and the span's checksum.
Spans can therefore be decoded and verified independently.

Block layout (little-endian):

* the symbol count (8 bytes), lane count (4) and symbols per span (4);
* the CRC-32 of the frequency table (4 bytes);
* for each span, its stream offset (8 bytes), its CRC-32 (4) and the lane states (8 each);
* the stream.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

MAX_LANES = 2048
STEPS_PER_SPAN = 512

_HEADER = struct.Struct("<QIII")
_STATE_LOWER_BOUND = 1 << 31


class CorruptDataError(ValueError):
    """Stored bytes do not match their checksum or their frequency table."""


class FrequencyTable:
    """Symbol frequencies normalised to 2 ** `precision` slots. Shared by all blocks of a store."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        n_slots = int(self.frequencies.sum())
        if n_slots.bit_count() != 1:
            raise CorruptDataError("the frequencies do not add up to a power of two")
        self.precision = n_slots.bit_length() - 1
        self.checksum = zlib.crc32(self.to_bytes())

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate one slot per observed symbol and the rest by the largest remainder method."""
        counts = counts if counts.any() else np.ones_like(counts)
        n_slots = 1 << min(max(len(counts).bit_length() + 4, 12), 31)
        is_observed = counts > 0
        quotas = counts / counts.sum() * (n_slots - is_observed.sum())
        frequencies = quotas.astype(np.int64) + is_observed
        remainder_order = np.argsort(
            np.where(is_observed, -(quotas % 1), 1), kind="stable"
        )
        frequencies[remainder_order[: n_slots - frequencies.sum()]] += 1
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(data, "<u4"))

    def to_bytes(self) -> bytes:
        return self.frequencies.astype("<u4").tobytes()

    @cached_property
    def owners(self) -> np.ndarray:
        """The slot-to-symbol lookup table."""
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def compute_crc32(symbols: np.ndarray) -> int:
    """Compute the CRC-32 of the symbols as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(symbols, "<u4"))


def encode_block(
    symbols: np.ndarray,
    table: FrequencyTable,
    max_lanes: int = MAX_LANES,
    steps_per_span: int = STEPS_PER_SPAN,
) -> bytes:
    """Encode symbols in reverse, so that they decode in their original order."""
    n_lanes = min(max(len(symbols) // steps_per_span, 1), max_lanes)
    span_size = n_lanes * steps_per_span
    checkpoints = np.zeros(-(-len(symbols) // span_size), _checkpoint_dtype(n_lanes))
    states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
    chunks, n_words = [], 0
    for start in reversed(range(0, len(symbols), n_lanes)):
        step_symbols = symbols[start : start + n_lanes].astype(np.intp)
        lanes = states[: len(step_symbols)]
        frequency = table.frequencies[step_symbols]
        if not frequency.all():
            raise ValueError("the frequency table lacks a symbol of the block")
        (renorm_indices,) = (lanes >= frequency << (63 - table.precision)).nonzero()
        chunks.append(lanes[renorm_indices].astype("<u4").tobytes())
        n_words += len(renorm_indices)
        lanes[renorm_indices] >>= 32
        quotient, remainder = np.divmod(lanes, frequency)
        lanes[:] = (
            (quotient << table.precision) + remainder + table.first_slots[step_symbols]
        )
        if start % span_size == 0:
            checkpoints[start // span_size] = (
                n_words,
                compute_crc32(symbols[start : start + span_size]),
                states,
            )
    checkpoints["place"] = n_words - checkpoints["place"]
    header = _HEADER.pack(len(symbols), n_lanes, span_size, table.checksum)
    return b"".join([header, checkpoints.tobytes(), *reversed(chunks)])


def decode_block(
    block: bytes | memoryview,
    table: FrequencyTable,
    start: int = 0,
    stop: int | None = None,
) -> np.ndarray:
    """Return the symbols in `[start, stop)`, decoding only the spans that overlap that range."""
    n_symbols, n_lanes, span_size, table_checksum = _HEADER.unpack_from(block)
    if table_checksum != table.checksum:
        raise CorruptDataError("the block was coded with another frequency table")
    stop = n_symbols if stop is None else min(stop, n_symbols)
    if start >= stop:
        return np.empty(0, np.int32)
    checkpoints = np.frombuffer(
        block, _checkpoint_dtype(n_lanes), -(-n_symbols // span_size), _HEADER.size
    )
    stream = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    spans = [
        _decode_span(
            checkpoints[span_start // span_size],
            min(span_size, n_symbols - span_start),
            stream,
            table,
        )
        for span_start in range(start - start % span_size, stop, span_size)
    ]
    return np.concatenate(spans)[start % span_size :][: stop - start]


def _decode_span(
    checkpoint: np.void, n_symbols: int, stream: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    symbols = np.empty(n_symbols, np.int32)
    states = checkpoint["states"].astype(np.int64)
    offset = int(checkpoint["place"])
    frequencies = table.frequencies.view(np.int64)
    first_slots = table.first_slots.view(np.int64)
    for start in range(0, n_symbols, len(states)):
        lanes = states[: n_symbols - start]
        slots = lanes & ((1 << table.precision) - 1)
        step_symbols = table.owners[slots].astype(np.intp)
        symbols[start : start + len(lanes)] = step_symbols
        lanes[:] = (
            frequencies[step_symbols] * (lanes >> table.precision)
            + slots
            - first_slots[step_symbols]
        )
        (renorm_indices,) = (lanes < _STATE_LOWER_BOUND).nonzero()
        if offset + len(renorm_indices) > len(stream):
            raise CorruptDataError("the stream of a block ends early")
        lanes[renorm_indices] = (
            lanes[renorm_indices] << 32 | stream[offset : offset + len(renorm_indices)]
        )
        offset += len(renorm_indices)
    if compute_crc32(symbols) != checkpoint["checksum"]:
        raise CorruptDataError("decoded symbols do not match their checksum")
    return symbols


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u8"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
