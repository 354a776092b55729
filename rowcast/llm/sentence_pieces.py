"""SentencePiece encoding and decoding for BPE models.

Out-of-vocabulary characters are encoded as bytes if the model has byte fallback. Otherwise each
run of such characters becomes a single unknown id.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rowcast.llm import batches
from rowcast.llm.merge_agenda import MergeTable
from rowcast.llm.segments import SegmentEncoder, read_vocabulary
from rowcast.llm.words import code_points

_SLICE_BYTES = 2 << 20
_SPACE_MARK = "▁"
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = [0x80, 0x800, 0x10000]


def with_piece_ids(
    docs: DataFrame,
    model_path: str,
    *,
    end_id: bool = True,
    check: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Add the token `ids` of each full text and, if `decode` is set, their `decoded` text.

    With `check`, every batch is also encoded by the sentencepiece library, and a mismatch fails
    the job. This more than doubles the cost, but detects models that BPE merges alone cannot
    reproduce, such as unigram models or those with user-defined symbols.

    A null or empty text yields only the EOS id (if `end_id` is set) and decodes to an empty string.
    Requires no shuffle.
    """
    model = read_vocabulary(docs.sparkSession, model_path)
    if end_id and SentencePieceProcessor(model_proto=model).eos_id() < 0:
        raise ValueError(f"{model_path} has no end id; pass end_id=False")

    def encode_batch(texts: pa.StringArray) -> batches.Columns:
        codec = load_codec(model)
        ids = codec.encode(texts)
        if check:
            codec.check(texts, ids)
        if end_id:
            ids = batches.append_to_lists(ids, codec.end_id)
        return [ids, codec.decode(ids)] if decode else [ids]

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return batches.with_text_derived_columns(docs, encode_batch, schema, _SLICE_BYTES)


def with_decoded_text(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into `decoded`, skipping control ids. A null array decodes to an empty string."""
    batches.ship_library(df.sparkSession)
    model = read_vocabulary(df.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return load_codec(model).decode(ids)

    ids = F.array_compact(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    return df.withColumn("decoded", decode(ids))


class PieceCodec:
    """BPE-encodes Arrow batches, using sentencepiece to normalise, decode and validate."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self.end_id = processor.eos_id()
        self._n_ids = processor.get_piece_size()
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        # Without byte fallback these are all the unknown id, whose runs `encode` collapses.
        self._spells_bytes = all(map(processor.is_byte, byte_ids))
        self._byte_ids = np.array(byte_ids, np.int32)
        pieces = {
            processor.id_to_piece(piece_id): (piece_id, processor.get_score(piece_id))
            for piece_id in set(range(self._n_ids)) - {*byte_ids, processor.unk_id()}
            if not processor.is_control(piece_id)
        }
        self._pieces_span_words = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        # Byte pairs that can occur within a piece or a multi-byte character.
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = True
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            self._may_join[pair] = True
        self._table = MergeTable(pieces, self._n_ids)
        self._encoder = SegmentEncoder(self._safe_cuts, self._encode_segments)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        normalised = [self._library.normalize(text) for text in texts.to_pylist()]
        ids = self._encoder.encode(pa.array(normalised, pa.string()))
        return (
            ids
            if self._spells_bytes
            else _collapse_repeats(ids, self._library.unk_id())
        )

    def check(self, texts: pa.StringArray, ids: pa.ListArray) -> None:
        """Raise `ValueError` if any text's ids differ from the sentencepiece library's output."""
        reference_ids = self._library.encode(
            texts.to_pylist(), out_type="numpy", num_threads=1
        )
        for actual, expected in zip(
            batches.to_numpy_arrays(ids), reference_ids, strict=True
        ):
            if not np.array_equal(actual, expected):
                raise ValueError(
                    "merging by score does not reproduce this SentencePiece model: "
                    f"{len(actual)} ids differ from the library's {len(expected)}"
                )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        texts = (
            self._library.decode(batches.to_numpy_arrays(ids), num_threads=1)
            if len(ids)
            else []
        )
        return pa.array(texts, pa.string())

    def _safe_cuts(self, data: np.ndarray, _offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries that no piece can cross.

        These fall between bytes that are never adjacent within a piece or character, and before
        each word unless the model has pieces that span words.
        """
        is_boundary = np.zeros(len(data), bool)
        if not self._pieces_span_words:
            first, second, third = _SPACE_MARK.encode()
            is_boundary[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[1:] |= ~self._may_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def _encode_segments(self, segments: pa.StringArray) -> pa.ListArray:
        characters = code_points(batches.utf8_bytes(segments)[0].tobytes().decode())
        offsets = batches.lengths_to_offsets(pc.utf8_length(segments).to_numpy())
        symbols, offsets = self._table.merge(characters, offsets)

        is_unknown = symbols >= self._n_ids
        unknown_chars = (symbols[is_unknown] - self._n_ids).astype("<u4")
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[is_unknown] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, unknown_chars, side="right"
        )
        fallback_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, id_counts)
        ids[ids >= self._n_ids] = self._byte_ids[fallback_bytes]
        return batches.to_list_array(
            ids, batches.lengths_to_offsets(id_counts)[offsets]
        )


def _collapse_repeats(id_lists: pa.ListArray, token_id: int) -> pa.ListArray:
    """Collapse consecutive occurrences of `token_id` within each list into one."""
    ids, offsets = batches.flatten_lists(id_lists)
    repeats = np.flatnonzero((ids[1:] == token_id) & (ids[:-1] == token_id)) + 1
    repeats = np.setdiff1d(repeats, offsets)
    return batches.to_list_array(
        np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
    )


@lru_cache(maxsize=4)
def load_codec(model: bytes) -> PieceCodec:
    """Return the codec for a model, cached per worker process."""
    return PieceCodec(model)
