"""TF-IDF weights of word shingles, using corpus-wide document frequencies.

A corpus has about as many shingles as words, so one row per shingle would be many times larger than
the input. Texts are packed into blocks of about a million words instead. Each block pre-aggregates
its shingle counts and shuffles them as sorted arrays to shards, which are partitioned by hash range.
Each shard sums the counts and returns the totals in the same order, omitting the hashes. A shingle
that occurs in every text therefore costs only one entry per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.execution import default_parallelism
from rowcast.llm import batches
from rowcast.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    lengths_to_offsets,
)
from rowcast.llm.words import LETTERS_AND_DIGITS, split_words, window_hashes
from rowcast.sources.staging import StagingArea

BLOCK_BYTES = 6 << 20

_SLICE_BYTES = 1 << 19
_SHINGLES_PER_SHARD = 1 << 19
_VECTORS = (
    "node long, features array<long>, weights array<float>, "
    "weight double, shared double, rarity double"
)


@dataclass(frozen=True)
class PackedTexts:
    """Blocks of texts stored as 32-bit word hashes, along with their non-text columns."""

    blocks: DataFrame
    n_texts: int
    n_words: int

    def other_columns(self) -> DataFrame:
        return self.blocks.select(F.inline("members"))


def pack_texts(
    texts: DataFrame, staging_area: StagingArea, block_bytes: int = BLOCK_BYTES
) -> PackedTexts:
    """Tokenize each `text` once and pack the word hashes into blocks. `node` must be a unique id."""

    def pack_blocks(record_batches: Batches) -> Iterator[Columns]:
        for block in batches.rebatch_by_text_size(record_batches, block_bytes):
            hashes, lengths = [], []
            for chunk in batches.rebatch_by_text_size(iter([block]), _SLICE_BYTES):
                words = split_words(chunk["text"].to_pylist(), LETTERS_AND_DIGITS)
                hashes.append(words.hashes().astype("<u4").tobytes())
                lengths.append(words.per_text)
            members = to_list_array(
                block.drop_columns("text").to_struct_array(), [0, len(block)]
            )
            yield [
                block["node"][:1],
                members,
                [np.concatenate(lengths)],
                [b"".join(hashes)],
            ]

    member_schema = texts.drop("text").schema.simpleString()
    schema = (
        f"block long, members array<{member_schema}>, lengths array<long>, words binary"
    )
    blocks, n_texts, n_bytes = staging_area.measured(
        map_batches(texts, pack_blocks, schema),
        F.sum(F.size("lengths")),
        F.sum(F.length("words")),
    )
    return PackedTexts(blocks, n_texts, n_bytes // 4)


def compute_shingle_vectors(
    packed: PackedTexts, width: int, staging_area: StagingArea
) -> DataFrame:
    """Return sorted shingle hashes (`features`) and their `weights` for each `node` with words.

    For a shingle that occurs `tf` times in a text and in `df` of all `n` texts, the weight is the
    sublinear TF, 1 + ln(tf), times the smoothed IDF, 1 + ln((1 + n) / (1 + df)). The IDF has a
    lower bound of half its value at df = 1.

    Within each text, the IDF is capped at the text's median. Every duplicate raises the document
    frequency of the shared shingles, while edited shingles stay rare. Without the cap, edits would
    weigh more as a group of duplicates grows, and the largest groups would go undetected.

    Shingles unique to one text can never match, so they are merged into a single feature. This does
    not change any weighted Jaccard similarity.

    `weight` is the sum of the weights, `shared` is the weight of shingles that also occur in other
    texts, and `rarity` is the TF-weighted mean IDF before the median cap.
    """
    spark = packed.blocks.sparkSession
    n_texts = packed.n_texts
    n_shards = max(packed.n_words // _SHINGLES_PER_SHARD, default_parallelism(spark))
    count_shingles = partial(
        _local_document_frequencies, width=width, n_shards=n_shards
    )
    local_counts = map_batches(
        packed.blocks.drop("members"),
        count_shingles,
        "block long, shard long, hashes binary, counts binary",
    )
    global_counts = staging_area.table(
        local_counts.groupBy("shard").applyInArrow(
            _sum_document_frequencies, "block long, shard long, counts binary"
        )
    )

    def compute_weights(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _compute_tfidf_weights(block, counts, width, n_texts)

    blocks = packed.blocks.select(
        "block", F.col("members.node").alias("nodes"), "lengths", "words"
    )
    return (
        blocks.groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(compute_weights, _VECTORS)
    )


def _term_counts(
    block: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, ...]:
    """Return sorted distinct shingle hashes and each posting's text index, shingle index and count."""
    lengths = block["lengths"][0].values.to_numpy()
    words = np.frombuffer(block["words"][0].as_buffer(), "<u4")
    # Pad each text so that shingles never cross texts and very short texts still fill one shingle.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1], np.uint32)
    padded[batches.expand_ranges(starts[:-1], lengths)] = words
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles = (
        window_hashes(padded, batches.expand_ranges(starts[:-1], counts), width) >> 1
    )
    unique_hashes, keys = np.unique(shingles.view(np.int64), return_inverse=True)
    keys |= np.repeat(np.arange(len(lengths)) << 32, counts)
    postings, term_counts = np.unique(keys, return_counts=True)
    return unique_hashes, postings >> 32, postings & 0xFFFFFFFF, term_counts


def _local_document_frequencies(
    blocks: Batches, width: int, n_shards: int
) -> Iterator[Columns]:
    for block in (batch.slice(row, 1) for batch in blocks for row in range(len(batch))):
        unique_hashes, _, shingle_idx, _ = _term_counts(block, width)
        shards, shard_starts = np.unique(
            (unique_hashes >> 32) * n_shards >> 31, return_index=True
        )
        offsets = np.append(shard_starts, len(unique_hashes))
        counts = np.bincount(shingle_idx).astype(np.float32)
        block_ids = np.full(len(shards), block["block"][0].as_py())
        yield [
            block_ids,
            shards,
            _pack_numbers(unique_hashes, offsets),
            _pack_numbers(counts, offsets),
        ]


def _sum_document_frequencies(shard: pa.Table) -> pa.Table:
    _, shingle_idx = np.unique(
        _unpack_numbers(shard["hashes"], np.int64), return_inverse=True
    )
    totals = np.bincount(
        shingle_idx, _unpack_numbers(shard["counts"], np.float32)
    ).astype(np.float32)
    offsets = lengths_to_offsets(
        pc.binary_length(shard["counts"]).to_numpy() // totals.itemsize
    )
    return shard.select(["block", "shard"]).append_column(
        "counts", _pack_numbers(totals[shingle_idx], offsets)
    )


def _compute_tfidf_weights(
    block: pa.Table, global_counts: pa.Table, width: int, n_texts: int
) -> pa.Table:
    unique_hashes, text_idx, shingle_idx, term_counts = _term_counts(block, width)
    doc_freq = _unpack_numbers(global_counts.sort_by("shard")["counts"], np.float32)[
        shingle_idx
    ]
    min_idf = (1 + math.log((1 + n_texts) / 2)) / 2
    sublinear_tf = 1 + np.log(term_counts, dtype=np.float32)
    nodes = block["nodes"][0].values
    is_unshared = doc_freq == 1

    def compute_idf(frequencies: np.ndarray) -> np.ndarray:
        return np.maximum(1 + np.log((1 + n_texts) / (1 + frequencies)), min_idf)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(nodes)).astype(np.float64)

    weights = sublinear_tf * compute_idf(
        np.maximum(doc_freq, _median_frequency_per_text(doc_freq, text_idx))
    )
    total_weight, unshared_weight, total_tf = map(
        sum_by_text, (weights, weights * is_unshared, sublinear_tf)
    )
    (unshared_idx,) = is_unshared.nonzero()
    merged_idx = unshared_idx[np.diff(text_idx[unshared_idx], prepend=-1) > 0]
    weights[merged_idx] = unshared_weight[text_idx[merged_idx]]
    keep_mask = ~is_unshared
    keep_mask[merged_idx] = True
    offsets = lengths_to_offsets(np.bincount(text_idx[keep_mask], minlength=len(nodes)))
    vectors = {
        "node": nodes,
        "features": to_list_array(unique_hashes[shingle_idx[keep_mask]], offsets),
        "weights": to_list_array(weights[keep_mask], offsets),
        "weight": total_weight,
        "shared": total_weight - unshared_weight,
        "rarity": sum_by_text(sublinear_tf * compute_idf(doc_freq))
        / np.maximum(total_tf, 1),
    }
    return pa.table(vectors).filter(total_tf > 0)


def _median_frequency_per_text(
    doc_freq: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return the upper median document frequency of each posting's text."""
    sorted_keys = np.sort(text_idx << 32 | doc_freq.astype(np.int64))
    sizes = np.bincount(text_idx)
    median_idx = lengths_to_offsets(sizes)[:-1] + sizes // 2
    return (sorted_keys[median_idx[text_idx]] & 0xFFFFFFFF).astype(doc_freq.dtype)


def _pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack slices of a numeric array as binary values to avoid per-element overhead in the JVM."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_numbers(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
