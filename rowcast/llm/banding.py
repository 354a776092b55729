"""Near-duplicate candidate generation by LSH banding of weighted set signatures.

Each document is first paired with the most representative document (the centre) of each of its
buckets. This resolves a group of duplicates in time linear in its size.

If a bucket then still contains several clusters, documents outside its largest cluster are compared
with all documents from other clusters. The comparison runs in memory, in tiles, and prunes with
upper bounds on similarity, so only the few pairs that could match are emitted. Bucket sizes are
not capped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.joins import join_group_summary
from rowcast.llm import batches, tfidf
from rowcast.llm.batches import Batches, Columns, map_batches
from rowcast.llm.components import LINKS_PER_TASK
from rowcast.llm.shingles import SHINGLE_WORDS
from rowcast.llm.weighted_sampling import draw_samples
from rowcast.llm.words import window_hashes
from rowcast.sources import staging

_ROUNDING = 1e-6
_SCREEN_DEVIATIONS = 4.5
_PROFILE_CELLS = 128
_TILE_KEY = ("bucket", "row", "column")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and task sizing for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 20,000 at the threshold of 0.8, and 1 in
    two million at a similarity of 0.85. A lower threshold needs more or shorter bands. The last
    three settings bound the work per task and do not affect the result.
    """

    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    bands: int = 25
    band_size: int = 5
    seed: int = 42
    block_bytes: int = tfidf.BLOCK_BYTES
    tile_size: int = 4096
    links_per_task: int = LINKS_PER_TASK

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(f"the threshold must lie in (0, 1], got {self.threshold}")
        if (
            min(
                self.width,
                self.bands,
                self.band_size,
                self.tile_size,
                self.links_per_task,
            )
            < 1
        ):
            raise ValueError("shingles, bands, tiles and tasks cannot be empty")

    @property
    def n_samples(self) -> int:
        return self.bands * self.band_size

    @property
    def bar(self) -> float:
        """The similarity threshold minus a tolerance for rounding error in the weights."""
        return self.threshold - _ROUNDING

    @property
    def fewest_agreeing(self) -> int:
        """A high-probability lower bound on matching signature samples between near duplicates."""
        expected = self.n_samples * self.bar
        return math.floor(
            expected - _SCREEN_DEVIATIONS * math.sqrt(expected * (1 - self.bar))
        )

    def is_enough[T: (Column, np.ndarray)](self, overlap: T, total_weight: T) -> T:
        """Return whether a pair with this weight overlap meets the weighted Jaccard threshold."""
        return overlap >= self.bar * (total_weight - overlap)


def compute_signatures(vectors_df: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute a fixed-size signature for each vector from `tfidf.compute_shingle_vectors`."""
    schema = (
        "rarity double, node long, weight double, shared double, "
        "buckets array<long>, marks array<tinyint>, profile array<float>"
    )
    return map_batches(
        vectors_df, partial(_compute_signature_batches, likeness=likeness), schema
    )


def _compute_signature_batches(
    vector_batches: Batches, likeness: SimilarityConfig
) -> Iterator[Columns]:
    """Yield each document's `buckets`, one byte per sample (`marks`) and binned weights (`profile`)."""
    n_samples = likeness.n_samples
    for batch in vector_batches:
        vectors = list(
            zip(
                batches.to_numpy_arrays(batch["features"]),
                batches.to_numpy_arrays(batch["weights"]),
            )
        )
        samples = np.array(
            [draw_samples(*vector, n_samples, likeness.seed) for vector in vectors]
        )
        salted_samples = (samples + np.arange(n_samples, dtype=np.uint64)).ravel()
        band_starts = np.arange(0, len(salted_samples), likeness.band_size)
        buckets = window_hashes(salted_samples, band_starts, likeness.band_size)
        yield [
            *(batch[name] for name in ("rarity", "node", "weight", "shared")),
            list(buckets.view(np.int64).reshape(len(batch), -1)),
            list(samples.astype(np.int8)),
            [
                np.bincount(features % _PROFILE_CELLS, weights, _PROFILE_CELLS)
                for features, weights in vectors
            ],
        ]


def pairs_with_centres(
    signatures_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs between each document and the centres of its buckets.

    The centre is the document with the most frequent shingles, so a group of duplicates usually
    has the same centre in all of its buckets.
    """
    doc = F.struct("rarity", "node", "weight", "shared").alias("text")
    members_df = signatures_df.select(F.explode("buckets").alias("bucket"), doc)
    centres_df = members_df.groupBy("bucket").agg(
        F.min("text").alias("centre"), F.count("*").alias("n")
    )
    max_overlap = F.least("text.shared", "centre.shared")
    return _distinct_pairs(
        join_group_summary(
            members_df,
            centres_df.filter("n > 1"),
            ["bucket"],
            size="n",
            spread_by="text.node",
        )
        .filter("text.node != centre.node")
        .filter(likeness.is_enough(max_overlap, F.expr("text.weight + centre.weight")))
        .selectExpr("text.node AS a", "centre.node AS b")
    )


def find_cross_class_pairs(
    signatures_df: DataFrame,
    labels_df: DataFrame,
    likeness: SimilarityConfig,
    staging_area: staging.StagingArea,
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different clusters.

    Each bucket is split into a grid of tiles. Documents outside its largest cluster are
    hash-partitioned across the grid's rows, and all of its documents across the columns.
    """
    members_df = signatures_df.join(labels_df, "node", "left").select(
        F.explode("buckets").alias("bucket"),
        "node",
        F.coalesce("label", "node").alias("label"),
    )
    grids_df = (
        members_df.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "label")).alias("largest"),
        )
        .filter("largest.count < size")
        .select(
            "bucket",
            "size",
            F.col("largest.label").alias("main_label"),
            F.ceil(F.expr("size - largest.count") / likeness.tile_size).alias("n_rows"),
            F.ceil(F.col("size") / likeness.tile_size).alias("n_columns"),
        )
    )
    unresolved_df = join_group_summary(
        members_df, grids_df, ["bucket"], size="size", spread_by="node"
    )
    unresolved_df = staging_area.table(
        unresolved_df.join(signatures_df.drop("rarity"), "node")
    )

    def hash_to_index(count_column: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_column))

    def explode_indices(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    def assign_tiles(
        docs_df: DataFrame, row: Column, column: Column, is_query: bool
    ) -> DataFrame:
        doc = F.struct(*_Tile._fields)
        assigned_df = docs_df.withColumn("asks", F.lit(is_query)).select(
            "bucket", row, column, doc
        )
        return assigned_df.toDF(*_TILE_KEY, "text")

    queries_df = unresolved_df.filter("label != main_label")
    n_partitions = int(
        signatures_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles_df = (
        assign_tiles(
            queries_df,
            hash_to_index("n_rows"),
            explode_indices("n_columns"),
            is_query=True,
        )
        .union(
            assign_tiles(
                unresolved_df,
                explode_indices("n_rows"),
                hash_to_index("n_columns"),
                is_query=False,
            )
        )
        .repartition(n_partitions, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .agg(F.collect_list("text").alias("texts"))
    )

    def search_tiles(tile_batches: Batches) -> Iterator[Columns]:
        for batch in tile_batches:
            docs = _Tile(*map(_as_matrix, batch["texts"].flatten().flatten()))
            spans = pairwise(batches.lengths_to_offsets(batch["texts"].value_lengths()))
            for bucket, (start, stop) in zip(batch["bucket"].to_pylist(), spans):
                yield from _search_tile(
                    _Tile(*(field[start:stop] for field in docs)), bucket, likeness
                )

    return _distinct_pairs(map_batches(tiles_df, search_tiles, "a long, b long"))


class _Tile(NamedTuple):
    """The documents in a tile, one per row of each array. `asks` flags the query documents."""

    asks: np.ndarray
    node: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    shared: np.ndarray
    buckets: np.ndarray
    marks: np.ndarray
    profile: np.ndarray


def _as_matrix(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def _search_tile(
    tile: _Tile, bucket: int, likeness: SimilarityConfig
) -> Iterator[Columns]:
    """Yield each query document's candidates from other clusters, applying cheaper filters first.

    Duplicates collide in many buckets, so a pair is skipped if it also shares a lower-numbered
    bucket that most of the tile belongs to. The overlap in each profile bin is at most the smaller
    of the two weights, which prunes nearly all pairs of copies with different edits.
    """
    median_buckets = np.sort(tile.buckets, axis=0)[len(tile.buckets) // 2, :63]
    lower_bucket_bits = (
        (tile.buckets[:, :63] == median_buckets) & (median_buckets < bucket)
    ) @ (1 << np.arange(len(median_buckets)))
    (targets,) = (~tile.asks).nonzero()
    target_labels = tile.label[targets]
    target_bits = lower_bucket_bits[targets]
    for query in tile.asks.nonzero()[0]:
        candidates = targets[
            (target_bits & lower_bucket_bits[query] == 0)
            & (target_labels != tile.label[query])
        ]
        max_overlap = np.minimum(tile.shared[candidates], tile.shared[query])
        candidates = candidates[
            likeness.is_enough(
                max_overlap, tile.weight[candidates] + tile.weight[query]
            )
        ]
        max_overlap = np.minimum(tile.profile[candidates], tile.profile[query]).sum(
            axis=1
        )
        candidates = candidates[
            likeness.is_enough(
                max_overlap, tile.weight[candidates] + tile.weight[query]
            )
        ]
        candidates = candidates[
            (tile.marks[candidates] == tile.marks[query]).sum(axis=1)
            >= likeness.fewest_agreeing
        ]
        if len(candidates):
            yield [np.full(len(candidates), tile.node[query]), tile.node[candidates]]


def _distinct_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
