"""Bottom-k document fingerprints (Broder 1997; Beyer et al. 2007). Runs entirely in the JVM.

A sketch is the `k` smallest distinct hashes of a text's word shingles, in ascending order. The
sketch of a union is the bottom-k of the union of the sketches, so they can be merged in any order.
All estimates are exact when the sets involved have fewer than `k` shingles. For larger sets, the
standard error is at most 0.5 / sqrt(k) for Jaccard similarity, and the relative standard error is
about 1 / sqrt(k) for distinct counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.ordered import top_n_per_group
from rowcast.llm.columns import temp_column_name, sanitize_text
from rowcast.llm.shingles import SHINGLE_WORDS, build_shingles, split_words

SKETCH_SIZE = 128

_HASH_RANGE = float(1 << 63)


def with_sketch(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "sketch",
    k: int = SKETCH_SIZE,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a column with the sketch of each full text, without a shuffle.

    Texts with the same words have the same sketch. Nulls and texts without words get an empty one.
    """
    if k < 2:
        raise ValueError(f"a sketch needs at least two hashes, got {k}")
    words_col = temp_column_name()
    hashes = F.transform(
        build_shingles(words_col, width),
        lambda shingle: F.shiftrightunsigned(F.xxhash64(shingle), 1),
    )
    tokenized = docs.withColumn(words_col, split_words(sanitize_text(text_col)))
    return tokenized.withColumn(
        output_col, _bottom_k(F.array_distinct(hashes), k)
    ).drop(words_col)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    To recover the sketch of a chunked text, the chunks must overlap by the shingle width minus
    one word.
    """
    return _bottom_k(F.array_union(a, b), k)


def merge_sketches_by_group(
    df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by `keys` and merge each group's sketches, e.g. a book's pages or an entire source.

    Null keys form a group, and null sketches are treated as empty. Hashes are deduplicated across
    the cluster. For `k` up to 1000, each task then emits at most `k` hashes per group, regardless
    of group size.
    """
    hashes = df.select(
        F.struct(*keys).alias("group"), F.explode_outer(sketch_col).alias("hash")
    )
    min_hashes = top_n_per_group(
        hashes.distinct(), ["group"], [F.asc_nulls_last("hash")], k
    )
    merged = min_hashes.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return merged.select("group.*", F.col("hashes").alias(sketch_col))


def jaccard_similarity(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the merged sketch present in both inputs.

    Returns 1 if both sketches are empty.
    """
    union = merge(a, b, k)
    n_shared = F.array_size(F.array_intersect(union, F.array_intersect(a, b)))
    estimate = n_shared / F.least(F.array_size(F.array_union(a, b)), F.lit(k))
    return F.when(a == b, 1.0).when(~F.arrays_overlap(a, b), 0.0).otherwise(estimate)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in `a` that also occur in `b`.

    Only hashes within the range covered by `b` can be compared. Returns null if `a` has no hashes
    in that range, because it is empty or its shingle set is much smaller than that of `b`.
    """
    max_hash = F.coalesce(F.get(b, k - 1), F.lit((1 << 63) - 1))
    hashes_in_range = F.filter(a, lambda value: value <= max_hash)
    return F.try_divide(
        F.array_size(F.array_intersect(a, b)), F.array_size(hashes_in_range)
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    estimate = (k - 1) * _HASH_RANGE / F.get(sketch, k - 1)
    return F.coalesce(estimate, F.array_size(sketch).cast("double"))


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch as a hex string with 16 digits per hash."""
    hex_hashes = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def sketch_from_hex(hex_string: Column) -> Column:
    hex_hashes = F.regexp_extract_all(hex_string, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)
