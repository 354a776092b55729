"""Detect benchmark contamination with MinHash containment search. Runs entirely in the JVM.

The containment of a benchmark item in a document is the fraction of the item's distinct shingles
that also occur in the document. Fixed-length signatures cannot detect it: ten shingles out of
twenty thousand almost never include a minimum hash. Sketch lengths therefore scale with size.

* Items are bucketed by size in powers of two. Each bucket has its own sketch length: a few more
  minimum hashes than its largest item can miss while still meeting the threshold.
* A document's sketch contains all of its hashes up to the maximum in any item sketch. It grows with
  the document, so items are still detected in long documents.

A pair is a candidate if the number of item sketch hashes missing from the document is within the
item's total allowed misses, so there are no false negatives. Candidates are then verified against
the shingle text.

Bloom filters prune nearly all shingles and documents map-side, so little data is shuffled even when
the items or matches are too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.llm.bloom import split_by_bloom_filter
from rowcast.llm.columns import temp_column_name, sanitize_text
from rowcast.llm.shingles import SHINGLE_WORDS, build_shingles, split_words
from rowcast.sources import staging

CONTAINMENT_THRESHOLD = 0.8

_EXTRA_HASHES = 3


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find pairs of documents and items (`item_id`, `text`) with containment >= `threshold`.

    Returns `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and `containment`. Matching
    ignores case and punctuation. Texts without words never match, and an item shorter than a
    shingle only matches a document with exactly the same words. Duplicate rows count once, rows
    with the same ID but different text are evaluated separately, and null IDs are preserved. Other
    columns are ignored.
    """
    return _find_matches(docs, items, threshold, width).drop("doc")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving other rows unchanged."""
    key_col = temp_column_name()
    staging_area = staging.create_persistent_staging(docs.sparkSession, "contaminated")
    contaminated = staging_area.join_side(
        _find_matches(docs, items, threshold, width).select("doc").distinct()
    )
    candidates, clean = _split_by_content(docs, contaminated)
    false_positives = candidates.join(
        contaminated.toDF(key_col), _row_key("doc_id") == F.col(key_col), "left_anti"
    )
    return clean.union(false_positives)


def _row_key(id_column: str) -> Column:
    """Build a composite key of ID and text hash to distinguish rows with null or duplicate IDs."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("content"))


def _split_by_content(
    docs: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into those whose text may equal that of a `doc` in `matches`, and the rest."""
    hash_col = temp_column_name()
    hashed = docs.withColumn(hash_col, F.xxhash64("text"))
    candidates, unmatched = split_by_bloom_filter(
        hashed, F.col(hash_col), matches.select("doc.content")
    )
    return candidates.drop(hash_col), unmatched.drop(hash_col)


def _bloom_prefilter(shingles: DataFrame, reference: DataFrame) -> DataFrame:
    return split_by_bloom_filter(shingles, F.col("hash"), reference.select("hash"))[0]


def _explode_shingles(texts: DataFrame, key: str, width: int) -> DataFrame:
    """Explode each text into one row per shingle, with its words (`shingle`) and their `hash`."""
    word_cols = [f"word_{i}" for i in range(width)]
    return (
        texts.select(key, split_words(sanitize_text()).alias("words"))
        .select(key, F.inline(build_shingles("words", width)).alias(*word_cols))
        .select(
            key,
            F.concat_ws(" ", *word_cols).alias("shingle"),
            F.xxhash64(*word_cols).alias("hash"),
        )
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, got {threshold}"
        )
    staging_area = staging.create_persistent_staging(docs.sparkSession, "contamination")
    docs = docs.select(_row_key("doc_id").alias("doc"), "text")
    items = items.select(_row_key("item_id").alias("item"), "text")
    item_shingles = staging_area.table(
        _explode_shingles(items, "item", width).distinct()
    )

    sketches = staging_area.join_side(_build_item_sketches(item_shingles, threshold))
    max_hash = sketches.agg(F.max("hash")).first()[0]
    candidates = staging_area.table(
        _explode_shingles(docs, "doc", width)
        .filter(F.col("hash") <= F.lit(max_hash))
        .transform(_bloom_prefilter, sketches)
        .join(sketches, "hash")
        .groupBy("doc", "item", "item_shingles", "hits_needed")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter("hits >= hits_needed")
        .select("doc", "item", "item_shingles")
    )

    prefiltered, _ = _split_by_content(docs, candidates)
    candidate_docs = prefiltered.join(
        staging_area.join_side(candidates.select("doc").distinct()), "doc", "semi"
    )
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return (
        _explode_shingles(candidate_docs, "doc", width)
        .transform(_bloom_prefilter, item_shingles)
        .join(candidates.join(item_shingles, "item").hint("merge"), ["doc", "shingle"])
        .groupBy("doc", "item", "item_shingles")
        .agg(F.count_distinct("shingle").alias("shared_shingles"))
        .filter(containment >= threshold)
        .select(
            "doc",
            F.col("doc.id").alias("doc_id"),
            F.col("item.id").alias("item_id"),
            "shared_shingles",
            "item_shingles",
            containment.alias("containment"),
        )
    )


def _build_item_sketches(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Select each item's minimum hashes, up to the sketch length of its size bucket.

    Shingles shared by several items, such as question template boilerplate, are selected last.
    Otherwise every document containing the boilerplate would join to every such item.
    """

    def allowed_misses(size: Column) -> Column:
        return F.floor((1 - threshold) * size + 1e-9)

    hash_counts = item_shingles.groupBy("hash").agg(F.count("*").alias("n_items"))
    sorted_hashes = F.sort_array(F.collect_list(F.struct("n_items", "hash")))["hash"]
    size = F.col("item_shingles")
    bucket_bound = F.pow(2, F.ceil(F.log2(size)))
    sketch_length = F.least(allowed_misses(bucket_bound) + _EXTRA_HASHES, size).cast(
        "int"
    )
    return (
        item_shingles.join(hash_counts, "hash")
        .groupBy("item")
        .agg(sorted_hashes.alias("hashes"), F.count("*").alias("item_shingles"))
        .select(
            "item",
            "item_shingles",
            F.greatest(sketch_length - allowed_misses(size), F.lit(1)).alias(
                "hits_needed"
            ),
            F.explode(F.slice("hashes", 1, sketch_length)).alias("hash"),
        )
    )
