"""Near-duplicate detection using the weighted Jaccard similarity of TF-IDF word shingles.

Two texts share an edge if their similarity meets the threshold, and each connected component is a
duplicate class. Shingles with a document frequency above their text's median, such as boilerplate,
are down-weighted. Rarer shingles get no extra weight, so an edit reduces similarity no more in a
large group of duplicates than in a small one.

1. Deduplicate identical texts, so that each counts once in the document frequencies.
2. Prune texts whose unique shingles carry too much weight for them to meet the threshold.
3. Compute signatures by consistent weighted sampling. Each band maps to an LSH bucket.
4. Verify candidate pairs that share a bucket (see `banding`) by their exact similarity.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.joins import join_group_summary
from rowcast.llm import batches, tfidf
from rowcast.llm.banding import (
    SimilarityConfig,
    find_cross_class_pairs,
    pairs_with_centres,
    compute_signatures,
)
from rowcast.llm.batches import Batches, Columns, map_batches
from rowcast.llm.columns import temp_column_name, sanitize_text
from rowcast.llm.components import connected_components
from rowcast.llm.weighted_sampling import weighted_jaccard
from rowcast.sources import staging


def with_duplicate_class(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id` (the lowest `doc_id` in the row's class), `class_size` and `is_duplicate`.

    `is_duplicate` is true for every document except the one with the lowest id. Texts without words
    match only identical texts. Duplicate rows get the same result and all count towards the class
    size. Null ids sort last, and different texts with the same id are evaluated independently.
    """
    digest = temp_column_name()
    class_col = temp_column_name()
    classified_df = _with_classes(docs, likeness, digest, class_col)
    is_singleton = F.col(class_col).isNull()
    output_columns = {
        "class_id": F.when(is_singleton, F.col("doc_id")).otherwise(
            F.col(class_col)["class_id"]
        ),
        "class_size": F.coalesce(F.col(class_col)["class_size"], F.lit(1)),
        "is_duplicate": ~(is_singleton | _is_class_representative(class_col)),
    }
    return classified_df.withColumns(output_columns).drop(digest, class_col)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per class: the one with the lowest id, even if it repeats."""
    digest = temp_column_name()
    class_col = temp_column_name()
    classified_df = _with_classes(docs, likeness, digest, class_col)
    is_singleton = F.col(class_col).isNull()
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        # Ids are unique, so a single pass over the documents is enough.
        return classified_df.filter(
            is_singleton | _is_class_representative(class_col)
        ).drop(digest, class_col)
    representatives = classified_df.filter(
        _is_class_representative(class_col)
    ).dropDuplicates([digest])
    return (
        classified_df.filter(is_singleton)
        .union(representatives)
        .drop(digest, class_col)
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _is_class_representative(class_col: str) -> Column:
    return F.col(class_col)["has_leader"] & F.col("doc_id").eqNullSafe(
        F.col(class_col)["class_id"]
    )


def _with_classes(
    docs: DataFrame, likeness: SimilarityConfig, digest: str, class_col: str
) -> DataFrame:
    """Add the text digest and class metadata columns. Both are null for rows without duplicates."""
    distinct_texts = (
        docs.groupBy(sanitize_text().alias("text"))
        .agg(
            F.min("doc_id").cast("long").alias("first_id"), F.count("*").alias("n_rows")
        )
        .withColumns(
            {"digest": _digest(F.col("text")), "node": F.monotonically_increasing_id()}
        )
    )
    with staging.scratch(docs.sparkSession, "near-duplicates") as staging_area:
        packed = tfidf.pack_texts(distinct_texts, staging_area, likeness.block_bytes)
        vectors = tfidf.compute_shingle_vectors(packed, likeness.width, staging_area)
        vectors = staging_area.table(
            vectors.filter(F.col("shared") >= likeness.bar * F.col("weight"))
        )
        members = staging_area.table(
            packed.other_columns()
            .join(
                _compute_class_labels(vectors, likeness, staging_area), "node", "left"
            )
            .filter("label IS NOT NULL OR n_rows > 1")
            .withColumn("label", F.coalesce("label", "node"))
        )
        classes = _describe_classes(members).toDF(digest, class_col)
        classes = staging.create_persistent_staging(
            docs.sparkSession, "duplicate-classes"
        ).join_side(classes)
    return docs.join(classes, _digest(sanitize_text()) == F.col(digest), "left")


def _describe_classes(members: DataFrame) -> DataFrame:
    representative = F.min(F.struct(F.isnull("first_id"), "first_id", "digest")).alias(
        "leader"
    )
    classes = members.groupBy("label").agg(
        representative, F.sum("n_rows").alias("class_size")
    )
    class_metadata = F.struct(
        F.col("leader.first_id").alias("class_id"),
        "class_size",
        (F.col("leader.digest") == F.col("digest")).alias("has_leader"),
    )
    joined_df = join_group_summary(
        members, classes, ["label"], size="class_size", spread_by="node"
    )
    return joined_df.select("digest", class_metadata)


def _compute_class_labels(
    vectors: DataFrame, likeness: SimilarityConfig, staging_area: staging.StagingArea
) -> DataFrame:
    """Return the connected component `label` of each `node` that has at least one edge."""
    signatures = staging_area.table(compute_signatures(vectors, likeness))
    is_match = F.col("similarity") >= likeness.bar

    scored_pairs = staging_area.table(
        _compute_similarities(pairs_with_centres(signatures, likeness), vectors)
    )
    labels = connected_components(
        scored_pairs.filter(is_match), staging_area, likeness.links_per_task
    )

    new_pairs = find_cross_class_pairs(signatures, labels, likeness, staging_area)
    new_pairs = new_pairs.join(scored_pairs, ["a", "b"], "left_anti")
    edges, n_edges = staging_area.measured(
        _compute_similarities(new_pairs, vectors).filter(is_match), F.count("*")
    )
    if not n_edges:
        return labels
    edges = edges.select("a", "b").union(labels)
    return connected_components(edges, staging_area, likeness.links_per_task)


def _compute_similarities(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the exact `similarity` of each pair. AQE handles join skew from hot bucket centres."""
    vectors = vectors.select("node", "features", "weights").hint("merge")
    for side in "ab":
        pairs = pairs.join(
            vectors.toDF(side, f"features_{side}", f"weights_{side}"), side
        )

    def score_pairs(record_batches: Batches) -> Iterator[Columns]:
        for batch in record_batches:
            column_names = ("features_a", "weights_a", "features_b", "weights_b")
            arrays = (batches.to_numpy_arrays(batch[name]) for name in column_names)
            yield [batch["a"], batch["b"], list(map(weighted_jaccard, *arrays))]

    return map_batches(pairs, score_pairs, "a long, b long, similarity double")
