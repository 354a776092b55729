import pytest
from pyspark.sql import functions as F

from rowcast.llm import fingerprints
from tests.builders import table
from tests.comparisons import to_sorted_tuples, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    generate_text,
    get_shingles,
    replace_random_words,
    add_extra_columns,
)


def estimate_overlap_metrics(spark, pairs: list[tuple], k: int) -> list[tuple]:
    df = table(spark, pairs, "a string, b string")
    for column in "ab":
        df = fingerprints.with_sketch(df, column, column, k)
    a, b = F.col("a"), F.col("b")
    metrics = (
        fingerprints.jaccard_similarity(a, b, k),
        fingerprints.containment(a, b, k),
    )
    return list(
        map(
            tuple,
            df.select(
                *metrics, fingerprints.estimate_distinct_shingles(a, k)
            ).collect(),
        )
    )


def compute_exact_overlap_metrics(a: str, b: str) -> tuple[float, float, int]:
    a, b = set(get_shingles(a)), set(get_shingles(b))
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_metrics_are_exact_for_small_texts(spark):
    text = generate_text(40, 1)
    others = [
        text,
        text.upper() + "!",
        replace_random_words(text, 2, 1),
        generate_text(40, 2),
        f"{text} {text}",
    ]
    pairs = [
        *((text, other) for other in others),
        ("one two", "One, two."),
        ("one two", "one"),
    ]
    assert estimate_overlap_metrics(spark, pairs, 128) == [
        compute_exact_overlap_metrics(*pair) for pair in pairs
    ]


def test_metrics_are_within_error_bounds_for_large_texts(spark):
    k, pairs = 256, []
    for seed in range(30):
        text = generate_text(3000, seed)
        pairs.append(
            (
                text,
                f"{replace_random_words(text, 20 * seed, seed)} {generate_text(50 * seed, 99)}",
            )
        )
    for actual, expected in zip(
        estimate_overlap_metrics(spark, pairs, k),
        (compute_exact_overlap_metrics(*pair) for pair in pairs),
    ):
        assert actual[:2] == pytest.approx(expected[:2], abs=4 * 0.5 / k**0.5)
        assert actual[2] == pytest.approx(expected[2], rel=4 / k**0.5)


def test_metrics_handle_texts_without_words(spark):
    assert estimate_overlap_metrics(
        spark, [(None, "?"), ("", "word"), ("word", None)], 8
    ) == [
        (1.0, None, 0.0),
        (0.0, None, 0.0),
        (0.0, 0.0, 1.0),
    ]


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(200_000, 1).split()
    chunks = [
        " ".join(words[start : start + 10_004])
        for start in range(0, len(words), 10_000)
    ]
    full_sketch = (
        fingerprints.with_sketch(create_docs_from_texts(spark, [" ".join(words)]))
        .first()
        .sketch
    )
    rows = [*((None, chunk) for chunk in chunks + chunks[:3]), ("blank", None)]
    sketches = fingerprints.with_sketch(table(spark, rows, "hash string, text string"))
    assert len(full_sketch) == fingerprints.SKETCH_SIZE
    merged_df = fingerprints.merge_sketches_by_group(sketches, ["hash"])
    assert to_sorted_tuples(merged_df) == [(None, full_sketch), ("blank", [])]
    empty_sketch = F.array().cast("array<long>")
    merge_expr = F.aggregate(
        F.collect_list("sketch"),
        empty_sketch,
        lambda acc, sketch: fingerprints.merge(acc, sketch),
    )
    assert sketches.agg(merge_expr).first()[0] == full_sketch


def test_edge_case_rows_preserve_columns_and_round_trip_through_hex(spark):
    docs = add_extra_columns(
        create_docs_from_texts(spark, EDGE_CASE_TEXTS * 2), "sketch words"
    )
    sketches = fingerprints.with_sketch(docs)
    assert sketches.columns == docs.columns and "Python" not in get_physical_plan(
        sketches
    )
    round_trip_expr = fingerprints.sketch_from_hex(
        fingerprints.sketch_to_hex(F.col("sketch"))
    )
    actual = sketches.select("sketch", round_trip_expr).collect()
    assert all(sketch == decoded for sketch, decoded in actual)
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert fingerprints.with_sketch(docs.limit(0)).collect() == []
