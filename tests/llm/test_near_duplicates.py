import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations
from statistics import median_high

import numpy as np
import pytest

from rowcast.llm import near_duplicates
from rowcast.llm.banding import SimilarityConfig
from rowcast.llm.components import connected_components
from rowcast.llm.near_duplicates import drop_near_duplicates, with_duplicate_class
from rowcast.llm.queries import duplicate_classes
from rowcast.llm.weighted_sampling import draw_samples, weighted_jaccard
from rowcast.sources import staging
from tests.builders import table
from tests.comparisons import to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import (
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    replace_random_words,
    add_extra_columns,
)


def cluster_brute_force(texts: list[str]) -> list[tuple[int, int]]:
    """Return each text's index and class ID using all-pairs weighted Jaccard similarity."""
    distinct_texts = set(texts)
    doc_freqs = Counter(
        shingle
        for text in distinct_texts
        for shingle in set(corpora.get_shingles(text))
    )

    def compute_idf(doc_freq: int) -> float:
        return 1 + math.log((1 + len(distinct_texts)) / (1 + doc_freq))

    def compute_tfidf_vector(text: str) -> dict[tuple[str, ...], float]:
        counts = Counter(corpora.get_shingles(text))
        median_doc_freq = median_high([doc_freqs[shingle] for shingle in counts] or [1])
        return {
            shingle: (1 + math.log(count))
            * max(
                compute_idf(max(doc_freqs[shingle], median_doc_freq)),
                compute_idf(1) / 2,
            )
            for shingle, count in counts.items()
        }

    vectors = list(map(compute_tfidf_vector, texts))
    total_weights = [sum(vector.values()) for vector in vectors]

    def is_duplicate_pair(a: int, b: int) -> bool:
        shared_shingles = vectors[a].keys() & vectors[b].keys()
        intersection = sum(
            min(vectors[a][shingle], vectors[b][shingle]) for shingle in shared_shingles
        )
        return (
            texts[a] == texts[b]
            or intersection
            >= 0.8 * (total_weights[a] + total_weights[b] - intersection)
            > 0
        )

    edges = (
        pair for pair in combinations(range(len(texts)), 2) if is_duplicate_pair(*pair)
    )
    return sorted(corpora.find_connected_components(range(len(texts)), edges).items())


@pytest.mark.parametrize("spread", [0.1, 1.0, 3.0])
def test_sample_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    features = np.sort(rng.integers(0, 2**63, 1500))
    weights = rng.lognormal(0, 1, len(features)).astype(np.float32)
    perturbed_weights = weights * rng.lognormal(0, spread, len(features)).astype(
        np.float32
    )
    a = (features[:1400], weights[:1400])
    b = (features[100:], perturbed_weights[100:])
    collision_rate = np.mean(draw_samples(*a, 4000, 7) == draw_samples(*b, 4000, 7))
    assert collision_rate == pytest.approx(weighted_jaccard(*a, *b), abs=0.03)


def test_doubling_all_weights_halves_collision_rate():
    features = np.sort(np.random.default_rng(1).integers(0, 2**63, 50))
    weights = np.ones(50)
    collisions = draw_samples(features, weights, 4000, 7) == draw_samples(
        features, 2 * weights, 4000, 7
    )
    assert collisions.mean() == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("search", ["default", "in small tasks", "in tiles alone"])
def test_duplicate_classes_match_brute_force(spark, monkeypatch, search):
    config = (
        SimilarityConfig()
        if search == "default"
        else SimilarityConfig(block_bytes=20_000, tile_size=8)
    )
    if search == "in small tasks":
        config = replace(config, links_per_task=60)
    if search == "in tiles alone":
        empty_pairs_df = table(spark, [], "a long, b long")
        monkeypatch.setattr(
            near_duplicates, "pairs_with_centres", lambda *_: empty_pairs_df
        )

    rng = random.Random(0)
    boilerplate = generate_text(150, 999)
    texts = [f"{boilerplate} {generate_text(30, 500 + i)}" for i in range(40)]
    for seed, size in enumerate([2, 2, 3, 5, 8, 20, 120]):
        base_text = generate_text(300, seed)
        texts += [
            replace_random_words(base_text, rng.randrange(6), rng.randrange(10**6))
            for _ in range(size)
        ]
    words = generate_text(700, 77).split()
    texts += [" ".join(words[start : start + 300]) for start in range(0, 400, 20)]
    rng.shuffle(texts)

    expected = cluster_brute_force(texts)
    assert 45 < len({label for _, label in expected}) < len(texts) - 60
    actual_df = with_duplicate_class(
        create_docs_from_texts(spark, texts), config
    ).select("doc_id", "class_id")
    assert to_sorted_tuples(actual_df) == expected


def test_deduplication_handles_edge_case_rows(spark, either_join):
    long_text = generate_text(120_000, 1)
    text = generate_text(200, 2)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "?"),
            (4, "Hello, World"),
            (5, "hello world!"),
            (6, "hello"),
        ],
        *[
            (7, long_text),
            (8, replace_random_words(long_text, 50, 1)),
            (None, "no id"),
            (6, "an id used twice"),
        ],
        *[(9, text), (9, text), (None, text), (10, replace_random_words(text, 1, 1))],
    ]
    docs = add_extra_columns(
        create_docs_from_rows(spark, rows), "class_id digest node label block a b"
    )
    classes = with_duplicate_class(docs).select(
        "doc_id", "class_id", "class_size", "is_duplicate"
    )
    assert to_sorted_tuples(classes) == [
        *[
            (None, None, 1, False),
            (None, 9, 4, True),
            (1, 1, 2, False),
            (2, 1, 2, True),
        ],
        *[
            (3, 3, 1, False),
            (4, 4, 2, False),
            (5, 4, 2, True),
            (6, 6, 1, False),
            (6, 6, 1, False),
        ],
        *[
            (7, 7, 2, False),
            (8, 7, 2, True),
            (9, 9, 4, False),
            (9, 9, 4, False),
            (10, 9, 4, True),
        ],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df.select("doc_id"))
    ] == [None, 1, 3, 4, 6, 6, 7, 9]


@pytest.mark.parametrize("texts", [[], [None], ["?", "!"]])
def test_distinct_texts_without_words_are_not_dropped(spark, texts):
    assert drop_near_duplicates(create_docs_from_texts(spark, texts)).count() == len(
        texts
    )


def test_large_duplicate_groups_form_one_class_each(spark):
    base_text = generate_text(400, 1)
    edited_texts = [replace_random_words(base_text, 2, seed) for seed in range(3000)]
    texts = [
        *edited_texts,
        *[generate_text(50, 2)] * 3000,
        *(generate_text(20, 10 + seed) for seed in range(3000)),
    ]
    class_sizes = (
        with_duplicate_class(create_docs_from_texts(spark, texts))
        .groupBy("class_size")
        .count()
    )
    assert to_sorted_tuples(class_sizes) == [(1, 3000), (3000, 6000)]


def test_near_duplicates_are_detected_regardless_of_group_size(spark):
    texts = [generate_text(20, 10 + seed) for seed in range(1000)]
    for group_index, size in enumerate([2, 30, 300]):
        base_text = generate_text(400, group_index)
        # Eight edits preserve at least 356 of 396 shingles (unweighted Jaccard similarity of 0.816).
        texts += [
            base_text,
            *(replace_random_words(base_text, 8, seed) for seed in range(1, size)),
        ]
    class_sizes = (
        with_duplicate_class(create_docs_from_texts(spark, texts))
        .groupBy("class_size")
        .count()
    )
    assert to_sorted_tuples(class_sizes) == [(1, 1000), (2, 2), (30, 30), (300, 300)]


def test_connected_components_handles_edges_split_across_tasks(spark):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(600)]
    star_edges = [(1000, node) for node in range(1001, 1400)]
    random_edges = [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    edges = chain_edges + star_edges + random_edges
    with staging.scratch(spark, "test") as scratch_tables:
        labels = connected_components(
            table(spark, edges, "a long, b long"), scratch_tables, 100
        )
        actual = dict(labels.collect())
    expected = corpora.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert corpora.find_connected_components(actual, actual.items()) == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_query_matches_brute_force(spark, sample_dir):
    docs = sorted(
        corpora.read_parquet_rows(sample_dir, "documents"),
        key=lambda doc: doc["doc_id"],
    )
    classes = cluster_brute_force([doc["text"] for doc in docs])
    expected = [
        (docs[index]["doc_id"], docs[label]["doc_id"]) for index, label in classes
    ]
    assert (
        to_sorted_tuples(
            duplicate_classes(spark, sample_dir).select("doc_id", "class_id")
        )
        == expected
    )
