import random

import pytest

from rowcast.llm.decontamination import drop_contaminated, find_contamination
from rowcast.llm.queries import BENCHMARK_OVERLAPS_SQL, benchmark_overlaps
from tests.comparisons import (
    to_sorted_tuples,
    assert_tables_equal,
    get_physical_plan,
    run_sql,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    get_shingles,
    replace_random_words,
    add_extra_columns,
)


def create_items_df(spark, rows):
    return create_docs_from_rows(spark, rows).toDF("item_id", "text")


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_find_contamination_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    template = "which of the following statements is true "
    items = [
        template * (n % 2) + generate_text(rng.choice([5, 9, 14, 36, 37, 200]), n)
        for n in range(30)
    ]
    docs = []
    for seed in range(300):
        words = replace_random_words(
            rng.choice(items), rng.choice([0, 0, 1, 2]), seed
        ).split()
        passage = " ".join(words[rng.randrange(len(words) // 3 + 1) :])
        docs.append(
            f"{template} {generate_text(rng.choice([0, 2000]), 100 + seed)} {passage}"
        )

    expected = []
    item_shingle_sets = [set(get_shingles(item)) for item in items]
    for doc_id, doc in enumerate(docs):
        doc_shingles = set(get_shingles(doc))
        for item_id, item_shingles in enumerate(item_shingle_sets):
            if len(doc_shingles & item_shingles) / len(item_shingles) >= threshold:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(doc_shingles & item_shingles),
                        len(item_shingles),
                    )
                )
    matches = find_contamination(
        create_docs_from_texts(spark, docs),
        create_items_df(spark, enumerate(items)),
        threshold,
    )
    assert (
        20 < len(expected) and to_sorted_tuples(matches.drop("containment")) == expected
    )


def test_finds_short_item_at_end_of_long_document(spark):
    docs = create_docs_from_texts(
        spark,
        [
            f"{generate_text(300_000, 1)} WHAT is six,\ntimes seven?",
            "what is six times",
        ],
    )
    matches = find_contamination(
        docs, create_items_df(spark, [(9, "What is six times seven")])
    )
    assert to_sorted_tuples(matches) == [(0, 9, 1, 1, 1.0)]
    assert "Python" not in get_physical_plan(
        matches
    ) and "Cartesian" not in get_physical_plan(matches)


def test_handles_nulls_duplicates_and_edge_cases(spark, either_join):
    item = generate_text(14, 1)
    at_threshold = item.split(" ", 2)[2]
    below_threshold = item.split(" ", 3)[3]
    contaminated_rows = [
        (20, item),
        (20, item),
        (None, item),
        (21, f"{item} {item}"),
        (22, at_threshold),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "clean"),
        (None, "clean"),
        (23, below_threshold),
        (23, below_threshold),
    ]
    docs = add_extra_columns(
        create_docs_from_rows(spark, contaminated_rows + clean_rows),
        "doc item hash shingle words item_id id",
    )
    item_rows = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "two spaces"),
        (None, "?"),
    ]
    items = add_extra_columns(create_items_df(spark, item_rows), "doc_id hash")
    matches = find_contamination(docs, items)
    assert to_sorted_tuples(matches.select("doc_id", "item_id", "containment")) == [
        (None, 1, 1.0),
        (20, 1, 1.0),
        (21, 1, 1.0),
        (22, 1, 0.8),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        create_docs_from_rows(spark, clean_rows)
    )


def test_empty_inputs_produce_no_matches(spark):
    docs = create_docs_from_texts(spark, [generate_text(9, 1)])
    items = create_items_df(spark, [(1, generate_text(9, 1))])
    assert drop_contaminated(docs, items.limit(0)).count() == 1
    assert find_contamination(docs.limit(0), items).collect() == []


def test_benchmark_overlaps_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(larger_sample_dir, BENCHMARK_OVERLAPS_SQL)
    assert len(expected) > 0
    assert_tables_equal(benchmark_overlaps(spark, larger_sample_dir), expected)
