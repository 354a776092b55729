"""Test that operators that write files are idempotent under task retries."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from rowcast.llm import (
    banding,
    batches,
    components,
    near_duplicates,
    tfidf,
    token_store,
    warc,
)
from tests.comparisons import to_sorted_tuples
from tests.llm.corpora import (
    create_docs_from_texts,
    generate_text,
    replace_random_words,
)


@pytest.fixture
def docs(spark):
    texts = [
        replace_random_words(generate_text(300, seed // 3), seed % 3, seed)
        for seed in range(30)
    ]
    return create_docs_from_texts(spark, texts).coalesce(2)


@pytest.fixture
def fail_once(monkeypatch):
    """Return a callable that makes each Arrow task fail its first attempt after doing all its work."""

    def map_batches_with_failure(df, compute, fields):
        def compute_then_fail_once(input_batches):
            yield from compute(input_batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a failure made up for the test")

        return batches.map_batches(df, compute_then_fail_once, fields)

    def enable_fault_injection() -> None:
        for module in (banding, components, near_duplicates, tfidf, token_store, warc):
            monkeypatch.setattr(module, "map_batches", map_batches_with_failure)

    return enable_fault_injection


def read_files(folder: str, pattern: str) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in Path(folder).glob(pattern)}


def test_token_store_files_are_identical_after_retries(
    spark, docs, path, byte_tokenizer, fail_once
):
    def write_and_read_store(name: str) -> tuple:
        token_store.write_token_store(
            docs, path(name), byte_tokenizer, 0, block_bytes=5000
        )
        rows = to_sorted_tuples(token_store.read_token_store(spark, path(name)))
        return rows, read_files(path(name), "*.rans*")

    expected = write_and_read_store("plain")
    fail_once()
    assert write_and_read_store("retried") == expected


def test_archives_contain_each_page_exactly_once_after_retries(
    spark, docs, path, fail_once
):
    fail_once()
    warc.write_archives(
        docs.selectExpr("doc_id page_id", "'' url", "text html"), path("raw")
    )
    warc.normalise_archives(warc.list_archives(spark, path("raw")), path("out"))
    records = warc.read_records(warc.read_index(spark, path("out")), path("out"))
    assert to_sorted_tuples(
        records.selectExpr("page_id", "string(payload)")
    ) == to_sorted_tuples(docs)


def test_retries_preserve_duplicate_classes_and_leave_no_scratch_tables(
    spark, docs, fail_once
):
    fail_once()
    classes = near_duplicates.with_duplicate_class(docs).select("doc_id", "class_id")
    assert to_sorted_tuples(classes) == [
        (doc_id, doc_id // 3 * 3) for doc_id in range(30)
    ]
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("near-duplicates-*")
    )
