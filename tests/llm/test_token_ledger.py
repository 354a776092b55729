import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowcast.llm.token_ledger import (
    TokenLedger,
    delete_deltas,
    insert_deltas,
    update_deltas,
    with_token_counts,
)
from rowcast.streaming.lifecycle import await_termination, start
from tests.builders import delete_last_commit, table
from tests.comparisons import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    generate_text,
    add_extra_columns,
)

TOKEN_COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens bigint"


@pytest.fixture
def ledger(spark, path) -> TokenLedger:
    return TokenLedger(spark, path("ledger"))


@pytest.fixture
def counts(spark):
    return lambda *rows: table(spark, rows, TOKEN_COUNTS_SCHEMA)


def test_incremental_totals_match_full_recompute_after_each_batch(ledger, counts):
    rng, corpus, expected_totals = random.Random(0), [], []

    def generate_rows(n_rows: int) -> list[tuple]:
        column_values = (
            ["web", "web", "books", None],
            ["en", None],
            ["v1", "v2"],
            range(100),
        )
        return [tuple(map(rng.choice, column_values)) for _ in range(n_rows)]

    for batch_id in range(10):
        rng.shuffle(corpus)
        deleted, before, corpus = corpus[:5], corpus[5:12], corpus[12:]
        inserted = generate_rows(20)
        after = generate_rows(len(before))
        changes = insert_deltas(counts(*inserted)).union(
            delete_deltas(counts(*deleted))
        )
        assert ledger.commit(
            changes.union(update_deltas(counts(*before), counts(*after))), batch_id
        )
        corpus += inserted + after
        doc_counts = Counter(row[:3] for row in corpus)
        token_counts = {
            key: sum(row[3] for row in corpus if row[:3] == key) for key in doc_counts
        }
        expected_totals.append(
            {(*key, doc_counts[key], token_counts[key]) for key in doc_counts}
        )
    assert [
        set(to_sorted_tuples(ledger.totals(as_of))) for as_of in range(10)
    ] == expected_totals


def test_commit_is_atomic_and_idempotent(ledger, counts):
    batch = insert_deltas(counts(("web", "en", "v1", 5)))
    with pytest.raises(Exception, match="lost"):
        ledger.commit(batch.withColumn("n_tokens", F.raise_error("lost")), 1)
    assert ledger.totals().collect() == []
    assert [ledger.commit(batch, batch_id) for batch_id in (1, 1, 5, 1)] == [
        True,
        False,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="arrives after"):
        ledger.commit(batch, 3)
    assert to_sorted_tuples(ledger.totals()) == [("web", "en", "v1", 2, 10)]


def test_stream_replay_after_crash_does_not_double_count(spark, ledger, counts, path):
    batch = insert_deltas(counts(("web", "en", "v1", 5)))
    batch.write.parquet(path("changes"))
    for _ in range(2):
        changes = spark.readStream.schema(batch.schema).parquet(path("changes"))
        writer = changes.writeStream.foreachBatch(ledger.commit)
        await_termination(start(writer, path("progress"), bounded=True))
        delete_last_commit(path("progress"))
    assert to_sorted_tuples(ledger.totals()) == [("web", "en", "v1", 1, 5)]


def test_commit_handles_edge_case_deltas(ledger, counts):
    retracted_df = counts(("gone", "en", "v1", 7))
    ledger.commit(insert_deltas(counts()), 0)
    ledger.commit(
        add_extra_columns(
            insert_deltas(counts(*[(None, None, None, None)] * 2)), "n_documents"
        ),
        1,
    )
    ledger.commit(
        insert_deltas(retracted_df).union(retracted_df.withColumn("sign", F.lit(None))),
        2,
    )
    ledger.commit(
        delete_deltas(retracted_df.union(counts(("never", "en", "v1", 3)))), 3
    )
    assert ledger.totals(as_of=0).collect() == []
    assert to_sorted_tuples(ledger.totals()) == [
        (None, None, None, 2, 0),
        ("never", "en", "v1", -1, -3),
    ]


def test_rollups_group_by_tokenizer_and_distinguish_subtotals_from_null_keys(
    ledger, counts
):
    ledger.commit(
        insert_deltas(counts(("web", "en", "v1", 5), (None, "en", "v1", 2))), 0
    )
    ledger.commit(insert_deltas(counts(("web", "en", "v2", 9))), 1)
    all_langs_df = ledger.rollups().filter("all_langs")
    assert to_sorted_tuples(
        all_langs_df.select("tokenizer", "all_sources", "source", "n_tokens")
    ) == [
        ("v1", False, None, 2),
        ("v1", False, "web", 5),
        ("v1", True, None, 7),
        ("v2", False, "web", 9),
        ("v2", True, None, 9),
    ]


def test_token_counts_match_reference_tokenizers(spark, byte_tokenizer, piece_model):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 1)]
    hf_tokenizer = Tokenizer.from_file(byte_tokenizer)
    sp_tokenizer = SentencePieceProcessor(model_file=piece_model)
    expected = []
    for doc_id, text in enumerate(texts):
        expected.append((doc_id, "v1", len(hf_tokenizer.encode(text or "").ids)))
        expected.append((doc_id, "v2", len(sp_tokenizer.encode(text or ""))))
    docs = add_extra_columns(create_docs_from_texts(spark, texts), "tokenizer n_tokens")
    actual_df = with_token_counts(docs, {"v1": byte_tokenizer, "v2": piece_model})
    assert to_sorted_tuples(actual_df.drop("text")) == expected
