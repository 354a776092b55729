import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_docs_from_rows,
    replace_random_words,
    add_extra_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text(20, 99)


@pytest.fixture
def data_dir(spark, tmp_path):
    """Return a factory that builds an input directory from `(doc_id, text, lang)` rows."""

    def write_input_tables(*rows: tuple) -> str:
        doc_rows = [
            (doc_id, text, lang, None, text and len(text) or None)
            for doc_id, text, lang in rows
        ]
        docs = add_extra_columns(
            table(spark, doc_rows, DOCUMENTS_SCHEMA), "score digest ids spans class_id"
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = create_docs_from_rows(spark, [(1, BENCHMARK_TEXT)]).toDF(
            "item_id", "text"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_input_tables


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, data_dir, piece_model
):
    clean_text = generate_text(300, 1)
    unlabelled_text = generate_text(50, 2)
    long_text = generate_text(100_000, 5)
    # The email address is synthetic test data.
    input_dir = data_dir(
        *[(1, clean_text, "en")] * 2,
        (2, clean_text, "en"),
        (3, replace_random_words(clean_text, 1, 1), "en"),
        (4, f"{generate_text(500, 3)} {BENCHMARK_TEXT}", "en"),
        (5, f"{generate_text(30, 4)} jo@example.org", "en"),
        (6, "123 456", "en"),
        (7, None, None),
        (8, long_text, "en"),
        (None, unlabelled_text, None),
    )
    reference_tokenizer = SentencePieceProcessor(model_file=piece_model)
    rows = corpus_pipeline.run(spark, input_dir).orderBy("doc_id").collect()
    assert [(row.doc_id, reference_tokenizer.decode(row.ids)) for row in rows] == [
        (None, unlabelled_text),
        (1, clean_text),
        (5, f"{generate_text(30, 4)} [EMAIL]"),
        (8, long_text),
    ]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_each_stage_handles_edge_case_rows_and_preserves_schema(spark, data_dir, name):
    input_dir = data_dir(
        *[(doc_id or None, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
        * 2
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    output_df = dict(corpus_pipeline.STAGES)[name](spark, docs, input_dir)
    assert output_df.dtypes == docs.dtypes
    assert output_df.drop("n_chars").exceptAll(docs.drop("n_chars")).isEmpty()
    assert output_df.count() == {"language_id": 20, "near_duplicates": 14}.get(name, 30)


def test_pipeline_handles_empty_input(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir()).collect() == []
