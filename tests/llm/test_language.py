import base64
import math
import random
import string
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex

from rowcast.llm.language import fit_language_model, filter_by_language, with_language
from rowcast.llm.queries import language_predictions
from tests.builders import table
from tests.comparisons import to_sorted_tuples
from tests.llm.corpora import (
    create_docs_from_texts,
    create_docs_from_rows,
    read_parquet_rows,
    add_extra_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (1, "The weather is nothing without walking and thinking in the morning", "en"),
    (2, "Die Zeitung und die Rechnung liegen schon in der Wohnung", "de"),
    (3, "Погода сегодня хорошая и солнечная", "ru"),
    (4, "unlabelled", None),
    (None, None, "en"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        add_extra_columns(
            table(spark, TRAINING_ROWS, LABELLED_SCHEMA), "word count order"
        )
    )


def extract_ngrams(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def predict_language_reference(text: str) -> tuple[str, float]:
    counts = defaultdict(lambda: defaultdict(Counter))
    for _, training_text, language in TRAINING_ROWS[:3]:
        for order in range(5):
            for word in training_text.lower().split():
                counts[order][language].update(extract_ngrams(word, order))
    words = regex.findall(r"\p{L}+", text.lower())
    log_scores = dict.fromkeys(["de", "en", "ru"], 0.0)
    total_coverage = 0
    for word in words:
        for order in (0, 4, 3, 2, 1):
            profiles = counts[order]
            known_ngrams = [
                ngram
                for ngram in extract_ngrams(word, order)
                if any(ngram in p for p in profiles.values())
            ]
            if known_ngrams:
                min_prob = min(
                    min(profile.values()) / profile.total()
                    for profile in profiles.values()
                )
                penalty = math.log(min_prob) - 1.5
                for language, profile in profiles.items():
                    log_probs = [
                        (
                            math.log(profile[ngram] / profile.total())
                            if profile[ngram]
                            else penalty
                        )
                        for ngram in known_ngrams
                    ]
                    log_scores[language] += sum(log_probs) / len(log_probs)
                total_coverage += (
                    (order or 4)
                    / 4
                    * len(known_ngrams)
                    / len(extract_ngrams(word, order))
                )
                break
    best_language = max(log_scores, key=log_scores.get)
    return best_language, total_coverage / len(words) / sum(
        math.exp(v - log_scores[best_language]) for v in log_scores.values()
    )


@pytest.mark.parametrize(
    "text",
    [
        "THE morning",
        "in",
        "talking",
        "Leitung",
        "зима",
        "z",
        "die the 日本",
        "in 12 xq ёж",
    ],
)
def test_scores_match_reference_implementation(model, text):
    (language,), (score,) = model.predict(pa.array([text]))
    assert (
        language.as_py(),
        pytest.approx(score, rel=1e-4),
    ) == predict_language_reference(text)


def test_unseen_words_are_classified_by_character_ngrams(model):
    languages, _ = model.predict(
        pa.array(["talking singing", "Leitung Meinung", "зима"])
    )
    assert languages.to_pylist() == ["en", "de", "ru"]


def test_prediction_handles_edge_case_rows(spark, model):
    long_text = "the weather " * 50_000 + "die Zeitung und " * 150_000
    docs = add_extra_columns(
        create_docs_from_texts(spark, [None, "", "12 !", "́", "日本語", long_text]),
        "score lang",
    )
    assert to_sorted_tuples(
        with_language(docs, model).select("doc_id", "lang_pred", "score")
    ) == [
        *((doc_id, "und", 0.0) for doc_id in range(4)),
        (4, "de", 0.0),
        (5, "de", 1.0),
    ]


def test_filter_keeps_identified_rows_unchanged(spark, model):
    rows = [
        (1, "the morning"),
        (1, "the morning"),
        (None, "die Zeitung"),
        (2, "日本"),
        (3, None),
    ]
    docs = add_extra_columns(create_docs_from_rows(spark, rows), "score lang_pred")
    assert to_sorted_tuples(filter_by_language(docs, model)) == to_sorted_tuples(
        docs.filter("nvl(doc_id, 1) = 1")
    )
    assert [row.text for row in filter_by_language(docs, model, ["de"]).collect()] == [
        "die Zeitung"
    ]


def test_filter_rejects_noise_in_known_script_and_keeps_prose(spark, larger_sample_dir):
    docs = spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
    model = fit_language_model(docs.filter("doc_id % 2 = 0"))
    held_out_df = docs.filter("doc_id % 2 = 1 AND length(text) > 200")
    assert filter_by_language(held_out_df, model).count() == held_out_df.count()

    # Synthetic noise: random letters and base64-encoded random bytes.
    rng = random.Random(0)
    letters = "".join(rng.choices(string.ascii_lowercase + " " * 5, k=2000))
    noise_df = create_docs_from_texts(
        spark, [letters, base64.b64encode(rng.randbytes(2000)).decode()]
    )
    assert filter_by_language(noise_df, model).collect() == []


def test_model_trained_without_words_predicts_undetermined(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_df)
    assert with_language(empty_df, model).collect() == []
    assert with_language(create_docs_from_texts(spark, ["word"]), model).first()[
        2:
    ] == ("und", 0.0)
    digits_only_model = fit_language_model(
        table(spark, [(1, "123", "en")], LABELLED_SCHEMA)
    )
    assert with_language(
        create_docs_from_texts(spark, ["word"]), digits_only_model
    ).first()[2:] == ("und", 0.0)


def test_model_is_accurate_with_limited_samples_and_features(spark, larger_sample_dir):
    docs = spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
    model = fit_language_model(docs, documents_per_language=20, max_features=2000)
    assert 1500 < model.n_features <= 2000
    assert (
        with_language(docs, model).filter("lang = lang_pred").count()
        > 0.95 * docs.count()
    )


def test_query_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_parquet_rows(larger_sample_dir, "documents")
    }
    rows = language_predictions(spark, larger_sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    held_out_by_id = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(20)
    }
    rows = [
        (doc_id, *(("secret", "xx") if is_held_out else ("open", "en")))
        for doc_id, is_held_out in held_out_by_id.items()
    ]
    table(spark, rows, LABELLED_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred for row in language_predictions(spark, str(tmp_path)).collect()
    } == {"en"}
