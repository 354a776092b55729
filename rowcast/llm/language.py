"""Word-based language identification with character n-gram backoff (Jauhiainen et al. 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its highest-order character n-grams, backing off to
lower orders if none are known. A language that lacks a known feature gets a fixed penalty for it.

There is always a top-scoring language, even for random letters, so the score also reflects
vocabulary coverage: the further the model has to back off, the less a word contributes.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcast.functions.draws import uniform_draw
from rowcast.llm.batches import Columns, expand_ranges, with_text_derived_columns
from rowcast.llm.columns import temp_column_name, sanitize_text
from rowcast.llm.words import (
    LETTERS,
    TokenizedTexts,
    normalised_code_points,
    split_words,
    window_hashes,
)
from rowcast.sources import staging

UNDETERMINED = "und"

_WHOLE_WORD_ORDER = 0
_MAX_LANGUAGES = 2000
_SLICE_BYTES = 1 << 20
# Subtracted from the log frequency of the rarest feature to get the missing-feature penalty.
_PENALTY_MARGIN = 1.5


@dataclass(frozen=True)
class _FeatureTable:
    """Hashes of known words or same-order n-grams, with indices and log frequencies by language."""

    hashes: np.ndarray
    by_language: list[tuple[np.ndarray, np.ndarray]]
    penalty: float

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each feature, or -1 if it is not in any language's vocabulary."""
        return self._index.get_indexer(hashes)

    def add_scores(
        self,
        totals: np.ndarray,
        text_idx: np.ndarray,
        feature_idx: np.ndarray,
        weights: np.ndarray | float,
    ) -> None:
        """Add each feature's weighted log frequency to its text's total for every language."""
        for total, (known_idx, log_frequencies) in zip(totals, self.by_language):
            scores = np.full(len(self.hashes), self.penalty, np.float32)
            scores[known_idx] = log_frequencies
            total += np.bincount(text_idx, scores[feature_idx] * weights, len(total))


class LanguageModel:
    """Language classifier built from `lang`, `order` (0 for words), `feature`, `log_frequency`."""

    def __init__(self, profiles: pa.Table) -> None:
        rows = profiles.sort_by("log_frequency").to_pandas()
        self.n_features = len(rows)
        self.languages = sorted(rows["lang"].unique())
        self._features = {
            order: self._hashed(group, order) for order, group in rows.groupby("order")
        }

    def predict(self, texts: pa.StringArray) -> Columns:
        """Return the most likely language and its confidence score for each text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        words = split_words(texts.to_pylist(), LETTERS)
        totals, total_coverage = self._score(words)
        probability = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        score = probability * total_coverage / np.maximum(words.per_text, 1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, totals.argmax(axis=0), len(self.languages))
        return [
            pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score * has_letter,
        ]

    def _score(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return summed word scores per language and text, and summed word coverage per text."""
        n_texts = len(words.per_text)
        text_idx = np.repeat(np.arange(n_texts), words.per_text)
        totals = np.zeros((len(self.languages), n_texts))
        unscored = np.arange(len(text_idx))
        coverage = np.zeros(len(text_idx))
        for order in sorted(
            self._features, key=lambda order: (order != _WHOLE_WORD_ORDER, -order)
        ):
            word_idx, hashes = _extract_features(words, unscored, order)
            feature_idx = self._features[order].find(hashes)
            n_features = np.bincount(word_idx, minlength=len(text_idx))
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            n_known = np.bincount(word_idx, minlength=len(text_idx))
            self._features[order].add_scores(
                totals, text_idx[word_idx], feature_idx, 1 / n_known[word_idx]
            )
            order_weight = (
                1 if order == _WHOLE_WORD_ORDER else order / max(self._features)
            )
            coverage[unscored] = (
                order_weight * n_known[unscored] / np.maximum(n_features[unscored], 1)
            )
            unscored = unscored[n_known[unscored] == 0]
        return totals, np.bincount(text_idx, coverage, n_texts)

    def _hashed(self, rows: pd.DataFrame, order: int) -> _FeatureTable:
        if order == _WHOLE_WORD_ORDER:
            words = split_words(rows["feature"].tolist(), LETTERS)
            rows = rows.loc[rows.index.repeat(words.per_text)]
            hashes = words.hashes()
        else:
            code_points = normalised_code_points("".join(rows["feature"]), LETTERS)
            hashes = window_hashes(
                code_points, np.arange(0, len(code_points), order), order
            )
        unique_hashes, feature_idx = np.unique(hashes, return_inverse=True)
        log_frequencies = rows["log_frequency"].to_numpy(np.float32)
        indices_by_language = rows.groupby("lang").indices
        row_indices = (
            indices_by_language.get(language, []) for language in self.languages
        )
        by_language = [
            (feature_idx[idx].astype(np.int32), log_frequencies[idx])
            for idx in row_indices
        ]
        return _FeatureTable(
            unique_hashes,
            by_language,
            float(log_frequencies.min(initial=0)) - _PENALTY_MARGIN,
        )


def _extract_features(
    words: TokenizedTexts, word_idx: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash. N-grams of order >= 2 include word boundaries."""
    if order == _WHOLE_WORD_ORDER:
        return word_idx, words.hashes()[word_idx]
    padding = int(order > 1)
    counts = np.maximum(words.lengths[word_idx] + 2 * padding - order + 1, 0)
    starts = expand_ranges(words.starts[word_idx] - padding, counts)
    return np.repeat(word_idx, counts), window_hashes(words.codes, starts, order)


def fit_language_model(
    labeled_docs: DataFrame,
    *,
    documents_per_language: int = 5000,
    max_order: int = 4,
    max_features: int = 1_000_000,
    seed: int = 42,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows labeled null or `und`.

    Languages with more than `documents_per_language` rows are downsampled to about that many using
    a hash of `doc_id`. Words and n-grams up to `max_order` are counted on the cluster. Only the
    most frequent are kept, up to `max_features` in total, to bound the collect and broadcast size.
    """
    spark = labeled_docs.sparkSession
    label = F.col("lang").cast("string")
    labeled_docs = labeled_docs.select("doc_id", label, "text").where(
        F.col("lang") != UNDETERMINED
    )
    doc_counts = (
        labeled_docs.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"more than {_MAX_LANGUAGES} different labels are not languages"
        )
    sample_rates = F.create_map(
        *(
            F.lit(value)
            for lang, count in doc_counts
            for value in (lang, documents_per_language / count)
        )
    ).cast("map<string, double>")
    sample = labeled_docs.where(
        uniform_draw("doc_id", "language", seed) < sample_rates[F.col("lang")]
    )
    max_per_profile = max_features // (max(len(doc_counts), 1) * (max_order + 1))
    with staging.scratch(spark, "language") as scratch:
        feature_counts = scratch.table(_count_features(sample, max_order))
        return LanguageModel(
            _select_top_features(feature_counts, max_per_profile).toArrow()
        )


def _count_features(sample: DataFrame, max_order: int) -> DataFrame:
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(f"[{LETTERS}]+"), 0)
    vocabulary = sample.select("lang", F.explode(words).alias("word")).groupBy(
        "lang", "word"
    )
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    ngram_pattern = f"(?=([{LETTERS} ]{{%d}}))"
    ngrams = (
        F.regexp_extract_all(
            padded if order > 1 else "word", F.lit(ngram_pattern % order)
        )
        for order in range(1, max_order + 1)
    )
    features_by_order = F.posexplode(F.array(F.array("word"), *ngrams)).alias(
        "order", "features"
    )
    return (
        vocabulary.count()
        .select("lang", "count", features_by_order)
        .select("lang", "order", "count", F.explode("features").alias("feature"))
        .groupBy("lang", "order", "feature")
        .agg(F.sum("count").alias("n"))
    )


def _select_top_features(counts: DataFrame, max_per_profile: int) -> DataFrame:
    """Return up to `max_per_profile` top features per language and order, with log frequencies.

    The cutoff is computed from a histogram, so no task has to sort a full vocabulary. Frequency
    ties are broken by ten bits of the feature's hash.
    """
    counts = counts.withColumn(
        "level", F.col("n") * 1024 + F.pmod(F.hash("feature"), F.lit(1024))
    )
    window = Window.partitionBy("lang", "order")
    cutoffs = (
        counts.groupBy("lang", "order", "level")
        .agg(F.count("*").alias("n_features"), F.sum("n").alias("n"))
        .withColumn("ahead", F.sum("n_features").over(window.orderBy(F.desc("level"))))
        .groupBy("lang", "order")
        .agg(
            F.sum("n").alias("total"),
            F.min(F.when(F.col("ahead") <= max_per_profile, F.col("level"))),
        )
        .toDF("lang", "order", "total", "cut")
    )
    top_features = counts.join(F.broadcast(cutoffs), ["lang", "order"]).where(
        "level >= cut"
    )
    return top_features.select(
        "lang", "order", "feature", F.expr("ln(n / total)").alias("log_frequency")
    )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add each full text's predicted language and a score from 0 to 1, without a shuffle.

    The score is the language's probability multiplied by the mean word coverage. Coverage is 1 for
    an in-vocabulary word. Otherwise it is the fraction of the word's n-grams that are known at the
    order used to score it, scaled by that order divided by the maximum order. Random letters score
    low, and an unknown script scores 0.

    Ties are broken by language name. Null texts and texts without letters get `und` with score 0,
    as do all texts if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema_ddl = f"`{language_col}` string, `{score_col}` double"
    return with_text_derived_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        schema_ddl,
        _SLICE_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows classified as one of `languages` (default: any) with a score >= `min_score`.

    Matching rows are returned unchanged.
    """
    language_col = temp_column_name()
    score_col = temp_column_name()
    is_allowed = F.col(language_col).isin(
        model.languages if languages is None else languages
    )
    scored = with_language(docs, model, language_col, score_col)
    return scored.where(is_allowed & (F.col(score_col) >= min_score)).drop(
        language_col, score_col
    )
