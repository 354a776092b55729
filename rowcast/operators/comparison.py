"""Compare saved models, scoring the rows with all of them in a single pass."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcast.functions.literals import array_literal
from rowcast.functions.measures import sum_columns, weighted_count_if, weighted_f1
from rowcast.model import FAMILIES, Model
from rowcast.operators.scoring import with_predictions
from rowcast.operators.splits import DEFAULT_SEED


def rank_models(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Rank models by their mean weighted F1 over the `fold`s of trainable rows.

    Ties are broken by family order, then by lowest id. `overall_f1` does not affect the ranking.
    """
    counts, prediction_cols = _count_prediction_combinations(
        rows, models, ["fold", "label"]
    )
    model_structs = (
        F.struct(
            _model_id(model).alias("model_id"),
            F.lit(model.family).alias("model_family"),
            F.lit(model.params).alias("params"),
            F.col(prediction_col).alias("prediction"),
        )
        for model, prediction_col in zip(models, prediction_cols, strict=True)
    )
    model_cols = ["model_id", "model_family", "params"]
    scores = (
        counts.select("fold", "label", "n_rows", F.inline(F.array(*model_structs)))
        .groupingSets([[*model_cols, "fold"], model_cols], *model_cols, "fold")
        .agg(weighted_f1(models[0].spec.classes, weight="n_rows").alias("f1"))
    )
    # Sum the few fold scores in sorted order so floating-point rounding cannot break a true tie.
    fold_scores = F.sort_array(
        F.collect_list(F.when(F.col("fold").isNotNull(), F.col("f1")))
    )
    mean_f1 = F.aggregate(fold_scores, F.lit(0.0), lambda acc, f1: acc + f1) / F.count(
        "fold"
    )
    family_order = F.array_position(
        array_literal(FAMILIES, "string"), F.col("model_family")
    )
    rank_window = Window.orderBy(F.desc("mean_fold_f1"), family_order, "model_id")
    best_rank_in_family = F.min("place").over(Window.partitionBy("model_family"))
    return (
        scores.groupBy(*model_cols)
        .agg(
            mean_f1.alias("mean_fold_f1"),
            F.max(F.when(F.col("fold").isNull(), F.col("f1"))).alias("overall_f1"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .withColumns(
            {
                "best_in_family": F.col("place") == best_rank_in_family,
                "is_best": F.col("place") == 1,
            }
        )
    )


def pairwise_agreement(
    rows: DataFrame, models: Sequence[Model], distinct_by: Sequence[str]
) -> DataFrame:
    """Count matching predictions and compute Cohen's kappa for each pair of models.

    Rows with the same `distinct_by` values count once. Deduplication runs after scoring, when each
    row has been reduced to a few small numeric columns.
    """
    models = sorted(models, key=lambda model: model.model_id)
    scored, prediction_cols = with_predictions(rows, models)
    counts = (
        scored.select(*distinct_by, *prediction_cols)
        .distinct()
        .groupBy(*prediction_cols)
        .count()
    )
    entries = [
        (_model_id(model), F.col(name)) for model, name in zip(models, prediction_cols)
    ]
    pairs = _explode_structs(
        [F.struct(*first, *second) for first, second in combinations(entries, 2)],
        "model_a bigint, a int, model_b bigint, b int",
    )
    n_records = F.sum("count")
    n_agree = weighted_count_if(F.col("a") == F.col("b"))
    chance_agreement = sum_columns(
        weighted_count_if(F.col("a") == label)
        / n_records
        * weighted_count_if(F.col("b") == label)
        / n_records
        for label in models[0].spec.classes
    )
    return (
        counts.select("count", pairs)
        .groupBy("model_a", "model_b")
        .agg(
            n_records.alias("n_records"),
            n_agree.alias("n_agree"),
            F.try_divide(
                n_agree / n_records - chance_agreement, 1 - chance_agreement
            ).alias("kappa"),
        )
    )


def bootstrap_f1_differences(
    rows: DataFrame,
    champion: Model,
    challengers: Sequence[Model],
    replicates: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the champion's weighted F1 minus each challenger's, with a bootstrap standard error.

    The difference depends only on the row count for each label and pair of predictions. Resampling
    the rows is therefore equivalent to one multinomial draw over those counts, so the cost of a
    replicate is independent of the number of rows.
    """
    models = [champion, *challengers]
    prediction_counts, (champion_col, *challenger_cols) = (
        _count_prediction_combinations(rows, models, ["label"])
    )
    challenger_predictions = _explode_structs(
        [
            F.struct(_model_id(model), name)
            for model, name in zip(challengers, challenger_cols, strict=True)
        ],
        "model_id bigint, rival int",
    )
    outcomes = (
        prediction_counts.select(
            "label",
            F.col(champion_col).alias("champion"),
            "n_rows",
            challenger_predictions,
        )
        .groupBy("model_id", "label", "champion", "rival")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    n_classes = champion.spec.n_classes

    def compute_f1(confusion: np.ndarray) -> np.ndarray:
        support = confusion.sum(axis=-1)
        predicted = confusion.sum(axis=-2)
        per_class = (
            2
            * confusion.diagonal(axis1=-2, axis2=-1)
            / np.maximum(support + predicted, 1)
        )
        return (support * per_class).sum(axis=-1) / support.sum(axis=-1)

    def compute_f1_difference(counts: np.ndarray) -> np.ndarray:
        return compute_f1(counts.sum(axis=-1)) - compute_f1(counts.sum(axis=-2))

    def bootstrap(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((n_classes,) * 3, dtype=np.int64)
        counts[pdf["label"], pdf["champion"], pdf["rival"]] = pdf["n_rows"]
        probs = counts.ravel() / counts.sum()
        samples = np.random.default_rng(seed).multinomial(
            counts.sum(), probs, size=replicates
        )
        std_error = compute_f1_difference(
            samples.reshape(replicates, *counts.shape)
        ).std(ddof=1)
        return pd.DataFrame(
            [(pdf["model_id"].iloc[0], compute_f1_difference(counts), std_error)]
        )

    schema = "model_id bigint, f1_gap double, std_error double"
    return outcomes.groupBy("model_id").applyInPandas(bootstrap, schema)


def _count_prediction_combinations(
    rows: DataFrame, models: Sequence[Model], group_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return `n_rows` per group and prediction combination, and the prediction column names."""
    scored, prediction_cols = with_predictions(rows, models)
    return (
        scored.groupBy(*group_cols, *prediction_cols).agg(F.count("*").alias("n_rows")),
        prediction_cols,
    )


def _model_id(model: Model) -> Column:
    return F.lit(model.model_id).cast("bigint")


def _explode_structs(structs: Sequence[Column], schema: str) -> Column:
    """Explode a possibly empty sequence of structs into one row per struct."""
    typed = (struct.cast(f"struct<{schema}>") for struct in structs)
    return F.inline(F.array(*typed).cast(f"array<struct<{schema}>>"))
