"""Job that ranks all saved models, current and historical, on new labelled data."""

import json

from pyspark.sql import DataFrame, SparkSession

from rowcast.distributed.workspace import checkpoint_rows
from rowcast.operators import cleaning, splits
from rowcast.operators.comparison import rank_models
from rowcast.sources import tables
from rowcast.sources.model_store import ModelNotFoundError, load_history
from rowcast.spec import HEALTH_SURVEY, FeatureSpec


def rank_saved_models(
    spark: SparkSession,
    source: tables.Rows,
    model_dir: str,
    report_path: str,
    folds: int = splits.DEFAULT_FOLDS,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> DataFrame:
    """Return the leaderboard and write a report of the best model overall and per family.

    A row's fold is its integer key modulo `folds`, so the ranking can be verified with plain SQL.
    """
    tables.validate_output_paths(spark, source, report_path)
    tables.validate_output_paths(spark, model_dir, report_path)
    models = load_history(spark, model_dir, spec)
    if not models:
        raise ModelNotFoundError(f"there are no saved models to rank in {model_dir}")
    raw_df = tables.read_keyed_rows(spark, source, spec)
    cleaning.require_columns(raw_df, spec, label=True)
    clean_df = cleaning.get_trainable_rows(
        raw_df.select(spec.key, *spec.known_columns), spec
    )
    eval_df = clean_df.withColumn("fold", splits.modulo_fold(spec.key, folds))
    leaderboard = checkpoint_rows(rank_models(eval_df, models))

    best_models = (
        leaderboard.filter("best_in_family").drop("best_in_family", "is_best").collect()
    )
    families = [
        row.asDict() | {"params": _parse_params(row.params)}
        for row in sorted(best_models, key=lambda row: row.place)
    ]
    report = {"winner": families[0] if families else None, "families": families}
    tables.write_report(spark, report, report_path)
    return leaderboard


def _parse_params(params: str) -> dict | str:
    """Parse JSON hyperparameters. They are informational, so invalid JSON is returned unchanged."""
    try:
        return json.loads(params)
    except ValueError:
        return params
