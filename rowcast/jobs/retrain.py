"""Retraining job: train a challenger and promote it only if it outperforms the current model."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from rowcast.jobs.train import select_model
from rowcast.model import Model
from rowcast.operators import cleaning, splits
from rowcast.sources import staging, tables
from rowcast.sources.model_store import load_latest_model, save_model
from rowcast.spec import HEALTH_SURVEY, FeatureSpec
from rowcast.training.selection import DEFAULT_GRIDS, FamilyResult, Grids, f1_scores

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PromotionDecision:
    """Weighted F1 of both models on the holdout set, and which model is now being served."""

    old_f1: float
    new_f1: float
    promoted: bool
    served_model_id: int
    challenger: FamilyResult


@dataclass(frozen=True)
class RetrainingResult:
    """`rows` holds the trainable rows with their `split`. `served` is reloaded from the store."""

    decision: PromotionDecision
    old: Model
    new: Model
    served: Model
    rows: DataFrame


def retrain(
    spark: SparkSession,
    source: tables.Rows,
    model_dir: str,
    seed: int = splits.DEFAULT_SEED,
    spec: FeatureSpec = HEALTH_SURVEY,
    grids: Grids = DEFAULT_GRIDS,
) -> RetrainingResult:
    """Hold out a stratified 20% of the trainable rows and select a challenger on the rest.

    The challenger replaces the model served from `model_dir` only if its weighted F1 on the holdout
    set is strictly higher. The decision is always written to `model_dir/promotion`.
    """
    champion = load_latest_model(spark, model_dir, spec)
    raw_df = tables.read_keyed_rows(spark, source, spec)
    cleaning.require_columns(raw_df, spec, label=True)
    clean_df = cleaning.get_trainable_rows(
        raw_df.select(spec.key, *spec.known_columns), spec
    )
    clean_df = staging.create_persistent_staging(spark, "retraining").table(clean_df)
    split_df = splits.stratified_split(clean_df, spec, seed=seed).drop("stratum")

    offline_df = split_df.filter("split = 'offline'")
    challenger = select_model(
        offline_df, seed=seed, spec=spec, grids=grids, stored=True
    )
    old_f1, new_f1 = f1_scores(
        split_df.filter("split = 'online'"), [champion, challenger.model]
    )
    if new_f1 > old_f1:
        save_model(spark, challenger.model, model_dir)
    served = load_latest_model(spark, model_dir, spec)
    decision = PromotionDecision(
        old_f1, new_f1, new_f1 > old_f1, served.model_id, challenger.winner
    )
    tables.write_report(spark, asdict(decision), f"{model_dir}/promotion")
    log.info("%s", decision)
    return RetrainingResult(decision, champion, challenger.model, served, split_df)
