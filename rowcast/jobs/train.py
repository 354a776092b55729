"""Training job: clean the data, split off a holdout set, tune each family, and save the best model."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.draws import uniform_draw
from rowcast.model import FAMILIES, Model
from rowcast.operators import cleaning, splits
from rowcast.sources import tables
from rowcast.sources.model_store import save_model
from rowcast.spec import HEALTH_SURVEY, FeatureSpec
from rowcast.training import selection
from rowcast.training.fitting import DEFAULT_ROWS_PER_PARTITION, held_for_fitting
from rowcast.training.selection import FamilyResult

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSelection:
    """The best model family, its refitted model, and the training and holdout row counts."""

    model: Model
    winner: FamilyResult
    families: list[FamilyResult]
    n_train: int
    n_holdout: int


@dataclass(frozen=True)
class TrainingReport:
    """Model selection results and row counts. `n_rows` is the row count after cleaning."""

    winner: FamilyResult
    families: list[FamilyResult]
    model_id: int
    n_rows: int
    n_set_aside: int
    n_train: int
    n_holdout: int


def train(
    spark: SparkSession,
    source: tables.Rows,
    model_dir: str,
    folds: int = splits.DEFAULT_FOLDS,
    holdout_fraction: float = splits.DEFAULT_FRACTION,
    seed: int = splits.DEFAULT_SEED,
    spec: FeatureSpec = HEALTH_SURVEY,
    grids: selection.Grids = selection.DEFAULT_GRIDS,
    parallelism: int = selection.DEFAULT_PARALLELISM,
    *,
    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
    sample_rows: int | None = None,
) -> TrainingReport:
    """Select a model by cross-validated weighted F1 and save it to `model_dir` for serving.

    Each family's best grid point is refitted on all training rows and evaluated on the holdout set.
    The holdout score is reported but never used for selection. The report is also written to
    `model_dir/report`.

    `parallelism` fits run concurrently, each with one task per `rows_per_partition` clean rows.
    All rows are used unless `sample_rows` is set, in which case a larger input is first randomly
    downsampled to about that many rows, and the report counts only the sampled rows.
    """
    raw_df = tables.read_keyed_rows(spark, source, spec)
    cleaning.require_columns(raw_df, spec, label=True)
    if sample_rows is not None:
        raw_df = raw_df.filter(
            uniform_draw(spec.key, "sample", seed) * raw_df.count() < sample_rows
        )
    input_df, observation = tables.observe_row_count(
        raw_df.select(spec.key, *spec.known_columns)
    )
    clean_df = cleaning.get_trainable_rows(input_df, spec)
    selection_args = (
        folds,
        holdout_fraction,
        seed,
        spec,
        grids,
        parallelism,
        rows_per_partition,
    )
    selected = select_model(clean_df, *selection_args)

    saved_model = save_model(spark, selected.model, model_dir)
    n_rows = selected.n_train + selected.n_holdout
    counts = (
        n_rows,
        observation.get["n_rows"] - n_rows,
        selected.n_train,
        selected.n_holdout,
    )
    report = TrainingReport(
        selected.winner, selected.families, saved_model.model_id, *counts
    )
    tables.write_report(spark, asdict(report), f"{model_dir}/report")
    log.info(
        "saved %s as model %d in %s", report.winner, saved_model.model_id, model_dir
    )
    return report


def select_model(
    trainable_df: DataFrame,
    folds: int = splits.DEFAULT_FOLDS,
    holdout_fraction: float = splits.DEFAULT_FRACTION,
    seed: int = splits.DEFAULT_SEED,
    spec: FeatureSpec = HEALTH_SURVEY,
    grids: selection.Grids = selection.DEFAULT_GRIDS,
    parallelism: int = selection.DEFAULT_PARALLELISM,
    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
    *,
    stored: bool = False,
) -> ModelSelection:
    """Tune each family and select the best by cross-validated F1, breaking ties by `FAMILIES` order."""
    assigned_df = trainable_df.withColumns(
        {
            "split": splits.holdout_side(spec.key, holdout_fraction, seed),
            "fold": splits.random_fold(spec.key, folds, seed),
        }
    )
    with held_for_fitting(assigned_df, spec, rows_per_partition, stored=stored) as df:
        is_training = F.col("split") == "train"
        counts = df.agg(F.count_if(is_training), F.count_if(~is_training)).first()
        log.info("%d clean rows are for training and %d are held out", *counts)
        split_dfs = df.filter(is_training), df.filter(~is_training)
        tuned = selection.tune_families(
            *split_dfs, spec, grids, folds, seed, parallelism
        )

    results = [result for result, _ in tuned]
    best = min(
        results, key=lambda result: (-result.cv_f1, FAMILIES.index(result.model_family))
    )
    return ModelSelection(tuned[results.index(best)][1], best, results, *counts)
