"""Jobs that load historical scorer output into a table and rescore it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowcast.distributed.execution import cached, repartition_if_small
from rowcast.operators import archive
from rowcast.sources.model_store import load_latest_model
from rowcast.sources.storage import require_disjoint_paths
from rowcast.sources.tables import write_table
from rowcast.sources.topics import Topic
from rowcast.spec import HEALTH_SURVEY, FeatureSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveReport:
    """Counts of distinct message bodies that were loaded or quarantined."""

    n_predictions: int
    n_unreadable: int


def read_outputs(spark: SparkSession, topic: Topic, spec: FeatureSpec) -> DataFrame:
    """Read a topic and apply `deduplicate_outputs`, repartitioning so parsing uses all cores."""
    return archive.deduplicate_outputs(
        repartition_if_small(topic.read(spark), "msg_offset"), spec
    )


def load_archive(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    quarantine_path: str,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> ArchiveReport:
    """Rebuild the predictions table from an output topic. The load is idempotent.

    Unparseable bodies are quarantined with their raw bytes, earliest timestamp and record count.
    """
    require_disjoint_paths(spark, *topic.folders, table_path, quarantine_path)
    with cached(read_outputs(spark, topic, spec)) as bodies:
        invalid_df = bodies.filter("NOT readable").select(
            "msg_value", "first_written", "n_records"
        )
        report = ArchiveReport(
            n_predictions=write_table(archive.predictions(bodies, spec), table_path),
            n_unreadable=write_table(invalid_df, quarantine_path),
        )
    log.info(
        "loaded %d predictions; %d unreadable",
        report.n_predictions,
        report.n_unreadable,
    )
    return report


def backfill(
    spark: SparkSession,
    topic: Topic,
    model_dir: str,
    output_path: str,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> int:
    """Write historical predictions alongside the latest model's, overwriting any prior backfill."""
    require_disjoint_paths(spark, *topic.folders, output_path)
    require_disjoint_paths(spark, model_dir, output_path)
    model = load_latest_model(spark, model_dir, spec)
    history_df = archive.predictions(read_outputs(spark, topic, spec), spec)
    n_rescored = write_table(archive.rescore(history_df, model), output_path)
    log.info("rescored %d predictions with model %d", n_rescored, model.model_id)
    return n_rescored
