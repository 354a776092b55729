"""Split job: divide a raw table into offline and online CSV datasets."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.execution import run_concurrently
from rowcast.distributed.workspace import checkpoint_rows
from rowcast.operators import splits
from rowcast.sources import storage, tables
from rowcast.sources.csv_files import write_csv
from rowcast.spec import HEALTH_SURVEY, FeatureSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitReport:
    """Row counts written to each split. `classes` has the counts per label, in ascending order."""

    n_rows: int
    n_offline: int
    n_online: int
    classes: DataFrame


def split_dataset(
    spark: SparkSession,
    source: tables.Rows,
    offline_path: str,
    online_path: str,
    fraction: float = splits.DEFAULT_FRACTION,
    seed: int = splits.DEFAULT_SEED,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> SplitReport:
    """Write a stratified split with exactly `fraction` of the rows online and the rest offline.

    No cleaning is applied: all columns are written with their values unchanged, and none are added.
    Existing output is overwritten. Raises `ValueError` before writing anything if null or duplicate
    keys make a split of the exact size impossible.
    """
    tables.validate_output_paths(spark, source, offline_path, online_path)
    for path in (offline_path, online_path):
        storage.require_replaceable(spark, path)
    raw_df = tables.read_rows(spark, source, spec)
    if conflicting_columns := {"split", "stratum"}.intersection(
        map(str.lower, raw_df.columns)
    ):
        raise ValueError(
            f"rename these input columns first: {', '.join(sorted(conflicting_columns))}"
        )
    keyed_df = tables.with_key(raw_df, spec, from_files=isinstance(source, str))
    quotas_df = checkpoint_rows(splits.stratum_quotas(keyed_df, spec, fraction))
    assigned_df = splits.split_by_quotas(keyed_df, spec, quotas_df, seed)

    def write_split(split: str, path: str) -> int:
        split_df, observation = tables.observe_row_count(
            assigned_df.filter(F.col("split") == split)
        )
        added_columns = [
            column for column in split_df.columns if column not in raw_df.columns
        ]
        write_csv(tables.with_header_names(split_df.drop(*added_columns), spec), path)
        return observation.get["n_rows"]

    n_offline, n_online = run_concurrently(
        spark,
        [
            partial(write_split, "offline", offline_path),
            partial(write_split, "online", online_path),
        ],
    )
    class_counts_df = checkpoint_rows(splits.class_distribution(quotas_df))
    expected_counts = class_counts_df.agg(
        F.zeroifnull(F.sum("n_offline")), F.zeroifnull(F.sum("n_online"))
    ).first()
    if tuple(expected_counts) != (n_offline, n_online):
        raise ValueError(
            "the input changed while it was split, so the sizes are not exact"
        )
    log.info(
        "split %d rows: %d offline, %d online",
        n_offline + n_online,
        n_offline,
        n_online,
    )
    return SplitReport(n_offline + n_online, n_offline, n_online, class_counts_df)
