"""Skew-aware joins of per-group summaries back onto their source rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.workspace import checkpoint_rows

BROADCAST_BYTES_SETTING = "spark.rowcast.join.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.rowcast.join.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 2_000_000
_MAX_HOT_GROUPS = 100_000


def estimate_size_bytes() -> Column:
    """Return an aggregate that estimates data size from the byte length of each row as JSON."""
    return F.sum(F.octet_length(F.to_json(F.struct("*"))))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether `n_bytes` is within the broadcast threshold, which defaults to Spark's own."""
    default_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return n_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(default_threshold))
    )


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    spread_by: str,
) -> DataFrame:
    """Inner join `df` with `summary_df`, which has one row per group, using null-safe equality.

    The summary is checkpointed and measured, then broadcast if it is small. Otherwise a sort-merge
    join is used: groups too large for one task are salted, and their summary row is replicated for
    each salt value. `size` names the summary's row count column, and `spread_by` names the column
    of `df` to hash for the salt, whose values should vary within a group.
    """
    conf = df.sparkSession.conf
    observation = Observation()
    summary_df = checkpoint_rows(
        summary_df.observe(
            observation,
            estimate_size_bytes().alias("n_bytes"),
            F.sum(size).alias("n_rows"),
        )
    )
    n_bytes, n_rows = (observation.get[name] or 0 for name in ("n_bytes", "n_rows"))
    if fits_broadcast(df.sparkSession, n_bytes):
        return _null_safe_join(df, F.broadcast(summary_df), keys, "inner")

    # At most _MAX_HOT_GROUPS groups can exceed this bucket size, which bounds the broadcast below.
    rows_per_task = int(conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    n_salts = F.ceil(F.col(size) / max(rows_per_task, n_rows / _MAX_HOT_GROUPS))
    hot_groups_df = summary_df.filter(n_salts > 1).select(
        *keys, n_salts.alias("_pieces")
    )
    salted_df = _null_safe_join(
        df, F.broadcast(hot_groups_df), keys, "left"
    ).withColumn(
        "_piece", F.pmod(F.xxhash64(spread_by), F.coalesce("_pieces", F.lit(1)))
    )
    replicated_df = summary_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.greatest(n_salts - 1, F.lit(0))))
    )
    return _null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_piece"], "inner"
    ).drop("_piece", "_pieces")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*key_aliases.values())
