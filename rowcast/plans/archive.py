"""Queries over the captured output topic: archived predictions, latency and rescoring."""

from pyspark.sql import DataFrame, SparkSession

from rowcast.distributed.workspace import new_work_dir
from rowcast.jobs.archive import backfill, load_archive, read_outputs
from rowcast.operators import archive
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC

_ZONED_TIME = (
    r'"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}(Z|[+-]\d\d:\d\d)"'
)

_OUTPUTS_SQL = f"""{sql.decode_messages_ctes("scored_archive")},
    results AS (
        SELECT msg_value,
            (any_value(text) FILTER (key = 'prediction' AND text IN ('0', '1', '2')))::INT
                AS old_prediction,
            try_cast(trim(any_value(text) FILTER (
                key = 'ingest_timestamp' AND regexp_full_match(text, '{_ZONED_TIME}')), '"')
                AS TIMESTAMPTZ) AS ingest_timestamp
        FROM fields GROUP BY msg_value),
    outputs AS (
        SELECT msg_value, {sql.FEATURES}, old_prediction, ingest_timestamp,
            min(msg_ts) AS first_written, count(DISTINCT (partition_id, msg_offset)) AS n_records
        FROM decoded JOIN results USING (msg_value)
        WHERE {sql.IS_SCORABLE} AND old_prediction IS NOT NULL AND ingest_timestamp IS NOT NULL
        GROUP BY ALL)"""


def archive_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the output topic into a table with one row per prediction, and return that table."""
    work_dir = new_work_dir(spark, "archive")
    topic = inputs.open_captured_topic(data_dir, "scored_archive")
    load_archive(spark, topic, f"{work_dir}/predictions", f"{work_dir}/unreadable")
    return spark.read.parquet(f"{work_dir}/predictions")


ARCHIVE_TO_TABLE_SQL = f"""
    WITH {_OUTPUTS_SQL}
    SELECT {sql.FEATURES}, old_prediction AS prediction, ingest_timestamp, first_written, n_records
    FROM outputs"""


def rescore_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill past predictions with the current model, and count how many change class."""
    output_dir = new_work_dir(spark, "backfill")
    backfill(
        spark,
        inputs.open_captured_topic(data_dir, "scored_archive"),
        data_dir,
        output_dir,
    )
    return archive.daily_class_transitions(spark.read.parquet(output_dir))


RESCORE_ARCHIVE_SQL = f"""
    WITH RECURSIVE {_OUTPUTS_SQL}, {sql.scored("outputs")},
    changes AS (
        SELECT {sql.utc_date("ingest_timestamp")} AS ingest_date, old_prediction,
            prediction AS new_prediction, count(*) AS n_messages
        FROM scored GROUP BY ALL)
    SELECT *, n_messages / sum(n_messages) OVER (PARTITION BY ingest_date, old_prediction)
        AS old_share
    FROM changes"""


def scoring_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily median and tail latency from input message to published prediction."""
    outputs = read_outputs(
        spark, inputs.open_captured_topic(data_dir, "scored_archive"), SPEC
    )
    return archive.daily_latency(archive.predictions(outputs, SPEC))


SCORING_LATENCY_QUANTILES_SQL = f"""
    WITH {_OUTPUTS_SQL},
    days AS (
        SELECT {sql.utc_date("ingest_timestamp")} AS ingest_date, count(*) AS n_messages,
            list_sort(list(epoch_us(first_written) - epoch_us(ingest_timestamp))) AS ascending
        FROM outputs GROUP BY 1)
    SELECT ingest_date, n_messages, ascending[(50 * n_messages + 99) // 100] AS p50_micros,
        ascending[(95 * n_messages + 99) // 100] AS p95_micros,
        ascending[(99 * n_messages + 99) // 100] AS p99_micros, ascending[-1] AS max_micros
    FROM days"""
