"""Plans that run each streaming job over the captured input topic until it has caught up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.workspace import new_work_dir
from rowcast.jobs.score import start_scorer
from rowcast.operators.messages import decode_outputs
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC
from rowcast.sources.topics import RECORD_KEY, FolderTopic
from rowcast.streaming import landing, monitors, records
from rowcast.streaming.lifecycle import await_termination


def score_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the input topic from the earliest offsets and return the decoded output messages."""
    work_dir = new_work_dir(spark, "scorer")
    source = inputs.open_feed_topic(spark, data_dir)
    sink = FolderTopic(f"{work_dir}/predictions")
    scorer_args = spark, source, sink, data_dir, f"{work_dir}/checkpoint"
    await_termination(start_scorer(*scorer_args, first_start="earliest", bounded=True))
    return decode_outputs(sink.read(spark), SPEC).select(
        F.col("msg_value").cast("string").alias("message"),
        *SPEC.feature_columns,
        "prediction",
        "ingest_timestamp",
    )


# Omits the message text because its exact serialization is unspecified.
SCORED_MESSAGES_SQL = f"""
    WITH RECURSIVE {sql.FEED_CTES}, {sql.scored("scorable")}
    SELECT {sql.FEATURES}, prediction,
        msg_ts - to_microseconds((epoch_us(msg_ts) % 1000 + 1000) % 1000) AS ingest_timestamp
    FROM scored"""


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every input message into a typed row and return the landing table."""
    work_dir = new_work_dir(spark, "decoder")
    source = inputs.open_feed_topic(spark, data_dir)
    table_path = f"{work_dir}/rows"
    await_termination(
        landing.start_decoder(
            spark, source, SPEC, table_path, f"{work_dir}/checkpoint", bounded=True
        )
    )
    return spark.read.parquet(table_path)


STREAM_DECODE_SQL = f"""
    WITH {sql.FEED_CTES}
    SELECT partition_id, msg_offset, msg_ts AS ingest_timestamp, {sql.FEATURES} FROM decoded"""


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages the scorer would drop and return them with the rejection reason."""
    work_dir = new_work_dir(spark, "dead-letters")
    source = inputs.open_feed_topic(spark, data_dir)
    quarantine_path = f"{work_dir}/quarantine"
    paths = f"{work_dir}/rows", quarantine_path, f"{work_dir}/checkpoint"
    await_termination(
        landing.start_dead_letter_router(spark, source, SPEC, *paths, bounded=True)
    )
    return spark.read.parquet(quarantine_path).select(
        *RECORD_KEY, "n_bytes", "reason", "n_missing", "first_missing"
    )


STREAM_DEAD_LETTERS_SQL = f"""
    WITH {sql.FEED_CTES},
    rejected AS (
        SELECT partition_id, msg_offset, coalesce(octet_length(msg_value), 0)::INT AS n_bytes,
            CASE WHEN body IS NOT NULL THEN [name FOR name IN [
                {sql.render_per_field("CASE WHEN coalesce(isnan({column}), true) THEN '{column}' END")}
            ] IF name IS NOT NULL] END AS missing
        FROM decoded LEFT JOIN objects USING (msg_value) WHERE NOT {sql.IS_SCORABLE})
    SELECT partition_id, msg_offset, n_bytes,
        CASE WHEN n_bytes = 0 THEN 'empty' WHEN missing IS NULL THEN 'not_object'
             ELSE 'incomplete' END AS reason,
        len(missing)::INT AS n_missing, missing[1] AS first_missing
    FROM rejected"""


def stream_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages received, kept and dropped per hour."""
    return _run_monitor_to_completion(spark, data_dir, monitors.intake_counts(SPEC))


STREAM_INTAKE_COUNTS_SQL = f"""
    WITH {sql.FEED_CTES}
    SELECT to_timestamp(floor(epoch(msg_ts) / 3600) * 3600) AS hour_start, count(*) AS n_received,
        count(*) FILTER ({sql.IS_SCORABLE}) AS n_kept, n_received - n_kept AS n_dropped,
        sum(coalesce(octet_length(msg_value), 0))::BIGINT AS n_bytes
    FROM decoded GROUP BY 1"""


def stream_class_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class distribution over one-hour windows sliding every 15 minutes."""
    monitor = monitors.class_windows(inputs.get_latest_model(spark, data_dir))
    return _run_monitor_to_completion(spark, data_dir, monitor).withColumn(
        "share2", F.expr("n2 / n_scored")
    )


STREAM_CLASS_WINDOWS_SQL = f"""
    WITH RECURSIVE {sql.FEED_CTES}, {sql.scored("scorable")}
    SELECT to_timestamp((floor(epoch(msg_ts) / 900) - back) * 900) AS window_start,
        count(*) AS n_scored, count(*) FILTER (prediction = 0) AS n0,
        count(*) FILTER (prediction = 1) AS n1, count(*) FILTER (prediction = 2) AS n2,
        n2 / n_scored AS share2
    FROM (SELECT msg_ts, prediction, unnest([0, 1, 2, 3]) AS back FROM scored) GROUP BY 1"""


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of continuous features from the current model's mean and std."""
    return _run_monitor_to_completion(
        spark,
        data_dir,
        monitors.feature_drift(inputs.get_latest_model(spark, data_dir)),
    )


STREAM_FEATURE_DRIFT_SQL = f"""
    WITH {sql.FEED_CTES},
    finite AS (SELECT * FROM decoded WHERE {sql.IS_FINITE}),
    scaled AS (SELECT * REPLACE ({sql.SCALED}) FROM finite, {sql.latest_models_subquery()})
    SELECT {sql.utc_date("msg_ts")} AS msg_date, feature, count(*) AS n_messages,
        avg(value) AS scaled_mean, stddev(value) AS scaled_std
    FROM {sql.unpivot("scaled", SPEC.continuous)} GROUP BY 1, 2"""


def stream_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct feature vectors per day to distinguish new traffic from replays."""
    return _run_monitor_to_completion(spark, data_dir, monitors.distinct_profiles(SPEC))


EXACT_PROFILE_COUNTS_SQL = f"""
    WITH {sql.FEED_CTES}
    SELECT {sql.utc_date("msg_ts")} AS msg_date, count(*) AS n_messages,
        count(DISTINCT [{sql.FEATURES}]) AS n_profiles
    FROM scorable GROUP BY 1"""


def stream_publish_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the input topic into publishing runs, with record counts and throughput."""
    work_dir = new_work_dir(spark, "runs")
    source = inputs.open_captured_topic(data_dir, "feed_messages")
    table_path = f"{work_dir}/activity"
    await_termination(
        records.start_activity_table(
            spark, source, table_path, f"{work_dir}/checkpoint", bounded=True
        )
    )
    return records.publishing_runs(spark, table_path)


STREAM_PUBLISH_RUNS_SQL = """
    WITH gaps AS (
        SELECT *, epoch_us(msg_ts) - lag(epoch_us(msg_ts))
            OVER (PARTITION BY partition_id ORDER BY msg_ts) AS gap
        FROM (SELECT DISTINCT partition_id, msg_offset, msg_ts FROM feed_messages)),
    runs AS (
        SELECT *, count(*) FILTER (gap > 60000000)
            OVER (PARTITION BY partition_id ORDER BY msg_ts) AS run
        FROM gaps)
    SELECT partition_id, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS n_records,
        n_records / nullif((epoch_us(last_ts) - epoch_us(first_ts)) / 1e6, 0) AS per_second
    FROM runs GROUP BY partition_id, run"""


def _run_monitor_to_completion(
    spark: SparkSession, data_dir: str, monitor: monitors.Monitor
) -> DataFrame:
    """Run a monitor until it has processed all messages and return its output table."""
    work_dir = new_work_dir(spark, "monitor")
    source = inputs.open_feed_topic(spark, data_dir)
    table_path = f"{work_dir}/table"
    await_termination(
        monitor.start(spark, source, table_path, f"{work_dir}/checkpoint", bounded=True)
    )
    return monitor.read(spark, table_path)
