"""Plans that publish the survey and the delivered CSV files, and test the scorer end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.workspace import new_work_dir
from rowcast.jobs import publish
from rowcast.jobs.round_trip import SMOKE_TEST_ROWS, run_round_trip, run_smoke_test
from rowcast.operators.messages import decode_inputs
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC
from rowcast.sources.topics import FolderTopic, open_topic

# Config keys for the live round trip's topic URIs, e.g. `kafka://host:9092/health_data`.
INPUT_TOPIC_SETTING = "spark.rowcast.inputTopic"
OUTPUT_TOPIC_SETTING = "spark.rowcast.outputTopic"


def publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivered CSV files and return each message with its decoded features."""
    topic = FolderTopic(new_work_dir(spark, "topic"))
    publish.publish_files(spark, inputs.csv_lines(spark, data_dir), topic)
    return decode_inputs(topic.read(spark), SPEC).select(
        F.col("partition_id").alias("file_id"),
        F.col("msg_offset").alias("line_no"),
        F.col("msg_value").cast("string").alias("message"),
        *SPEC.feature_columns,
    )


_SENT_LINES_SQL = f"""
    WITH {sql.FILES_CTES},
    checked AS (
        SELECT file_id, line_no, {sql.AS_NUMBERS}, {sql.FIRST_BAD_FEATURE} AS bad_feature
        FROM bound_lines WHERE list_has_all(header, {sql.FEATURE_NAMES})),
    sent AS (
        SELECT * FROM checked
        QUALIFY count(bad_feature) OVER (PARTITION BY file_id ORDER BY line_no) = 0)"""

# Omits the message text because its exact serialization is unspecified.
PUBLISHED_LINES_SQL = (
    f"{_SENT_LINES_SQL} SELECT file_id, line_no, {sql.FEATURES} FROM sent"
)


def publish_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivered CSV files and return each file's sent count and first invalid line."""
    topic = FolderTopic(new_work_dir(spark, "topic"))
    files = publish.publish_files(spark, inputs.csv_lines(spark, data_dir), topic).files
    sent_counts = (
        topic.read(spark).groupBy(F.col("partition_id").alias("file_id")).count()
    )
    return files.join(sent_counts, "file_id", "left").select(
        "file_id",
        "accepted",
        "n_data_lines",
        F.zeroifnull("count").alias("n_sent"),
        "stopped_at",
    )


PUBLISH_OUTCOMES_SQL = f"""{_SENT_LINES_SQL}
    SELECT file_id, list_has_all(header, {sql.FEATURE_NAMES}) AS accepted, n_data_lines,
        (SELECT count(*) FROM sent WHERE file_id = headers.file_id) AS n_sent,
        (SELECT min(line_no) FROM checked
         WHERE file_id = headers.file_id AND bad_feature IS NOT NULL) AS stopped_at
    FROM headers"""


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the survey and return each row's message or, if rejected, its invalid feature.

    Records are keyed here only so that each message can be matched to its source row.
    """
    work_dir = new_work_dir(spark, "publish")
    topic = FolderTopic(f"{work_dir}/topic")
    quarantine_path = f"{work_dir}/quarantine"
    source_path = inputs.table_path(data_dir, "survey_rows")
    publish.publish_table(spark, source_path, topic, quarantine_path, keyed=True)
    message = F.col("msg_value").cast("string")
    sent = topic.read(spark).select(
        F.col("msg_key").cast("string").cast("bigint").alias("row_id"),
        F.lit(True).alias("sent"),
        F.regexp_count(message, F.lit(":null")).alias("n_nulls"),
        message.alias("message"),
    )
    rejected = spark.read.parquet(quarantine_path).select(
        "row_id", F.lit(False).alias("sent"), "bad_feature"
    )
    return rejected.unionByName(sent, allowMissingColumns=True)


# Omits the message text because its exact serialization is unspecified.
PUBLISHED_ROWS_SQL = f"""
    WITH {sql.SURVEY_CTES}
    SELECT row_id, bad_feature IS NULL AS sent, bad_feature,
        CASE WHEN sent THEN {sql.render_per_field("({column} IS NULL)::INT", joiner=" + ")} END AS n_nulls
    FROM typed"""


def smoke_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test a deployment by sending the first 20 rows through the scorer."""
    work_dir = new_work_dir(spark, "smoke-test")
    topics = FolderTopic(f"{work_dir}/requests"), FolderTopic(f"{work_dir}/predictions")
    rows = inputs.table(spark, data_dir, "survey_rows")
    return run_smoke_test(spark, rows, *topics, data_dir, f"{work_dir}/checkpoint")


_ANSWERS_SQL = sql.scored(f"(SELECT * FROM sent WHERE {sql.IS_SCORABLE})")

SMOKE_TEST_JOB_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES},
    sent AS (SELECT * FROM typed WHERE bad_feature IS NULL ORDER BY row_id LIMIT {SMOKE_TEST_ROWS}),
    {_ANSWERS_SQL}
    SELECT row_id, (row_number() OVER (ORDER BY row_id))::INT AS send_no,
        prediction IS NOT NULL AS scored, prediction
    FROM sent LEFT JOIN scored USING (row_id)"""


def live_topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole survey to a running scorer and return each published row's prediction.

    The topics come from the session configs `spark.rowcast.inputTopic` and
    `spark.rowcast.outputTopic`. Each defaults to a new folder-backed topic.
    """
    work_dir = new_work_dir(spark, "round-trip")
    input_topic = open_topic(
        spark.conf.get(INPUT_TOPIC_SETTING, f"{work_dir}/requests")
    )
    output_topic = open_topic(
        spark.conf.get(OUTPUT_TOPIC_SETTING, f"{work_dir}/predictions")
    )
    source_path = inputs.table_path(data_dir, "survey_rows")
    return run_round_trip(
        spark,
        source_path,
        input_topic,
        output_topic,
        data_dir,
        f"{work_dir}/checkpoint",
    )


LIVE_TOPIC_ROUND_TRIP_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES}, sent AS (SELECT * FROM typed WHERE bad_feature IS NULL),
    {_ANSWERS_SQL}
    SELECT row_id, prediction IS NOT NULL AS scored, prediction
    FROM sent LEFT JOIN scored USING (row_id)"""
