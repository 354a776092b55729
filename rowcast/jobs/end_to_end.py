"""Run all four jobs in sequence, from a raw table to streaming predictions on the holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.jobs.publish import publish_table
from rowcast.jobs.score import read_traces, start_scorer
from rowcast.jobs.split import split_dataset
from rowcast.jobs.train import train
from rowcast.operators.splits import DEFAULT_SEED, with_stratum
from rowcast.sources import tables
from rowcast.sources.csv_files import read_csv
from rowcast.sources.storage import exists
from rowcast.sources.topics import FolderTopic
from rowcast.spec import HEALTH_SURVEY, FeatureSpec
from rowcast.streaming.lifecycle import await_termination
from rowcast.training.selection import DEFAULT_GRIDS, Grids


def run_all(
    spark: SparkSession,
    source: tables.Rows,
    folder: str,
    seed: int = DEFAULT_SEED,
    spec: FeatureSpec = HEALTH_SURVEY,
    grids: Grids = DEFAULT_GRIDS,
) -> DataFrame:
    """Split, train, publish and score. Each job reads its upstream output under `folder`.

    Returns the key, `label`, `outcome` and `prediction` of every input row. The outcome is one of
    'offline', 'rejected' (by the publisher), 'dropped' (by the scorer) or 'scored'.
    """
    offline_path = f"{folder}/offline"
    online_path = f"{folder}/online"
    model_dir = f"{folder}/model"
    quarantine_path = f"{folder}/quarantine"
    requests = FolderTopic(f"{folder}/requests")
    predictions = FolderTopic(f"{folder}/predictions")
    if exists(spark, requests.path):
        raise ValueError(
            f"{folder} holds the topics of an earlier run; give a new folder"
        )

    raw_df = tables.read_keyed_rows(spark, source, spec)
    tables.validate_output_paths(
        spark, source, offline_path, online_path, quarantine_path
    )
    split_dataset(spark, raw_df, offline_path, online_path, seed=seed, spec=spec)
    train(spark, offline_path, model_dir, seed=seed, spec=spec, grids=grids)
    publish_table(spark, online_path, requests, quarantine_path, spec=spec, keyed=True)
    scorer = start_scorer(
        spark,
        requests,
        predictions,
        model_dir,
        f"{folder}/checkpoint",
        spec,
        first_start="earliest",
        trace=True,
        bounded=True,
    )
    await_termination(scorer)

    def read_labels(path: str) -> DataFrame:
        split_df = tables.read_rows(spark, read_csv(spark, path), spec)
        return with_stratum(split_df, spec).select(
            spec.key, F.col("stratum").alias("label")
        )

    scored_df = read_traces(spark, predictions).select(
        F.col("input_key").alias(spec.key),
        F.lit("scored").alias("outcome"),
        "prediction",
    )
    rejected_df = spark.read.parquet(quarantine_path).select(
        spec.key, F.lit("rejected").alias("outcome")
    )
    processed_df = scored_df.unionByName(rejected_df, allowMissingColumns=True)
    online_df = (
        read_labels(online_path)
        .join(processed_df, spec.key, "left")
        .fillna({"outcome": "dropped"})
    )
    offline_df = read_labels(offline_path).withColumn("outcome", F.lit("offline"))
    outcomes_df = online_df.unionByName(offline_df, allowMissingColumns=True)
    return outcomes_df.withColumn(
        spec.key, F.col(spec.key).cast(tables.key_type(raw_df, spec))
    )
