"""CLI entry point: `python -m rowcast JOB ...`, or `spark-submit rowcast/__main__.py JOB ...`."""

import argparse
import json
import logging
import sys
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rowcast.jobs import archive, prepare, publish, score
from rowcast.jobs.end_to_end import run_all
from rowcast.jobs.handover import export_model
from rowcast.jobs.rank import rank_saved_models
from rowcast.jobs.retrain import retrain
from rowcast.jobs.round_trip import SMOKE_TEST_ROWS, run_smoke_test
from rowcast.jobs.split import split_dataset
from rowcast.jobs.train import train
from rowcast.operators.splits import DEFAULT_FOLDS, DEFAULT_FRACTION, DEFAULT_SEED
from rowcast.plans.catalogue import QUERIES, describe_queries
from rowcast.sources.csv_files import MULTILINE_SETTING
from rowcast.sources.model_store import (
    ModelNotFoundError,
    load_latest_model,
    save_model,
)
from rowcast.sources.storage import exists, require_disjoint_paths
from rowcast.sources.tables import write_table
from rowcast.sources.topics import Topic, open_topic
from rowcast.spec import HEALTH_SURVEY, FeatureSpec
from rowcast.streaming import landing, monitors, records
from rowcast.streaming.lifecycle import await_termination
from rowcast.training.fitting import DEFAULT_ROWS_PER_PARTITION
from rowcast.training.selection import DEFAULT_GRIDS, DEFAULT_PARALLELISM
from rowcast.training.spark_ml import import_pipeline_model

type Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 100

# The JVM does not JIT-compile methods above this size, which Spark codegen exceeds on wide tables.
_METHOD_SIZE_SETTING = "spark.sql.codegen.hugeMethodLimit"
_JIT_METHOD_SIZE_LIMIT = "8000"

_TRAFFIC_MONITORS = {
    "intake": monitors.intake_counts,
    "profiles": monitors.distinct_profiles,
}
_MODEL_MONITORS = {"classes": monitors.class_windows, "drift": monitors.feature_drift}


def _load_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _load_spec(path: str) -> FeatureSpec:
    return FeatureSpec(**_load_json(path))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_TOPIC_HELP = "kafka://host:port/name, or a folder"
_ARGUMENTS = {
    "rows": {"help": "a file or folder of Parquet, or of CSV with a header"},
    "files": {
        "help": "CSV files, each with its own header (a file, a folder or a pattern)"
    },
    "offline": {"help": "folder for the rows to train on; replaced"},
    "online": {"help": "folder for the rows held back; replaced"},
    "model": {"help": "folder of the saved model"},
    "saved_pipeline": {"help": "folder of a saved Spark ML PipelineModel"},
    "input_topic": {"help": f"topic of feature messages: {_TOPIC_HELP}"},
    "output_topic": {"help": f"topic of predictions: {_TOPIC_HELP}"},
    "checkpoint": {"help": "folder in which the stream records its progress"},
    "output": {"help": "folder for the result; replaced"},
    "quarantine": {"help": "folder for what is set aside; replaced"},
    "folder": {"help": "new folder for everything that the four jobs write"},
    "table": {"help": "folder of the table that the stream keeps up to date"},
    "summary": {
        "choices": [*_TRAFFIC_MONITORS, *_MODEL_MONITORS],
        "help": "what to watch",
    },
    "kind": {
        "choices": ["predictions", *_TRAFFIC_MONITORS, *_MODEL_MONITORS],
        "help": "what the table holds",
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "data": {"help": "folder that holds the tables as <name>.parquet"},
    "--output": {"help": "write the whole result to this folder as Parquet; replaced"},
    "--report": {
        "help": "new folder for the whole report (default: one in Spark's warehouse)"
    },
    "--multiline": {
        "action": "store_true",
        "help": "let quoted CSV cells hold line breaks",
    },
    "--keyed": {
        "action": "store_true",
        "help": "send each row's key as the message key",
    },
    "--model": {"help": "folder of the saved model; needed for classes and drift"},
    "--dead-letters": {
        "help": "divert the messages that cannot be scored to this folder"
    },
    "--fraction": {
        "type": float,
        "default": DEFAULT_FRACTION,
        "help": "share to send online",
    },
    "--holdout": {
        "type": float,
        "default": DEFAULT_FRACTION,
        "help": "share of rows to hold out",
    },
    "--folds": {
        "type": int,
        "default": DEFAULT_FOLDS,
        "help": "cross-validation folds",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of all random draws",
    },
    "--parallelism": {
        "type": int,
        "default": DEFAULT_PARALLELISM,
        "help": "fits that run at once",
    },
    "--rows-per-partition": {
        "type": int,
        "default": DEFAULT_ROWS_PER_PARTITION,
        "help": "clean rows for each task of a fit",
    },
    "--sample-rows": {
        "type": int,
        "help": "train on about this many rows instead of all",
    },
    "--grids": {
        "type": _load_json,
        "default": DEFAULT_GRIDS,
        "help": 'JSON file of settings to try, like {"DecisionTree": {"maxDepth": [5, 10]}}',
    },
    "--limit": {"type": int, "help": "send only this many messages; 0 sends none"},
    "--first-start": {
        "choices": ["latest", "earliest"],
        "default": "latest",
        "help": "where to begin when there is no checkpoint yet",
    },
    "--trace": {
        "action": "store_true",
        "help": "key each prediction by its input and model",
    },
    "--bounded": {
        "action": "store_true",
        "help": "stop after catching up with the topic",
    },
    "--topic-option": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "option for Spark's Kafka connector or file source; may be repeated",
    },
    "--spec": {
        "type": _load_spec,
        "default": HEALTH_SURVEY,
        "help": "JSON file with another feature specification than the health survey's",
    },
    "--spark-ui": {
        "action": "store_true",
        "help": "serve Spark's web page while the job runs",
    },
}

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], object], Sequence[str]]
] = {}


def _command(name: str, usage: str):
    """Register a job as subcommand `name` with the `usage` arguments and its docstring as help."""

    def register(job: Callable[[SparkSession, Arguments], object]):
        arguments = usage.split()
        csv_flags = ["--multiline"] if "rows" in arguments else []
        _COMMANDS[name] = job, [*arguments, *csv_flags, "--spec", "--spark-ui"]
        return job

    return register


def _open_topic_from_args(args: Arguments, arg_name: str) -> Topic:
    return open_topic(getattr(args, arg_name), dict(args.topic_option))


def _save_report(report_df: DataFrame, args: Arguments) -> DataFrame:
    """Write the full report to Parquet, since only its first rows are printed."""
    spark = report_df.sparkSession
    report_name = (
        f"{args.job_name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    path = (
        args.report
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/rowcast-reports/{report_name}"
    )
    report_df.write.parquet(path)
    print(f"The whole report is in {path}")
    return report_df


def _build_monitor(spark: SparkSession, args: Arguments, name: str) -> monitors.Monitor:
    if name in _TRAFFIC_MONITORS:
        return _TRAFFIC_MONITORS[name](args.spec)
    if args.model is None:
        raise ValueError(f"the {name} monitor needs --model")
    return _MODEL_MONITORS[name](load_latest_model(spark, args.model, args.spec))


@_command("split", "rows offline online --fraction --seed --report")
def _split(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split raw rows into offline and online CSV datasets that keep the class shares."""
    output_paths = args.offline, args.online
    report = split_dataset(
        spark, args.rows, *output_paths, args.fraction, args.seed, args.spec
    )
    return _save_report(report.classes, args)


@_command(
    "train",
    "rows model --folds --holdout --seed --grids --parallelism --rows-per-partition --sample-rows",
)
def _train(spark: SparkSession, args: Arguments) -> dict:
    """Tune the model families by cross-validation and save the winner."""
    tuning_args = (
        args.folds,
        args.holdout,
        args.seed,
        args.spec,
        args.grids,
        args.parallelism,
    )
    size_options = {
        "rows_per_partition": args.rows_per_partition,
        "sample_rows": args.sample_rows,
    }
    return asdict(train(spark, args.rows, args.model, *tuning_args, **size_options))


@_command("retrain", "rows model --seed --grids")
def _retrain(spark: SparkSession, args: Arguments) -> dict:
    """Train a new model, and serve it only if it beats the current one on rows held back."""
    return asdict(
        retrain(spark, args.rows, args.model, args.seed, args.spec, args.grids).decision
    )


@_command("publish-files", "files input_topic --limit --report --topic-option")
def _publish_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Send CSV files as messages, stopping each file at its first non-numeric cell."""
    topic = _open_topic_from_args(args, "input_topic")
    report = publish.publish_files(spark, args.files, topic, args.limit, args.spec)
    file_report_df = _save_report(report.files, args)
    if report.n_refused or report.n_stopped:
        raise ValueError(
            f"{report.n_refused} files were refused and {report.n_stopped} stopped early; "
            f"{report.n_sent} messages were sent"
        )
    return file_report_df


@_command("publish-table", "rows input_topic quarantine --limit --keyed --topic-option")
def _publish_table(spark: SparkSession, args: Arguments) -> dict:
    """Send a table as messages, setting aside rows with non-numeric cells."""
    publish_args = (
        spark,
        args.rows,
        _open_topic_from_args(args, "input_topic"),
        args.quarantine,
    )
    return asdict(
        publish.publish_table(*publish_args, args.limit, args.spec, keyed=args.keyed)
    )


@_command(
    "score-stream",
    "input_topic output_topic model checkpoint --first-start --trace --bounded --topic-option",
)
def _score_stream(spark: SparkSession, args: Arguments) -> None:
    """Answer every scorable message with its predicted class, until stopped."""
    topics = _open_topic_from_args(args, "input_topic"), _open_topic_from_args(
        args, "output_topic"
    )
    options = {
        "first_start": args.first_start,
        "trace": args.trace,
        "bounded": args.bounded,
    }
    await_termination(
        score.start_scorer(
            spark, *topics, args.model, args.checkpoint, args.spec, **options
        )
    )


@_command("score-table", "rows model output")
def _score_table(spark: SparkSession, args: Arguments) -> dict:
    """Write class probabilities and a prediction for every scorable row."""
    return {
        "n_scored": score.score_table(
            spark, args.rows, args.model, args.output, args.spec
        )
    }


@_command(
    "smoke-test",
    "rows input_topic output_topic model checkpoint --limit --topic-option",
)
def _smoke_test(spark: SparkSession, args: Arguments) -> DataFrame:
    """Follow the first 20 rows through a scorer, to check a deployment."""
    topics = _open_topic_from_args(args, "input_topic"), _open_topic_from_args(
        args, "output_topic"
    )
    limit = SMOKE_TEST_ROWS if args.limit is None else args.limit
    return run_smoke_test(
        spark, args.rows, *topics, args.model, args.checkpoint, limit, args.spec
    )


@_command("run-all", "rows folder --seed --grids")
def _run_all(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split, train, publish and score in turn, and count what became of the rows."""
    outcomes_df = run_all(
        spark, args.rows, args.folder, args.seed, args.spec, args.grids
    )
    return (
        outcomes_df.groupBy("outcome", "prediction")
        .count()
        .orderBy("outcome", "prediction")
    )


@_command("prepare", "rows output")
def _prepare(spark: SparkSession, args: Arguments) -> dict:
    """Write the complete rows as a typed, labelled table."""
    return asdict(prepare.prepare_table(spark, args.rows, args.output, args.spec))


@_command("list-dropped", "rows quarantine")
def _list_dropped(spark: SparkSession, args: Arguments) -> dict:
    """Write the rows that cleaning drops, with the cells to blame."""
    n_dropped = prepare.quarantine_incomplete(
        spark, args.rows, args.quarantine, args.spec
    )
    return {"n_dropped": n_dropped}


@_command("clean-files", "files output --report")
def _clean_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the complete lines of CSV files with differing headers as one typed table."""
    return _save_report(
        prepare.clean_files(spark, args.files, args.output, args.spec), args
    )


@_command("rank", "rows model output --folds")
def _rank(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the saved models on fresh labelled rows, and write a report."""
    ranking_df = rank_saved_models(
        spark, args.rows, args.model, args.output, args.folds, args.spec
    )
    return ranking_df.orderBy("place")


@_command("load-archive", "output_topic output quarantine --topic-option")
def _load_archive(spark: SparkSession, args: Arguments) -> dict:
    """Load past predictions into a table, collapsing those that were written more than once."""
    topic = _open_topic_from_args(args, "output_topic")
    return asdict(
        archive.load_archive(spark, topic, args.output, args.quarantine, args.spec)
    )


@_command("backfill", "output_topic model output --topic-option")
def _backfill(spark: SparkSession, args: Arguments) -> dict:
    """Score past predictions again with the current model."""
    topic = _open_topic_from_args(args, "output_topic")
    return {
        "n_rescored": archive.backfill(spark, topic, args.model, args.output, args.spec)
    }


@_command("import-model", "saved_pipeline model")
def _import_model(spark: SparkSession, args: Arguments) -> dict:
    """Take over a model that was trained and saved with plain Spark ML."""
    model = import_pipeline_model(
        spark, PipelineModel.load(args.saved_pipeline), args.spec
    )
    return {
        "model_id": save_model(spark, model, args.model).model_id,
        "model_family": model.family,
    }


@_command("export-model", "model saved_pipeline")
def _export_model(spark: SparkSession, args: Arguments) -> dict:
    """Save the current model in the form that plain Spark ML loads, replacing an earlier export."""
    model = load_latest_model(spark, args.model, args.spec)
    export_model(spark, model, args.saved_pipeline)
    return {"model_id": model.model_id, "model_family": model.family}


@_command(
    "land", "input_topic table checkpoint --dead-letters --bounded --topic-option"
)
def _land(spark: SparkSession, args: Arguments) -> None:
    """Append the messages of a topic to a typed table."""
    common_args = (
        spark,
        _open_topic_from_args(args, "input_topic"),
        args.spec,
        args.table,
    )
    if args.dead_letters is None:
        await_termination(
            landing.start_decoder(*common_args, args.checkpoint, bounded=args.bounded)
        )
    else:
        paths = args.dead_letters, args.checkpoint
        await_termination(
            landing.start_dead_letter_router(*common_args, *paths, bounded=args.bounded)
        )


@_command(
    "track-predictions", "input_topic model table checkpoint --bounded --topic-option"
)
def _track_predictions(spark: SparkSession, args: Arguments) -> None:
    """Keep a table with one prediction per record, however often the record is delivered."""
    source = _open_topic_from_args(args, "input_topic")
    model = load_latest_model(spark, args.model, args.spec)
    paths = args.table, args.checkpoint
    await_termination(
        records.start_prediction_table(
            spark, source, model, *paths, bounded=args.bounded
        )
    )


@_command(
    "monitor", "summary input_topic table checkpoint --model --bounded --topic-option"
)
def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of hourly intake, distinct profiles, predicted classes or feature drift."""
    monitor = _build_monitor(spark, args, args.summary)
    source = _open_topic_from_args(args, "input_topic")
    await_termination(
        monitor.start(spark, source, args.table, args.checkpoint, bounded=args.bounded)
    )


@_command("snapshot", "kind table output --model")
def _snapshot(spark: SparkSession, args: Arguments) -> dict:
    """Copy the current rows of a prediction table or a monitor to plain Parquet."""
    require_disjoint_paths(spark, args.table, args.output)
    if args.kind == "predictions":
        snapshot_df = records.read_prediction_table(spark, args.table)
    else:
        snapshot_df = _build_monitor(spark, args, args.kind).read(spark, args.table)
    return {"n_rows": write_table(snapshot_df, args.output)}


@_command("query", "name data --output")
def _query(spark: SparkSession, args: Arguments) -> DataFrame | dict:
    """Run a ready-made query over a data folder of the health survey."""
    if args.output is None:
        return QUERIES[args.name](spark, args.data)
    require_disjoint_paths(spark, args.data, args.output)
    return {"n_rows": write_table(QUERIES[args.name](spark, args.data), args.output)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowcast")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, job_name=name)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = f"queries:\n{describe_queries()}"
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its report. Cluster settings come from `spark-submit`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowcast").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"rowcast {args.job_name}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()
    spark.conf.set(
        _METHOD_SIZE_SETTING,
        spark.conf.get(_METHOD_SIZE_SETTING, _JIT_METHOD_SIZE_LIMIT),
    )
    if getattr(args, "multiline", False):
        spark.conf.set(MULTILINE_SETTING, True)
    try:
        if getattr(args, "report", None) and exists(spark, args.report):
            raise ValueError(f"{args.report} exists already")
        report = args.job(spark, args)
    except KeyboardInterrupt:
        return 130
    except (AnalysisException, ModelNotFoundError, ValueError) as error:
        print(f"rowcast {args.job_name}: {error}", file=sys.stderr)
        return 1
    if isinstance(report, DataFrame):
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif report is not None:
        print(json.dumps(report, indent=2))
    return 0
