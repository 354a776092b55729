"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last preserve their input columns. See `rowcast.llm.queries` for the tables.

Run it with `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.execution import repartition_if_small
from rowcast.llm.decontamination import drop_contaminated
from rowcast.llm.language import fit_language_model, filter_by_language
from rowcast.llm.near_duplicates import drop_near_duplicates
from rowcast.llm.personal_data import redact_personal_data
from rowcast.llm.queries import piece_digests
from rowcast.plans.inputs import table
from rowcast.sources import staging


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likely to be in one of the languages labelled in `lang`.

    Documents whose text is null or has no letters are dropped. Unlabelled documents can still pass.
    If no document is labelled, no language can be ruled out, so all texts with a letter are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data and recompute `n_chars`. All rows are kept, and null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, SentencePiece `ids`, token count and round-trip digests.

    Null or empty text yields only the end-of-sequence id.
    """
    return piece_digests(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each result as Parquet for the next stage to read."""
    docs = repartition_if_small(table(spark, sf_dir, "documents"), "doc_id")
    *intermediate_stages, (_, final_stage) = STAGES
    with staging.scratch(spark, "corpus") as temp_staging:
        for _, stage in intermediate_stages:
            docs = repartition_if_small(
                temp_staging.table(stage(spark, docs, sf_dir)), "doc_id"
            )
        return staging.create_persistent_staging(spark, "corpus").table(
            final_stage(spark, docs, sf_dir)
        )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("rowcast corpus").config(
        "spark.ui.enabled", False
    )
    run(builder.getOrCreate(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
