"""Predefined corpus queries over a data directory with tables stored as `<name>.parquet`.

* `documents`: `doc_id`, `text`, `lang`, `source` and `n_chars`;
* `pages`: `page_id`, `url` and `html`;
* `benchmark`: `item_id` and `text`.

Tokenizer files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.execution import repartition_if_small
from rowcast.distributed.workspace import new_work_dir
from rowcast.llm import token_store, warc
from rowcast.llm.anchors import BASE_KINDS
from rowcast.llm.decontamination import find_contamination
from rowcast.llm.language import fit_language_model, with_language
from rowcast.llm.near_duplicates import with_duplicate_class
from rowcast.llm.personal_data import with_personal_spans
from rowcast.llm.sentence_pieces import with_piece_ids
from rowcast.llm.warc_format import WarcError
from rowcast.plans.inputs import table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return f"{directory}/{name}"


def load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load `doc_id`, `text` and any extra columns, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        table(spark, data_dir, "documents").select("doc_id", "text", *columns), "doc_id"
    )


def piece_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's SentencePiece `ids`, token count, and id and decoded-text digests."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return with_piece_ids(
        docs.select("doc_id", "text"), model_path, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for comparing runs."""
    return piece_digests(load_documents(spark, data_dir), tokenizer_dir).drop("ids")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return with_personal_spans(load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, make them seekable and read every record via the index."""
    work_dir = new_work_dir(spark, "archives")
    pages = repartition_if_small(table(spark, data_dir, "pages"), "page_id")
    archives = warc.write_archives(pages, f"{work_dir}/raw")
    seekable_dir = f"{work_dir}/seekable"
    if (
        failure := warc.normalise_archives(archives, seekable_dir)
        .filter("error IS NOT NULL")
        .first()
    ):
        raise WarcError(f"{failure.source}: {failure.error}")
    records = warc.read_records(
        warc.read_index(spark, seekable_dir), seekable_dir, with_payload=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% `held_out` split from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = load_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs.drop("lang"), model).drop("text")


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back per-document metadata."""
    store_dir = new_work_dir(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    token_store.write_token_store(
        docs, store_dir, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), 0
    )
    return token_store.read_token_store(spark, store_dir, with_ids=False)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination, returning one row per matching document and benchmark item."""
    docs, items = (table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(docs, items)


BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT DISTINCT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, row_number() OVER () AS number,
        regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
), shingles AS MATERIALIZED (
    SELECT side, id, number, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (
        SELECT *, list_distinct([
            array_to_string(words[first:first + 4], ' ')
            FOR first IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingles
        FROM words WHERE len(words) > 0
    )
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS shared_shingles, i.size AS item_shingles,
    count(*) / i.size AS containment
FROM shingles d JOIN shingles i USING (shingle)
WHERE d.side = 'document' AND i.side = 'item'
GROUP BY d.id, d.number, i.id, i.number, i.size
HAVING count(*) / i.size >= 0.8
"""


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its class of exact and near duplicates."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_duplicate_class(docs).select("doc_id", "class_id", "is_duplicate")
