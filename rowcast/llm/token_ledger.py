"""Incrementally maintained token totals by source, language and tokenizer version.

A delta is a signed row: +1 for an insert, -1 for a delete, and one of each for an update. Totals
are sums of these deltas, so the cost of applying a batch depends on its size, and the corpus is
never rescanned.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.llm.batches import Columns, with_text_derived_columns
from rowcast.llm.byte_tokens import load_tokenizer
from rowcast.llm.segments import read_vocabulary
from rowcast.llm.sentence_pieces import load_codec
from rowcast.sources.batch_log import BatchLog

KEYS = ("source", "lang", "tokenizer")

_SLICE_BYTES = 4 << 20
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def insert_deltas(df: DataFrame) -> DataFrame:
    return df.withColumn("sign", F.lit(1))


def delete_deltas(df: DataFrame) -> DataFrame:
    """Return deltas that retract rows. The rows must match the values originally inserted."""
    return df.withColumn("sign", F.lit(-1))


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Retract `before` and insert `after`. Text, token count, source and language may all change."""
    return delete_deltas(before).unionByName(insert_deltas(after))


def with_token_counts(docs: DataFrame, tokenizers: Mapping[str, str]) -> DataFrame:
    """Return one row per document and `tokenizer` version, with `n_tokens` for the full text.

    `tokenizers` maps versions to files: a SentencePiece `.model`, or JSON for the tokenizers
    library. No special tokens are added, so a null or empty text has zero tokens.
    """
    spark = docs.sparkSession
    loaders = [
        (
            load_codec if path.endswith(".model") else load_tokenizer,
            read_vocabulary(spark, path),
        )
        for path in tokenizers.values()
    ]

    def count_tokens(texts: pa.StringArray) -> Columns:
        counts = (
            load(model).encode(texts).value_lengths().to_pylist()
            for load, model in loaders
        )
        return [[list(row) for row in zip(*counts)]]

    counts_df = with_text_derived_columns(
        docs, count_tokens, "n_tokens array<long>", _SLICE_BYTES
    )
    versions = F.array(*map(F.lit, tokenizers))
    token_count = F.get(
        "n_tokens", F.array_position(versions, F.col("tokenizer")).cast("int") - 1
    )
    return counts_df.withColumn("tokenizer", F.explode(versions)).withColumn(
        "n_tokens", token_count
    )


@dataclass(frozen=True)
class TokenLedger:
    """Document and token totals persisted at `path`.

    `writer` identifies the batch id sequence. Commits from another writer are rejected rather than
    mistaken for replays.
    """

    spark: SparkSession
    path: str
    writer: str = ""

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch atomically, or return False if already applied. Suitable for `foreachBatch`.

        `changes` must have the `KEYS`, `n_tokens` and `sign`; other columns are ignored. Batch ids
        must increase. Null keys form their own groups, a null count adds a document with zero
        tokens, and a null sign is a no-op. Duplicate rows all count, and an empty batch only
        consumes its id. Partial aggregation before the shuffle prevents skew from large sources.
        """
        sign = F.zeroifnull(F.col("sign").cast("long"))
        deltas = changes.select(
            *(F.col(key).cast("string") for key in KEYS),
            sign.alias("n_documents"),
            (sign * F.zeroifnull(F.col("n_tokens").cast("long"))).alias("n_tokens"),
        )
        return self._log().commit(deltas, batch_id, self.writer)

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return `n_documents` and `n_tokens` by `KEYS` after batch `as_of` (default: the latest).

        Groups whose deltas net to zero are dropped. Deleting rows that were never inserted shows
        up as a negative total.
        """
        totals = self._log().read(as_of)
        return (
            self.spark.createDataFrame([], _TOTALS_SCHEMA) if totals is None else totals
        )

    def rollups(self, as_of: int | None = None) -> DataFrame:
        """Return the totals plus per-tokenizer subtotals across sources, languages and both.

        `all_sources` and `all_langs` distinguish subtotal rows from groups with a null key.
        """
        source, lang, tokenizer = KEYS
        grouping_sets = [KEYS, (source, tokenizer), (lang, tokenizer), (tokenizer,)]
        grouped = self.totals(as_of).groupingSets(grouping_sets, *KEYS)
        return grouped.agg(
            (F.grouping(source) == 1).alias("all_sources"),
            (F.grouping(lang) == 1).alias("all_langs"),
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )

    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self.path, _aggregate_deltas)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    return deltas.groupBy(*KEYS).agg(*sums).filter("n_documents != 0 OR n_tokens != 0")
