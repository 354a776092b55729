"""Store a tokenised corpus as entropy-coded binary files, sorted by `doc_id`.

A store is a directory containing:

* `frequencies.bin`: the corpus-wide frequency table, one 32-bit integer per token id;
* `tokens-*.rans`: blocks of whole documents, sorted within and across files;
* `blocks/`: a Parquet index of the blocks. It is written last and marks the store as complete.

Block layout: the magic bytes `RTK1` and the document count (4 bytes); for each document, its id
(8 bytes), an id validity flag (1 byte) and its token count (4 bytes); the encoded tokens (see
`rans`); and a CRC-32 of all preceding bytes. Decoding a block requires only the frequency table.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.execution import default_parallelism
from rowcast.distributed.ordered import with_running_aggregates
from rowcast.llm import batches, files, rans
from rowcast.llm.batches import Batches, Columns, iter_rows, map_batches
from rowcast.llm.byte_tokens import SLICE_BYTES, load_tokenizer
from rowcast.llm.columns import sanitize_text
from rowcast.llm.segments import read_vocabulary
from rowcast.sources import staging, storage

_MAGIC = b"RTK1"
_HEAD = struct.Struct("<4sI")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_TOKENISED = "block int, place int, documents binary, ids binary, id_bytes int"
_INDEX = (
    "block int, place int, file string, offset long, length long, "
    "first_doc_id long, n_documents long, n_tokens long"
)
_BLOCKS_PER_TASK = 16


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenise each full text, append `end_id` and write the ids to the new directory `path`.

    A block holds about `block_bytes` of text, or a single larger document. Null or empty text
    produces only `end_id`. Rows with duplicate ids are all kept, sorted by text hash, and null ids
    sort last. Other columns are ignored. Empty input produces an empty store.

    Texts are shuffled and tokenised only once: token ids are staged while frequencies are counted.
    """
    if end_id < 0:
        raise ValueError(f"a token id cannot be negative, got {end_id}")
    spark = docs.sparkSession
    definition = read_vocabulary(spark, tokenizer_path)
    folder = files.create_output_dir(spark, path)

    # The input partition id is the last sort key only to avoid skew from heavily duplicated rows.
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "origin"]
    rows = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    rows = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    tokenise = partial(
        _tokenise, definition=definition, end_id=end_id, block_bytes=block_bytes
    )
    with staging.scratch(spark, "token-store") as scratch:
        blocks = scratch.table(map_batches(rows, tokenise, _TOKENISED))
        frequencies = _build_frequency_table(blocks).to_bytes()
        storage.publish_bytes(spark, f"{folder}/frequencies.bin", frequencies)
        write_partition = partial(_write_blocks, folder=folder, frequencies=frequencies)
        index = scratch.table(map_batches(blocks, write_partition, _INDEX))
        index = with_running_aggregates(
            index, [], ["place"], F.sum, {"start": F.col("n_tokens")}
        )
        index = index.withColumn("start", F.zeroifnull("start"))
        index.drop("block", "place", "start_total").write.parquet(f"{folder}/blocks")


def read_token_store(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify all blocks in parallel. Corrupt blocks raise `CorruptDataError`.

    Returns each document's `doc_id`, `start` (its global token offset), `n_tokens`,
    `ids_crc32` and, if `with_ids` is set, `ids`.
    """
    folder = storage.qualify_path(spark, path)
    frequencies = storage.read_bytes(spark, f"{folder}/frequencies.bin")

    def decode_partition(entries: Batches) -> Iterator[Columns]:
        freq_table = rans.FrequencyTable.from_bytes(frequencies)
        for block_start, documents, encoded in _read_blocks(entries, folder):
            ids = rans.decode_block(encoded, freq_table)
            offsets = batches.lengths_to_offsets(documents["n_tokens"])
            yield [
                pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
                block_start + offsets[:-1],
                np.diff(offsets),
                [
                    rans.compute_crc32(doc_tokens)
                    for doc_tokens in np.split(ids, offsets[1:-1])
                ],
                *([batches.to_list_array(ids, offsets)] if with_ids else []),
            ]

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    index = _repartition_index(spark.read.parquet(f"{folder}/blocks"))
    return map_batches(
        index, decode_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in [`start`, `stop`) as chunks of `ids`, each with its `start` offset.

    Decoding begins at the nearest checkpoint, so a training job can resume from any offset.
    """
    folder = storage.qualify_path(spark, path)
    frequencies = storage.read_bytes(spark, f"{folder}/frequencies.bin")

    def decode_partition(entries: Batches) -> Iterator[Columns]:
        freq_table = rans.FrequencyTable.from_bytes(frequencies)
        for block_start, _, encoded in _read_blocks(entries, folder):
            offset = max(start, block_start)
            ids = rans.decode_block(
                encoded, freq_table, offset - block_start, stop - block_start
            )
            yield [[offset], batches.to_list_array(ids, [0, len(ids)])]

    overlaps_range = (F.col("start") < stop) & (
        F.col("start") + F.col("n_tokens") > start
    )
    index = _repartition_index(
        spark.read.parquet(f"{folder}/blocks").filter(overlaps_range)
    )
    return map_batches(index, decode_partition, "start long, ids array<int>")


def _tokenise(
    rows: Batches, definition: bytes, end_id: int, block_bytes: int
) -> Iterator[Columns]:
    for block_idx, block in enumerate(batches.rebatch_by_text_size(rows, block_bytes)):
        tokenizer = load_tokenizer(definition)
        tokens = batches.append_to_lists(
            tokenizer.encode(block["text"].cast(pa.string())), end_id
        )
        ids, offsets = batches.flatten_lists(tokens)
        ids = ids.astype("<u2" if max(tokenizer.n_ids - 1, end_id) < 1 << 16 else "<u4")
        documents = np.empty(len(block), _DOCUMENT)
        documents["doc_id"] = block["doc_id"].fill_null(0)
        documents["has_id"] = block["doc_id"].is_valid()
        documents["n_tokens"] = np.diff(offsets)
        partition_id = TaskContext.get().partitionId()
        yield [
            [partition_id],
            [block_idx],
            [documents.tobytes()],
            [ids.tobytes()],
            [ids.itemsize],
        ]


def _unpack_staged_ids(block: dict) -> np.ndarray:
    return np.frombuffer(block["ids"], f"<u{block['id_bytes']}")


def _build_frequency_table(blocks: DataFrame) -> rans.FrequencyTable:
    """Count token frequencies. Tasks pre-aggregate, and the driver collects one row per id."""

    def count_tokens(rows: Batches) -> Iterator[Columns]:
        counts = np.zeros(0, np.int64)
        for block in iter_rows(rows):
            previous = counts
            counts = np.bincount(_unpack_staged_ids(block), minlength=len(counts))
            counts[: len(previous)] += previous
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        blocks.select("ids", "id_bytes"), count_tokens, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), minlength=1)
    return rans.FrequencyTable.from_counts(counts)


def _write_blocks(rows: Batches, folder: str, frequencies: bytes) -> Iterator[Columns]:
    """Write one file per run of consecutive blocks. Task retries are idempotent."""
    freq_table = rans.FrequencyTable.from_bytes(frequencies)
    indexed = enumerate(iter_rows(rows))
    n_written = 0
    for (partition_id, shift), run in groupby(
        indexed, lambda x: (x[1]["block"], x[1]["place"] - x[0])
    ):
        filename = f"tokens-{partition_id:07}-{shift + n_written:06}.rans"
        entries = []
        with files.create_file(f"{folder}/{filename}") as stream:
            for _, block in run:
                documents, ids = np.frombuffer(
                    block["documents"], _DOCUMENT
                ), _unpack_staged_ids(block)
                first_doc_id = (
                    int(documents["doc_id"][0]) if documents["has_id"][0] else None
                )
                body = _HEAD.pack(_MAGIC, len(documents)) + block["documents"]
                body += rans.encode_block(ids, freq_table)
                offset = stream.tell()
                length = stream.write(body + zlib.crc32(body).to_bytes(4, "little"))
                location = (partition_id, block["place"], filename, offset, length)
                entries.append((*location, first_doc_id, len(documents), len(ids)))
        n_written += len(entries)
        yield batches.rows_to_columns(entries)


def _repartition_index(index: DataFrame) -> DataFrame:
    n_blocks = index.count()
    min_partitions = min(n_blocks, 2 * default_parallelism(index.sparkSession))
    return index.repartition(max(n_blocks // _BLOCKS_PER_TASK, min_partitions, 1))


def _read_blocks(
    entries: Batches, folder: str
) -> Iterator[tuple[int, np.ndarray, memoryview]]:
    """Yield the token offset, document metadata and encoded tokens for each index entry."""
    for entry in iter_rows(entries):
        with files.open_file(f"{folder}/{entry['file']}") as stream:
            content = memoryview(stream.read_at(entry["length"], entry["offset"]))
        body = content[:-4]
        checksum = int.from_bytes(content[-4:], "little")
        if body[: len(_MAGIC)] != _MAGIC or zlib.crc32(body) != checksum:
            raise rans.CorruptDataError(
                f"{entry['file']} is damaged after byte {entry['offset']}"
            )
        documents = np.frombuffer(
            body, _DOCUMENT, _HEAD.unpack_from(body)[1], _HEAD.size
        )
        yield entry["start"], documents, body[_HEAD.size + documents.nbytes :]
