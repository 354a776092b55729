"""Write WARC archives, index them for random access, and read them.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. The normaliser decompresses the stream once, writes each record as a separate gzip member
and stores the member offsets in a sidecar index. Records can then be read individually, and many
tasks can read one archive in parallel. The output is still a standard `.warc.gz` file.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.llm import files, warc_format
from rowcast.llm.batches import (
    Batches,
    Columns,
    rows_to_columns,
    iter_rows,
    map_batches,
)
from rowcast.sources import staging, storage

INDEX_SUFFIX = ".index.jsonl"

_GZIP = 16 + zlib.MAX_WBITS
_INDEX = (
    "archive string, offset long, length long, "
    "record_type string, record_id string, url string, date string"
)
_RECORDS = (
    "record_id string, record_type string, url string, date string, page_id long, "
    "refers_to long, payload binary, payload_bytes long, payload_digest string"
)
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to the new directory `path`.

    Each archive is a single gzip stream of about `archive_bytes` uncompressed. Returns a manifest
    of `archive` and `n_records`; only archives in the manifest are part of the output.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisit records. Rows tied for that id are all
    responses and share a record id. Null ids rank lowest, null HTML is treated as empty, and a
    missing URL becomes `about:invalid`. Other columns are ignored. Empty input writes no archives.
    """
    spark = pages.sparkSession
    folder = files.create_output_dir(spark, path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string").cast("binary"),
        payload.alias("payload"),
    ).withColumns({"digest": F.sha1("payload"), "payload_bytes": F.length("payload")})
    originals = (
        rows.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_copies"),
        )
        .filter("n_copies > 1")
    )
    writer = partial(
        _write, folder=folder, date=date, archive_bytes=archive_bytes, level=level
    )
    with staging.scratch(spark, "warc") as scratch:
        records = (
            rows.join(scratch.join_side(originals.drop("n_copies")), "digest", "left")
            .withColumn("refers_to", F.nullif("original.page_id", "page_id"))
            .withColumn(
                "payload", F.when(F.col("refers_to").isNull(), F.col("payload"))
            )
        )
        manifest = map_batches(records, writer, "archive string, n_records long")
        return staging.StagingArea(f"{folder}/_manifest").table(manifest)


def normalise_archives(archives: DataFrame, path: str, level: int = 3) -> DataFrame:
    """Rewrite the files in `archive` to the new directory `path`, with one gzip member per record.

    Inputs may be single-member gzip, multi-member gzip or uncompressed. Headers and blocks are
    copied byte for byte, and each task buffers one compressed record at a time. Null paths are
    dropped and the rest are deduplicated.

    Returns the `source`, the new `archive`, `n_records`, `n_damaged` (the number of corrupt
    sections) and the first `error`, which is null for a valid file. After a corrupt record, parsing
    resumes at the next version line. A gzip error stops reading the file; earlier records are kept.
    """
    folder = files.create_output_dir(archives.sparkSession, path)
    sources = archives.select("archive").dropna().distinct()

    def normalise(rows: Batches) -> Iterator[Columns]:
        for row in iter_rows(rows):
            yield rows_to_columns([_normalise_archive(row["archive"], folder, level)])

    partitioned = sources.repartitionByRange(max(sources.count(), 1), "archive")
    schema = (
        "source string, archive string, n_records long, n_damaged long, error string"
    )
    return staging.StagingArea(f"{folder}/_report").table(
        map_batches(partitioned, normalise, schema)
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list WARC files in an `archive` column, as input for `normalise_archives`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    warc_files = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(path)
    return warc_files.select(F.col("path").alias("archive"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the sidecar indexes of a normalised directory, with one row per record."""
    return spark.read.schema(_INDEX).json(
        path, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(index: DataFrame, path: str, with_payload: bool = True) -> DataFrame:
    """Read and verify the records listed in `index` from the normalised directory `path`.

    Filter the index first to read a subset. `payload_bytes` and `payload_digest` describe the full
    payload, even for revisit records. `page_id` and `refers_to` are null for third-party archives.
    """
    folder = storage.qualify_path(index.sparkSession, path)

    def read_partition(entries: Batches) -> Iterator[Columns]:
        records, n_bytes = [], 0
        for record in _read_gzip_members(entries, folder):
            records.append(_parse_record(record, with_payload))
            n_bytes += len(record)
            if n_bytes >= _BATCH_BYTES:
                yield rows_to_columns(records)
                records, n_bytes = [], 0
        if records:
            yield rows_to_columns(records)

    records = map_batches(
        index.select("archive", "offset", "length"), read_partition, _RECORDS
    )
    return records if with_payload else records.drop("payload")


def _write(
    rows: Batches, folder: str, date: str, archive_bytes: int, level: int
) -> Iterator[Columns]:
    """Write a partition's archives. Names are deterministic, so retries overwrite stale output."""
    records = (warc_format.build_page_record(page, date) for page in iter_rows(rows))
    for file_idx, first_record in enumerate(records):
        archive = (
            f"{folder}/pages-{TaskContext.get().partitionId():07}-{file_idx:04}.warc.gz"
        )
        compressor = zlib.compressobj(level, wbits=_GZIP)
        n_records = 0
        n_bytes = 0
        with files.create_file(archive) as stream:
            for record in chain([first_record], records):
                stream.write(compressor.compress(record))
                n_records, n_bytes = n_records + 1, n_bytes + len(record)
                if n_bytes >= archive_bytes:
                    break
            stream.write(compressor.flush())
        yield [[archive], [n_records]]


def _normalise_archive(
    source: str, folder: str, level: int
) -> tuple[str, str, int, int, str | None]:
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    filename = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    n_records, n_corrupt, first_error = 0, 0, None
    with (
        files.open_file(source) as src_file,
        files.create_file(f"{folder}/{filename}{INDEX_SUFFIX}") as index,
        files.create_file(f"{folder}/{filename}") as archive,
    ):
        is_compressed = src_file.read(2) == b"\x1f\x8b"
        src_file.seek(0)
        stream = (
            gzip.GzipFile(fileobj=src_file)
            if is_compressed
            else io.BufferedReader(src_file)
        )
        for result in _iter_members_or_errors(stream, level):
            if isinstance(result, Exception):
                n_corrupt, first_error = n_corrupt + 1, first_error or str(result)
                continue
            header, member = result
            index.write(
                _format_index_line(header, filename, archive.tell(), len(member))
            )
            archive.write(member)
            n_records += 1
    return source, f"{folder}/{filename}", n_records, n_corrupt, first_error


def _iter_members_or_errors(
    stream: BinaryIO, level: int
) -> Iterator[tuple[warc_format.RecordHeader, bytes] | Exception]:
    """Yield (header, gzip member) for each valid record and an error for each corrupt section."""
    resync = False
    while True:
        try:
            while header := warc_format.read_header(stream, resync):
                yield header, _compress_record(header, stream, level)
                resync = False
            return
        except warc_format.WarcError as exc:
            yield exc
            resync = True
        except (gzip.BadGzipFile, zlib.error, EOFError) as exc:
            yield exc
            return


def _compress_record(
    header: warc_format.RecordHeader, stream: BinaryIO, level: int
) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP)
    chunks = chain(
        [header.raw], warc_format.read_block(stream, header), [warc_format.RECORD_END]
    )
    return b"".join([*map(compressor.compress, chunks), compressor.flush()])


def _format_index_line(
    header: warc_format.RecordHeader, archive: str, offset: int, length: int
) -> bytes:
    entry = {
        "archive": archive,
        "offset": offset,
        "length": length,
        "record_type": header.fields.get("warc-type"),
        "record_id": header.fields.get("warc-record-id"),
        "url": header.fields.get("warc-target-uri"),
        "date": header.fields.get("warc-date"),
    }
    return f"{json.dumps(entry)}\n".encode()


def _read_gzip_members(entries: Batches, folder: str) -> Iterator[bytes]:
    for filename, archive_entries in groupby(iter_rows(entries), itemgetter("archive")):
        with files.open_file(f"{folder}/{filename}") as archive:
            for entry in archive_entries:
                yield zlib.decompress(
                    archive.read_at(entry["length"], entry["offset"]), _GZIP
                )


def _parse_record(record: bytes, with_payload: bool) -> tuple:
    stream = io.BytesIO(record)
    header = warc_format.read_header(stream)
    block = b"".join(warc_format.read_block(stream, header))
    payload, n_bytes, digest = warc_format.extract_payload(header, block)
    metadata = map(
        header.fields.get,
        ("warc-record-id", "warc-type", "warc-target-uri", "warc-date"),
    )
    raw_ids = map(header.fields.get, ("page-id", "refers-to-page-id"))
    page_ids = map(warc_format.whole_number, raw_ids)
    return *metadata, *page_ids, payload if with_payload else None, n_bytes, digest
