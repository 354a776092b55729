import csv
import io
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowcast.functions.csv_text import split_cells
from rowcast.jobs.prepare import clean_files, prepare_table
from rowcast.sources import tables
from rowcast.sources.csv_files import MULTILINE_SETTING, read_csv, read_lines, write_csv
from tests.builders import SMALL_SPEC, table
from tests.comparisons import to_sorted_tuples

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def test_round_trip_preserves_special_characters(spark, path):
    rows = [
        (text, index, text)
        for index, text in enumerate(generate_all_strings('a ,"\\\n\r#\x00\ufeff', 3))
    ]
    source_df = table(spark, rows, "first string, id bigint, last string")
    for _ in range(2):
        write_csv(source_df, path("export"))
    assert to_sorted_tuples(
        read_csv(spark, path("export"), schema=source_df.schema)
    ) == sorted(rows)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_cells_parses_stdlib_csv_output(spark, quoting):
    records = [
        list(cells)
        for cells in product(["", *generate_all_strings('a,"', 2)], repeat=3)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = table(
        spark, enumerate(buffer.getvalue().splitlines()), "id int, line string"
    )
    parsed_df = lines_df.select("id", split_cells(F.col("line")))
    assert to_sorted_tuples(parsed_df) == list(enumerate(records))


def test_infers_schema_when_requested(spark, path):
    Path(path("rows.csv")).write_text("n,x,s\n1,1.5,a\n2,2,3\n")
    inferred_df = read_csv(spark, path("rows.csv"), infer_types=True)
    assert inferred_df.dtypes == [("n", "int"), ("x", "double"), ("s", "string")]


def test_read_raises_on_mismatched_column_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("A,B\n1,2\n")
    (tmp_path / "two.csv").write_text("B,A\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("note", ['plain, "quoted"', "line\nbreak", 'a\r\n"b"\n\nc'])
def test_file_larger_than_split_size_is_read_correctly(spark, path, configure, note):
    configure(MAX_PARTITION_BYTES_KEY, 500)
    rows = [(str(index), note) for index in range(100, 300)]
    with open(path("large.csv"), "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("id", "note"), *rows])
    result_df = read_csv(spark, path("large.csv"), multiline="\n" in note)
    assert to_sorted_tuples(result_df) == rows
    assert result_df.rdd.getNumPartitions() > 1 or "\n" in note


def write_csv_with_notes(path: str, notes: dict[int, str]) -> str:
    """Write a 1,000-row CSV file, overriding the default note at each row index in `notes`."""
    lines = (f"1,1,1,{index},{notes.get(index, 'plain')}\n" for index in range(1000))
    Path(path).write_text("Y,A,B,C,note\n" + "".join(lines))
    return path


# These notes are deliberately malformed for the test.
@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("split_size", [2000, 10**6])
@pytest.mark.parametrize(
    "notes", [{10: '"unclosed'}, {10: '5ft 10","unclosed'}, {5: '"a\nb","c', 900: '""'}]
)
def test_read_raises_on_unclosed_quote(
    spark, path, configure, notes, split_size, multiline
):
    configure(MAX_PARTITION_BYTES_KEY, split_size)
    with pytest.raises(ValueError, match="a quote never closes in .*rows.csv"):
        read_csv(
            spark, write_csv_with_notes(path("rows.csv"), notes), multiline=multiline
        )


def test_unclosed_quote_raises_instead_of_merging_rows(spark, path):
    csv_path = write_csv_with_notes(
        path("rows.csv"), {10: '"unclosed', 500: '"quoted"'}
    )
    with pytest.raises(Exception, match="Unescaped quote"):
        read_csv(spark, csv_path, multiline=True).collect()


def test_file_with_quote_inside_unquoted_cell_is_splittable(spark, path, configure):
    configure(MAX_PARTITION_BYTES_KEY, 2000)
    df = read_csv(spark, write_csv_with_notes(path("rows.csv"), {10: '5ft 10"'}))
    assert df.rdd.getNumPartitions() > 5
    assert to_sorted_tuples(df.groupBy("note").count()) == [
        ('5ft 10"', 1),
        ("plain", 999),
    ]


def test_jobs_accept_multiline_cells_only_when_enabled_in_session(
    spark, path, configure
):
    csv_path = write_csv_with_notes(
        path("rows.csv"), {10: '"two\nlines"', 20: '5ft 10"'}
    )
    with pytest.raises(ValueError, match=MULTILINE_SETTING):
        prepare_table(spark, csv_path, path("table"), SMALL_SPEC)
    configure(MULTILINE_SETTING, True)
    assert prepare_table(spark, csv_path, path("table"), SMALL_SPEC).n_kept == 1000


def test_export_without_multiline_cells_is_splittable(spark, path, configure):
    configure(MAX_PARTITION_BYTES_KEY, 500)
    write_csv(spark.range(0, 1000, 1, 1), path("export"))
    assert read_csv(spark, path("export")).rdd.getNumPartitions() > 5


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, configure):
    configure(MAX_PARTITION_BYTES_KEY, 300)
    for name, n_lines in [("long", 400), ("short", 3)]:
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, n_lines + 1))
        )
    lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 403 and len({line.file_id for line in lines}) == 2
    assert all(line.line_no == int(line.line_text) for line in lines)


@pytest.mark.parametrize("split_size", [400, 10**6])
def test_surrogate_keys_follow_file_order(spark, tmp_path, configure, split_size):
    configure(MAX_PARTITION_BYTES_KEY, split_size)
    for name, row_numbers in [("a.csv", range(1, 6)), ("b.csv", range(6, 300))]:
        (tmp_path / name).write_text(
            "Y,A,B,C\n" + "".join(f"0,0,0,{n}\n" for n in row_numbers)
        )
    source_df = read_csv(spark, str(tmp_path))
    keyed_df = tables.with_key(
        tables.read_rows(spark, source_df, SMALL_SPEC), SMALL_SPEC, from_files=True
    )
    assert to_sorted_tuples(keyed_df.select("row_id", "c")) == [
        (n, str(n)) for n in range(1, 300)
    ]


def test_in_memory_rows_get_distinct_keys(spark):
    keyed_df = tables.read_keyed_rows(
        spark, table(spark, [("1",)] * 20, "a string"), SMALL_SPEC
    )
    assert keyed_df.select("row_id").distinct().count() == 20


def test_each_input_file_is_cleaned_using_its_own_header(spark, tmp_path, path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/labelled.csv").write_text("Y,A,B,C\n1,0,2,3\n,0,2,3\n")
    (tmp_path / "in/reversed.csv").write_text(
        '\r\nC,B,A\r\n"6",5,4\r\n6,x,4\r\n9,8,7\r\n'
    )
    counts_df = clean_files(spark, path("in"), path("out"), SMALL_SPEC)
    assert to_sorted_tuples(counts_df.select("n_known", "n_kept", "n_dropped")) == [
        (3, 2, 1),
        (4, 1, 1),
    ]
    assert to_sorted_tuples(spark.read.parquet(path("out")).drop("file_id")) == [
        (2, 1.0, 0.0, 2.0, 3.0),
        (3, None, 4.0, 5.0, 6.0),
        (5, None, 7.0, 8.0, 9.0),
    ]


def test_large_multiline_export_is_read_in_multiple_partitions(spark, path):
    source_df = spark.range(0, 450_000, 1, 1).withColumn("note", F.lit("two\nlines"))
    write_csv(source_df, path("export"))
    result_df = read_csv(spark, path("export"), schema=source_df.schema).filter(
        F.col("note") == "two\nlines"
    )
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 450_000 and len(partition_sizes) > 1
