"""Tests that jobs overwrite only their own previous output."""

from pathlib import Path

import pytest

from rowcast.jobs.split import split_dataset
from rowcast.sources import storage
from rowcast.sources.csv_files import write_csv
from rowcast.sources.tables import write_report, write_table

WRITERS = {
    "csv": lambda spark, path: write_csv(spark.range(1).coalesce(1), path),
    "table": lambda spark, path: write_table(spark.range(1).coalesce(1), path),
    "report": lambda spark, path: write_report(spark, {}, path),
}


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_unrelated_files_are_not_overwritten(spark, tmp_path, write):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(ValueError, match="notes.txt is no earlier output"):
            write(spark, str(target))
    assert unrelated_file.read_text() == "keep"


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_previous_output_is_overwritten(spark, tmp_path, write):
    write(spark, str(tmp_path))
    write(spark, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 1


def test_partial_output_from_failed_write_can_be_overwritten(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00000.csv").touch()
    storage.require_replaceable(spark, str(tmp_path))


def test_split_validates_both_output_paths_before_writing(spark, path):
    Path(path("online")).write_text("keep")
    with pytest.raises(ValueError, match="not replaced"):
        split_dataset(spark, spark.range(1), path("offline"), path("online"))
    assert not Path(path("offline")).exists()
