"""Check that outputs are committed atomically."""

from datetime import date
from pathlib import Path

import pytest

from postlens import scratch
from postlens.runtime import DataCheckError, require_equal_counts
from postlens.sources.published import VersionedArtifact, Table
from tests.support import data_files, make_df, sorted_rows

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "day date, name string, n bigint")


@pytest.fixture
def table(spark, output, rows):
    return Table(spark, output, ["day", "name"]).replace(
        rows((FIRST, "007", 1), (SECOND, "", 2))
    )


def test_partition_overwrite_leaves_other_partitions_untouched(
    spark, output, table, rows
):
    original_files = table.read([str(FIRST)]).inputFiles()
    table.replace(rows((SECOND, "a/b", 3)), [str(SECOND)])
    reopened = Table(spark, output)
    assert sorted_rows(reopened.read()) == [(FIRST, "007", 1), (SECOND, "a/b", 3)]
    assert reopened.read([str(FIRST)]).inputFiles() == original_files


def test_empty_overwrite_drops_partition(table, rows):
    assert sorted_rows(table.replace(rows(), [str(FIRST)]).read()) == [(SECOND, "", 2)]


def test_append_keeps_existing_rows_and_commits_metadata(spark, output, table, rows):
    table.append(rows((FIRST, "007", 1)), batch_id=4)
    reopened = Table(spark, output)
    assert reopened.read().count() == 3 and reopened.notes == {"batch_id": 4}


def test_failed_data_check_aborts_commit(spark, output, table, rows):
    with pytest.raises(DataCheckError, match="expected 5 rows, found 1"):
        with table.replacing(rows((FIRST, "x", 9))) as staged:
            require_equal_counts("test", 5, staged.read().count())
    assert Table(spark, output).read().count() == 2


def test_overwrite_preserves_reader_snapshot_and_old_files(output, table, rows):
    snapshot_df = table.read()
    original_files = data_files(output)
    table.replace(rows((FIRST, "x", 9)))
    assert snapshot_df.count() == 2 and original_files < data_files(output)
    (superseded_dir,) = table.superseded()
    assert data_files(superseded_dir) == original_files


def test_stale_writer_fails_on_commit_conflict(spark, output, table, rows):
    Table(spark, output).append(rows((FIRST, "x", 9)))
    with pytest.raises(FileExistsError):
        table.append(rows((FIRST, "y", 9)))
    assert Table(spark, output).read().count() == 3


def test_interrupted_artifact_write_keeps_previous_version(spark, output):
    with pytest.raises(FileNotFoundError):
        Path(VersionedArtifact(spark, output).folder)
    with VersionedArtifact(spark, output).draft() as first_version_dir:
        Path(first_version_dir).mkdir(parents=True)
    with pytest.raises(InterruptedError), VersionedArtifact(spark, output).draft():
        raise InterruptedError
    assert VersionedArtifact(spark, output).folder == first_version_dir


def test_materialize_writes_to_session_scratch_directory(spark):
    assert all(
        scratch.get_shared_folder(spark) in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_temporary_stages_deletes_only_files_created_in_block(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_stages():
        temp_files = [
            Path(file.removeprefix("file:"))
            for file in scratch.materialize(spark.range(3)).inputFiles()
        ]
        assert temp_files and all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files) and retained_df.count() == 3


def test_layout_change_requires_full_overwrite(spark, output, table, rows):
    unpartitioned_table = Table(spark, output, [], "csv")
    with pytest.raises(ValueError, match="another layout"):
        unpartitioned_table.append(rows((FIRST, "x", 9)))
    unpartitioned_table.replace(unpartitioned_table.read())
    assert sorted_rows(Table(spark, output).read()) == sorted_rows(table.read())


def test_scratch_directory_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
