"""Check that streaming results are unaffected by input order, batching, replays and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postlens.plans.catalog import JOBS
from postlens.plans.sql import load_sql
from postlens.scratch import get_shared_folder
from postlens.sources.published import Table
from tests.awkward_tables import EDGE_CASE_ROWS
from tests.support import (
    assert_results_equal,
    at,
    data_files,
    query_duckdb,
    sorted_rows,
    write_rows,
    write_tables,
)

STREAMED_TABLES = {
    "stream_search_feed": "public_posts",
    "stream_author_sessions": "public_posts",
    "stream_top_posts": "timeline_posts",
    "stream_timeline_cursors": "timeline_posts",
    "stream_latest_profiles": "account_snapshots",
    "stream_daily_sentiment": "stored_posts",
    "stream_sliding_volume": "stored_posts",
}


def write_landing_files(
    folder: Path, table: str, rows: list[tuple], n_files: int
) -> None:
    table_dir = folder / f"{table}.parquet"
    n_existing = len(list(table_dir.glob("*")))
    for index in range(n_files):
        write_rows(
            table_dir / f"{n_existing + index}.parquet", table, rows[index::n_files]
        )


@pytest.mark.parametrize("job, streamed", STREAMED_TABLES.items())
def test_stream_recovers_from_failures_and_ingests_late_files(
    spark, tmp_path, output, monkeypatch, job, streamed
):
    shuffled_rows = random.Random(3).sample(
        EDGE_CASE_ROWS[streamed], len(EDGE_CASE_ROWS[streamed])
    )
    for table, table_rows in {**EDGE_CASE_ROWS, streamed: shuffled_rows[40:]}.items():
        write_landing_files(tmp_path, table, table_rows, 3)

    # Fail once per output table, right after its second commit and before the batch is checkpointed.
    original_commit, commits = Table._commit, []

    def commit_then_fail(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        commits.append(table.root)
        if commits.count(table.root) == 2:
            raise InterruptedError

    monkeypatch.setattr(Table, "_commit", commit_then_fail)
    n_failures = 0
    while n_failures == 0 or n_failures < len(set(commits)):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            JOBS[job](spark, str(tmp_path), output)
        n_failures += 1
    assert_results_equal(
        JOBS[job](spark, str(tmp_path), output),
        query_duckdb(str(tmp_path), load_sql(job)),
    )

    write_landing_files(tmp_path, streamed, shuffled_rows[:40], 1)
    assert_results_equal(
        JOBS[job](spark, str(tmp_path), output),
        query_duckdb(str(tmp_path), load_sql(job)),
    )


def test_late_post_merges_two_sessions_across_midnight(spark, tmp_path, output):
    def make_post(post_id, created_at):
        return (post_id, 7, at(created_at), None, None, 0, 0, at("2024-03-09"))

    write_landing_files(
        tmp_path,
        "public_posts",
        [make_post(1, "2024-03-01 23:40"), make_post(3, "2024-03-02 00:40")],
        1,
    )
    assert JOBS["stream_author_sessions"](spark, str(tmp_path), output).count() == 2
    write_landing_files(tmp_path, "public_posts", [make_post(2, "2024-03-02 00:10")], 1)
    sessions_df = JOBS["stream_author_sessions"](spark, str(tmp_path), output)
    assert sorted_rows(sessions_df) == [
        (7, at("2024-03-01 23:40"), at("2024-03-02 00:40"), 3)
    ]


def make_snapshots(author_ids, followers_count=1, fetched_at="2024-03-01"):
    return [
        (
            author_id,
            f"user{author_id}",
            None,
            None,
            0,
            0,
            followers_count,
            at(fetched_at),
        )
        for author_id in author_ids
    ]


def test_growing_single_file_is_ingested_without_duplicates(spark, tmp_path, output):
    for n_rows in (30, 60, 60):
        tables_dir = write_tables(
            tmp_path, timeline_posts=EDGE_CASE_ROWS["timeline_posts"][:n_rows]
        )
        cursors_df = JOBS["stream_timeline_cursors"](spark, tables_dir, output)
        assert_results_equal(
            cursors_df, query_duckdb(tables_dir, load_sql("stream_timeline_cursors"))
        )


def test_small_snapshot_batch_writes_only_upserted_rows(spark, tmp_path, output):
    write_landing_files(tmp_path, "account_snapshots", make_snapshots(range(2000)), 1)
    JOBS["stream_latest_profiles"](spark, str(tmp_path), output)
    files_before = data_files(output)
    write_landing_files(
        tmp_path,
        "account_snapshots",
        make_snapshots(range(0, 2000, 100), 5, "2024-03-02"),
        1,
    )
    profiles_df = JOBS["stream_latest_profiles"](spark, str(tmp_path), output)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in data_files(output) - files_before
        )
        == 20
    )
    assert sorted_rows(profiles_df.groupBy("followers_count").count()) == [
        (1, 1980),
        (5, 20),
    ]


def test_batch_cleans_up_staging_files(spark, tmp_path, output):
    write_landing_files(tmp_path, "timeline_posts", EDGE_CASE_ROWS["timeline_posts"], 1)
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    staged_before = set(scratch_dir.glob("staged-*"))
    JOBS["stream_timeline_cursors"](spark, str(tmp_path), output)
    assert set(scratch_dir.glob("staged-*")) == staged_before
