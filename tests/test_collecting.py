"""Check that post ingestion can be interrupted and rerun without losing or duplicating posts."""

import logging
from datetime import date

import pytest

from postlens.operators import ranking
from postlens.plans.collection import collect_search_posts, collect_timelines
from postlens.plans.sql import load_sql
from postlens.sources.published import Table
from tests.support import (
    assert_results_equal,
    at,
    query_duckdb,
    sorted_rows,
    write_tables,
)


def search_result(
    post_id, created_at, text="ada", fetched_at="2024-03-09", favorites=0
):
    return (post_id, 1, at(created_at), text, "en", favorites, 0, at(fetched_at))


@pytest.mark.parametrize("max_window_rows", [2, 100])
def test_daily_limit_keeps_latest_posts_and_breaks_ties_by_highest_id(
    spark, tmp_path, monkeypatch, max_window_rows
):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", max_window_rows)
    timestamps = [
        "2024-03-01 23:00",
        "2024-03-01 12:00",
        "2024-03-01 12:00",
        "2024-03-01 01:00",
        "2024-03-02 00:00",
    ]
    results = [
        search_result(post_id, created_at)
        for post_id, created_at in enumerate(timestamps)
    ]
    tables_dir = write_tables(
        tmp_path, public_posts=results, candidates=[("ada", "ada")]
    )
    assert sorted_rows(
        collect_search_posts(spark, tables_dir, limit=2).select("str_id")
    ) == [("id_0",), ("id_2",), ("id_4",)]


def test_run_date_selects_only_previous_day(spark, awkward_tables):
    expected_sql = f"SELECT * FROM ({load_sql('collect_search_posts')}) WHERE created_at::DATE = '2024-03-03'"
    assert_results_equal(
        collect_search_posts(spark, awkward_tables, run_date=date(2024, 3, 4)),
        query_duckdb(awkward_tables, expected_sql),
    )
    assert collect_search_posts(
        spark, awkward_tables, run_date=date(2020, 1, 1)
    ).isEmpty()


def test_rerun_overwrites_only_target_day(spark, tmp_path, output):
    results = [
        search_result(1, "2024-03-01"),
        search_result(2, "2024-03-02"),
        search_result(3, "2024-03-02"),
    ]
    collect_search_posts(
        spark,
        write_tables(tmp_path / "a", public_posts=results, candidates=[("ada", "ada")]),
        output,
    )
    edits = [
        search_result(post_id, f"2024-03-0{post_id}", "edited", "2024-03-10")
        for post_id in (1, 2)
    ]
    updated_dir = write_tables(
        tmp_path / "b", public_posts=results + edits, candidates=[("ada", "ada")]
    )
    collect_search_posts(spark, updated_dir, output, run_date=date(2024, 3, 3))
    assert sorted_rows(
        Table(spark, f"{output}/public_feeds").read().select("str_id")
    ) == [("id_1",), ("id_3",)]
