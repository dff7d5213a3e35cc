"""Tests for the sentiment table, the report, the master dataset and the daily run."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from postlens.cli import build_parser
from postlens.plans import scoring
from postlens.plans.catalog import JOBS
from postlens.plans.inputs import JobInputs
from postlens.plans.sql import load_sql
from postlens.runtime import DataCheckError
from postlens.sources.published import Table
from tests.support import (
    at,
    collect_in_file_order,
    sorted_rows,
    stored_post,
    write_tables,
)


class AlwaysPositiveModel:
    def score(self, posts, text_col):
        return posts.withColumn("label", lit("positive"))


def test_sentiment_table_is_written_in_order_and_logs_row_counts(
    spark, awkward_tables, caplog
):
    caplog.set_level(logging.INFO, "postlens")
    row_ids = [
        row["row_id"]
        for row in collect_in_file_order(scoring.sentiment_table(spark, awkward_tables))
    ]
    assert row_ids == sorted(row_ids)
    n_rows = len(row_ids)
    assert (
        f"{n_rows} rows in, 10 without text, {n_rows - 10} scored, {n_rows} rows out"
        in caplog.text
    )
    assert caplog.text.count("Row(row_id=") == 4


def test_sentiment_table_accepts_custom_text_column_and_model(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, stored_posts=[stored_post(1, "bad", subject="Two Words")]
    )
    result_df = scoring.sentiment_table(
        spark, tables_dir, text_col="subject", model=AlwaysPositiveModel()
    )
    assert sorted_rows(
        result_df.select("text_pipe_clean", "text_length", "sentiment_score")
    ) == [("two words", 2, "positive")]


def test_missing_column_fails_before_writing_output(spark, tmp_path, output):
    posts_path = Path(write_tables(tmp_path), "stored_posts.parquet")
    pq.write_table(pq.read_table(posts_path).drop_columns("retweet_count"), posts_path)
    with pytest.raises(ValueError, match="retweet_count"):
        scoring.sentiment_table(spark, str(tmp_path), output)
    assert not Path(output).exists()


def test_row_audit_error_reports_expected_and_actual_counts(
    spark, tmp_path, monkeypatch
):
    original_analyse = JobInputs.analyse
    monkeypatch.setattr(
        JobInputs,
        "analyse",
        lambda inputs, posts: original_analyse(
            inputs, posts.dropna(subset=["full_text"])
        ),
    )
    tables_dir = write_tables(
        tmp_path, stored_posts=[stored_post(1, "good"), stored_post(2, None)]
    )
    with pytest.raises(DataCheckError, match="expected 2 rows, found 1"):
        scoring.row_audit(spark, tables_dir)


def test_cli_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
