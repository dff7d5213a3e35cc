"""Tests for query plan properties that determine performance at scale."""

import re
import time
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from postlens.operators import layout
from postlens.plans.catalog import JOBS
from postlens.plans.inputs import JobInputs
from postlens.sources.csv_files import write_exports
from tests.support import explain_plan, stored_post, write_tables

PER_POST_JOBS = [
    "clean_posts",
    "squeeze_repeats",
    "tokenize_posts",
    "lemmatize_and_tag",
    "annotate_light",
    "score_sentiment_lexicon",
    "repair_link_trim",
    "union_feeds",
]
RANKING_JOBS = [
    "sentiment_drivers",
    "top_hashtags",
    "trending_terms",
    "distinctive_terms",
    "key_phrases",
]
SUMMARY_JOBS = [
    "daily_sentiment",
    "daily_public_sentiment",
    "rolling_sentiment",
    "sentiment_swings",
    "official_public_correlation",
    "engagement_by_sentiment",
    "evaluate_lexicon",
    "author_sentiment",
    "author_sentiment_shifts",
    "approx_vocabulary_size",
]


@pytest.fixture
def plan(spark, small_tables, monkeypatch):
    """Return a function that explains a job's plan as if its input had enough files to use every core."""
    monkeypatch.setattr(layout, "SMALLEST_SPLIT_BYTES", 0)
    return lambda job: explain_plan(JOBS[job](spark, small_tables))


@pytest.mark.parametrize("job", PER_POST_JOBS)
def test_per_post_jobs_avoid_shuffles_and_python_udfs(plan, job):
    assert not re.search("Exchange|Python|Pandas", plan(job))


@pytest.mark.parametrize(
    "job",
    [*RANKING_JOBS, *SUMMARY_JOBS, "lemmatize_and_tag", "score_sentiment_lexicon"],
)
def test_jobs_clean_text_once_and_avoid_cross_joins(plan, job):
    plan_text = plan(job)
    assert plan_text.count("[link]") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan_text)


@pytest.mark.parametrize("job", [*RANKING_JOBS, "newest_per_phrase"])
def test_rankings_apply_window_group_limit_before_shuffle(plan, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan(job))


def test_large_lemma_table_does_not_shuffle_posts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "SMALLEST_SPLIT_BYTES", 0)
    lemmas = [(f"form{i}", f"lemma{i}") for i in range(300_000)] + [("went", "go")]
    tables_dir = write_tables(
        tmp_path, stored_posts=[stored_post(1, "We went")], lemmas=lemmas
    )
    result_df = JobInputs(spark, tables_dir).lemmatized().select("lemmas")
    assert not re.search("Exchange|Join|staged-", explain_plan(result_df, "simple"))
    assert result_df.collect()[0].lemmas == ["we", "go"]


def test_feed_metadata_avoids_expand_and_prunes_text_column(plan):
    assert not re.search("Expand|full_text", plan("feed_metadata"))


def test_export_does_not_range_repartition_numbered_posts(spark, small_tables, output):
    with patch.object(DataFrameWriter, "csv", autospec=True) as mock_csv:
        write_exports(JobInputs(spark, small_tables).posts(), output)
    writer, _ = mock_csv.call_args.args
    assert "rangepartitioning" not in explain_plan(writer._df)


def test_annotated_posts_scan_excludes_redundant_array_column(plan):
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan("annotate_posts"))
    assert read_schemas == [
        "row_id:bigint,unigrams:array<string>,ngrams:array<string>,pos:array<string>"
    ]


def test_cursor_filter_is_pushed_down_to_timeline_scan(plan):
    assert "GreaterThanOrEqual(id," in plan("high_water_marks")


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("daily_official_sentiment")
    assert "EqualTo(channel,official)" in plan_text
    assert (
        "ReadSchema: struct<channel:string,subject:string,created_at:timestamp_ntz,full_text:string>"
        in plan_text
    )


@pytest.mark.parametrize(
    "job",
    [
        "sentiment_table",
        "sentiment_drivers",
        "key_phrases",
        "post_keywords",
        "tag_unlisted_words",
    ],
)
def test_runtime_is_not_quadratic_in_text_length(spark, tmp_path, job):
    words = (
        "".join(chr(ord("a") + int(digit)) for digit in str(number))
        for number in range(40_000)
    )
    post = stored_post(1, " not good ".join(words))
    tables_dir = write_tables(
        tmp_path, stored_posts=[post], lexicon=[("good", 1)], word_tags=[("good", "JJ")]
    )
    start_time = time.monotonic()
    assert JOBS[job](spark, tables_dir).toArrow().num_rows > 0
    assert time.monotonic() - start_time < 90
