"""Check that skew-handling operators return the same rows as the equivalent plain window or join."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, spark_partition_id

from postlens.operators import dictionary, graphs, joins, ranking
from postlens.operators.dictionary import Dictionary
from postlens.operators.grouping import get_latest_records, with_running_aggregates
from postlens.operators.layout import range_partition_and_sort
from postlens.plans.catalog import JOBS
from postlens.plans.inputs import JobInputs
from postlens.plans.sql import load_sql
from tests.support import (
    assert_results_equal,
    make_df,
    explain_plan,
    query_duckdb,
    sorted_rows,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which most rows share one ``team`` and most of those share one ``level``."""
    choice = random.Random(1).choice
    teams = ["hot"] * 8 + ["b", "c"]
    levels = [5] * 6 + [1, 2, 8, 9]
    rows = [
        (key, choice(teams), choice(levels), choice([None, 1, 2])) for key in range(400)
    ]
    return make_df(
        spark,
        [*rows, (400, "single", 1, None)],
        "key bigint, team string, level bigint, amount bigint",
    )


def test_range_partitioning_splits_hot_key_evenly(skewed):
    sizes = [
        n
        for _, n in sorted_rows(
            range_partition_and_sort(skewed, "team", "level", "key")
            .groupBy(spark_partition_id())
            .count()
        )
    ]
    assert len(sizes) == 4 and max(sizes) < 1.3 * min(sizes)


@pytest.mark.parametrize("within", [[], ["team"], ["amount"]])
def test_add_row_numbers_matches_window_function(skewed, within):
    order_by = [desc("level"), "key"]
    expected = (
        row_number().over(Window.partitionBy(*within).orderBy(*order_by)).cast("bigint")
        - 1
    )
    assert_results_equal(
        ranking.add_row_numbers(skewed, order_by, within, start=0),
        skewed.withColumn("row_number", expected),
    )


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize("k", [1, 120, 5000])
def test_top_k_is_exact_for_large_groups(skewed, monkeypatch, within, k):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 10)
    order_by = [desc("level"), "key"]
    expected = skewed.withColumn(
        "place", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_results_equal(
        ranking.top_k_with_pruning(skewed, within, order_by, col("level"), k, "place"),
        expected.filter(f"place <= {k}"),
    )
    assert_results_equal(
        ranking.top_k(skewed, within, order_by, k, "place"),
        expected.filter(f"place <= {k}"),
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_carry_across_buckets(skewed, include_current):
    window = (
        Window.partitionBy("team")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    aggregates = {"amount": F.sum, "level": F.max}
    expected = skewed.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}
    )
    assert_results_equal(
        with_running_aggregates(
            skewed, ["team"], expr("key DIV 7"), ["key"], aggregates, include_current
        ),
        expected,
    )


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        [(1, 1, "old"), (1, 2, None), (1, 2, None)],
        "key bigint, step bigint, text string",
    )
    assert sorted_rows(get_latest_records(df, ["key"], "step", "count(*) AS n")) == [
        (1, 2, None, 3)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("measure", [joins.Lookup.stored, joins.Lookup.computed])
@pytest.mark.parametrize(
    "max_bytes, strategy", [(1000, "strategy=broadcast"), (10, "_salt")]
)
def test_lookup_join_broadcasts_small_tables_and_salts_large_tables(
    spark, skewed, monkeypatch, how, measure, max_bytes, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    teams_df = make_df(
        spark, [("hot", 1), ("b", None), ("absent", 3)], "team string, rating int"
    )
    joined_df = measure(teams_df).join(skewed, ["team"], how)
    assert [
        marker
        for marker in ("strategy=broadcast", "_salt")
        if marker in explain_plan(joined_df, "extended")
    ] == [strategy]
    assert_results_equal(joined_df, skewed.join(teams_df, "team", how))


@pytest.mark.parametrize("max_inline_entries", [0, 100])
def test_dictionary_lookup_preserves_order_duplicates_and_nulls(
    spark, max_inline_entries
):
    lookup_df = make_df(
        spark, [("a", 1), ('é"\\', 2), ("a", 1)], "word string, weight int"
    )
    word_lists = [None, [], ["x"], ["a", "x", 'é"\\', "a"], ["a", "x", 'é"\\', "a"]]
    posts_df = make_df(
        spark, list(enumerate(word_lists)), "key int, words array<string>"
    )
    result_df = Dictionary(lookup_df, "word", "weight", max_inline_entries).look_up(
        posts_df, "words", "weights"
    )
    assert [row[2] for row in sorted_rows(result_df)] == [
        None,
        [],
        [None],
        [1, None, 2, 1],
        [1, None, 2, 1],
    ]


@pytest.mark.parametrize(
    "job", ["sentiment_table", "key_phrases", "post_keywords", "stream_sliding_volume"]
)
def test_job_results_are_unchanged_without_inlining_or_broadcast(
    spark, awkward_tables, monkeypatch, job
):
    monkeypatch.setattr(dictionary, "MAX_INLINE_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_results_equal(
        JOBS[job](spark, awkward_tables), query_duckdb(awkward_tables, load_sql(job))
    )


def test_sharding_high_degree_accounts_preserves_pagerank(spark, awkward_tables):
    inputs = JobInputs(spark, awkward_tables)
    edges_df = graphs.build_mention_edges(
        inputs.posts(), inputs.table("account_snapshots")
    )
    assert_results_equal(
        graphs.compute_pagerank(edges_df, rows_per_shard=1),
        query_duckdb(awkward_tables, load_sql("mention_influence")),
    )


def test_sharding_popular_hashtags_preserves_positivity(spark, small_tables):
    positivity_df = graphs.compute_hashtag_positivity(
        JobInputs(spark, small_tables).scored(), rows_per_shard=1
    )
    assert_results_equal(
        positivity_df, query_duckdb(small_tables, load_sql("hashtag_sentiment_spread"))
    )
