"""Check that approximate aggregates stay within their stated error bounds of the exact results."""

import pytest

from postlens.plans import estimates
from postlens.plans.sql import load_sql
from postlens.sources.published import Table
from tests.support import query_duckdb, sorted_rows, stored_post, write_tables


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_are_close(approx, exact):
    approx, exact = sorted_rows(approx), sorted_rows(exact)
    assert [row[:-1] for row in approx] == [row[:-1] for row in exact]
    assert all(
        abs(row[-1] - exact_row[-1]) <= max(0.05 * exact_row[-1], 2)
        for row, exact_row in zip(approx, exact)
    )


def test_audience_sizes(spark, tables):
    exact = query_duckdb(tables, load_sql("exact/audience_sizes"))
    assert_distinct_counts_are_close(
        estimates.approx_audience_size(spark, tables), exact
    )


def test_vocabulary_sizes(spark, tables):
    exact = query_duckdb(tables, load_sql("exact/vocabulary_sizes"))
    assert_distinct_counts_are_close(
        estimates.approx_vocabulary_size(spark, tables), exact
    )


def test_engagement_quantiles(spark, tables):
    exact_sql = load_sql("exact/engagement_values")
    values_by_feed = {
        (channel, subject): values
        for channel, subject, values in sorted_rows(query_duckdb(tables, exact_sql))
    }
    approx = sorted_rows(estimates.approx_engagement_quantiles(spark, tables))
    assert [row[:3] for row in approx] == [
        (*feed, percentile)
        for feed in values_by_feed
        for percentile in (50, 75, 90, 99)
    ]
    for channel, subject, percentile, n_posts, estimate in approx:
        values = values_by_feed[channel, subject]
        assert n_posts == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values)
            <= (percentile + 0.5) * n_posts
        )
        assert (
            100 * sum(value <= estimate for value in values)
            >= (percentile - 0.5) * n_posts
        )


def test_frequent_terms(spark, tables):
    exact_sql = load_sql("exact/unigram_counts")
    exact = {row[:3]: row[3:] for row in sorted_rows(query_duckdb(tables, exact_sql))}
    approx = {
        row[:3]: row[3:]
        for row in sorted_rows(estimates.approx_frequent_terms(spark, tables))
    }
    assert {
        term for term, (n_uses, n_tokens) in exact.items() if n_uses >= 0.005 * n_tokens
    } <= set(approx)
    for term, (estimate, n_tokens) in approx.items():
        assert exact[term][1] == n_tokens and exact[term][0] >= 0.004 * n_tokens
        assert abs(estimate - exact[term][0]) <= 0.001 * n_tokens


def test_sampled_sentiment(spark, tables):
    exact_sql = load_sql("exact/feed_sentiment")
    approx = sorted_rows(estimates.sampled_sentiment(spark, tables))
    exact = sorted_rows(query_duckdb(tables, exact_sql))
    assert [row[:-1] for row in approx] == [row[:-1] for row in exact]
    for (*_, n_posts, n_sampled, estimate), (*_, exact_value) in zip(approx, exact):
        assert estimate == pytest.approx(
            exact_value, abs=0.15 if n_sampled < n_posts else 1e-12
        )


def test_sample_is_uniform_and_independent_of_input_order(spark, tmp_path):
    posts = [stored_post(row_id, "good", post=1) for row_id in range(20_000)]
    samples = []
    for name, rows in (("forwards", posts), ("backwards", posts[::-1])):
        estimates.sampled_sentiment(
            spark,
            write_tables(tmp_path / name, stored_posts=rows),
            str(tmp_path / name),
        )
        samples.append(
            sorted_rows(
                Table(spark, str(tmp_path / name / "sample")).read().select("row_id")
            )
        )
    assert samples[0] == samples[1] and len(set(samples[0])) == 1000
    assert all(
        200 < sum(row_id // 5000 == quartile for (row_id,) in samples[0]) < 300
        for quartile in range(4)
    )
