"""Approximate aggregations using bounded-size sketches that are built per task and merged by Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, percentile_approx, posexplode

from postlens.feeds import FEED
from postlens.functions.posts import to_day, engagement
from postlens.functions.tokens import ngrams
from postlens.operators.grouping import aggregate_by, explode_non_null
from postlens.operators.joins import Lookup
from postlens.operators.ranking import top_k

# HyperLogLog with 2 ** 14 registers takes 16 KB and has a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5_000
# With this many counters, the error in a term's count is below 0.03% of the total token count.
TERM_COUNTERS = 10_000


def build_daily_audience_sketches(posts: DataFrame) -> DataFrame:
    """Count posts with an author and build a HyperLogLog sketch of the authors, per subject and day."""
    return aggregate_by(
        posts.filter("author_id IS NOT NULL"),
        ["subject", to_day().alias("day")],
        "count(*) AS n_posts",
        f"hll_sketch_agg(author_id, {REGISTER_BITS}) AS authors",
    )


def audience_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct authors per subject from ``build_daily_audience_sketches`` output."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (period, start)",
    )
    return aggregate_by(
        periods,
        ["subject", "period", "start"],
        "coalesce(start, min(day)) AS period_start",
        "sum(n_posts) AS n_posts",
        "hll_sketch_estimate(hll_union_agg(authors)) AS n_authors",
    ).drop("start")


def estimate_engagement_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate engagement percentiles per feed. Each estimate is a value observed in that feed."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(engagement(), fractions, RANK_ACCURACY).alias(
        "engagement"
    )
    feed_stats = aggregate_by(posts, FEED, "count(*) AS n_posts", quantiles).withColumn(
        "percent", lit(list(percentiles))
    )
    exploded = feed_stats.selectExpr(
        *FEED, "n_posts", "inline(arrays_zip(percent, engagement))"
    )
    return exploded.select(*FEED, "percent", "n_posts", "engagement")


def find_frequent_terms(annotated: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: every unigram with at least ``min_share`` of its feed's tokens, and none below 80% of that."""
    cutoff = 0.9 * min_share
    feed_stats = aggregate_by(
        explode_non_null(annotated, FEED, "unigrams", "term"),
        FEED,
        "count(*) AS n_tokens",
        f"approx_top_k(term, {int(1 / cutoff) + 1}, {max(TERM_COUNTERS, int(50 / min_share))}) AS leaders",
    )
    terms = feed_stats.selectExpr(
        *FEED, "inline(leaders) AS (term, n_uses)", "n_tokens"
    )
    return terms.filter(f"n_uses >= {cutoff}D * n_tokens")


def vocabulary_sizes(lemmatized: DataFrame, max_length: int = 3) -> DataFrame:
    """Compute total and approximate distinct counts of ``lemmas`` n-grams per feed and n-gram length."""
    ngrams_by_length = array(
        *[ngrams("lemmas", length) for length in range(1, max_length + 1)]
    )
    ngram_arrays = lemmatized.select(
        *FEED, posexplode(ngrams_by_length).alias("index", "grams")
    )
    return aggregate_by(
        explode_non_null(
            ngram_arrays, [*FEED, expr("index + 1 AS gram_length")], "grams", "gram"
        ),
        [*FEED, "gram_length"],
        "count(*) AS n_grams",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(gram), {REGISTER_BITS})) AS n_distinct",
    )


def sample_feeds(posts: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample ``size`` rows per feed, or all rows of a smaller feed, and add the feed's ``n_posts``.

    The rows with the smallest ``row_id`` hashes are selected, so the result is independent of input order.
    Before ranking, rows are prefiltered to a hash range expected to contain ``2 * size + 200`` of them;
    the probability that it contains fewer than ``size`` is below 1e-70.
    """
    feed_sizes = Lookup.computed(aggregate_by(posts, FEED, "count(*) AS n_posts"))
    hashed = posts.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({seed}, row_id), 11) / {2**53} AS _lot"
    )
    candidates = feed_sizes.join(hashed, FEED).filter(
        f"_lot * n_posts <= {2 * size + 200}"
    )
    return top_k(candidates, FEED, ["_lot", "row_id"], size, "_place").drop(
        "_lot", "_place"
    )
