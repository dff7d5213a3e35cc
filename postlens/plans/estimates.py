"""Approximate jobs that accept a small, known error so that cost barely grows with data cardinality."""

from pyspark.sql import DataFrame, SparkSession

from postlens.feeds import FEED, PUBLIC
from postlens.functions.labels import polarity
from postlens.operators import estimates
from postlens.operators.grouping import aggregate_by
from postlens.operators.sentiment import score_sentiment
from postlens.plans.inputs import JobInputs
from postlens.scratch import resolve_output_folder
from postlens.sources.published import publish


def approx_audience_size(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct users posting about each candidate per day, per week and overall, with about 1% error.

    One sketch per subject and day is written to ``daily_sketches``; all estimates derive from these alone.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "approx_audience_size")
    sketches = estimates.build_daily_audience_sketches(inputs.posts(PUBLIC))
    return estimates.audience_sizes(publish(sketches, f"{output}/daily_sketches"))


def approx_engagement_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the 50th, 75th, 90th and 99th percentiles of engagement in each feed."""
    return estimates.estimate_engagement_quantiles(JobInputs(spark, tables).posts())


def approx_frequent_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Find the words that make up at least 0.5% of a feed without counting its whole vocabulary."""
    return estimates.find_frequent_terms(JobInputs(spark, tables).lightly_annotated())


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct words and phrases in each feed, to size a vocabulary before fitting."""
    return estimates.vocabulary_sizes(JobInputs(spark, tables).lemmatized())


def sampled_sentiment(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    size: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Estimate each feed's net sentiment from an unbiased sample, for when scoring every post is too expensive.

    Only the sampled rows are scored. They are written to ``sample`` with their labels.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "sampled_sentiment")
    posts = (
        inputs.posts()
        .filter("full_text IS NOT NULL")
        .select(*FEED, "row_id", "str_id", "full_text")
    )
    scored = score_sentiment(estimates.sample_feeds(posts, size, seed), inputs.lexicon)
    sample = publish(scored, f"{output}/sample").withColumn("polarity", polarity())
    return aggregate_by(
        sample,
        [*FEED, "n_posts"],
        "count(*) AS n_sampled",
        "avg(polarity) AS net_estimate",
    )
