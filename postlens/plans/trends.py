"""Sentiment time series jobs. Input rows are not deduplicated, and posts with null text have no label.

Posts are labelled with the lexicon, or with the trained classifier in ``model_folder`` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.feeds import OFFICIAL, PUBLIC
from postlens.operators import trends
from postlens.plans.inputs import JobInputs


def daily_sentiment(
    spark: SparkSession, tables: str, model_folder: str | None = None
) -> DataFrame:
    """Aggregate daily sentiment for each candidate's official posts and for public posts about them."""
    return trends.daily_sentiment(JobInputs(spark, tables, model_folder).scored())


def daily_official_sentiment(
    spark: SparkSession, tables: str, model_folder: str | None = None
) -> DataFrame:
    """Aggregate daily sentiment for each candidate's official posts."""
    return trends.daily_sentiment(
        JobInputs(spark, tables, model_folder).scored(OFFICIAL)
    )


def daily_public_sentiment(
    spark: SparkSession, tables: str, model_folder: str | None = None
) -> DataFrame:
    """Aggregate daily public sentiment about each candidate, counted by post and by author."""
    return trends.daily_sentiment_with_authors(
        JobInputs(spark, tables, model_folder).scored(PUBLIC)
    )


def rolling_sentiment(
    spark: SparkSession, tables: str, model_folder: str | None = None
) -> DataFrame:
    """Compute seven-day rolling and cumulative sentiment per feed, filling in missing dates."""
    return trends.rolling_sentiment(daily_sentiment(spark, tables, model_folder))


def sentiment_swings(
    spark: SparkSession, tables: str, model_folder: str | None = None
) -> DataFrame:
    """Measure how far each day's share of negative public posts deviates from the preceding week."""
    daily_df = trends.daily_sentiment(
        JobInputs(spark, tables, model_folder).scored(PUBLIC)
    )
    return trends.sentiment_swings(daily_df).drop("channel")


def official_public_correlation(
    spark: SparkSession, tables: str, model_folder: str | None = None
) -> DataFrame:
    """Correlate each candidate's official sentiment with subsequent public sentiment, at lags of up to three days."""
    return trends.lagged_correlation(daily_sentiment(spark, tables, model_folder))


def public_response(
    spark: SparkSession, tables: str, model_folder: str | None = None
) -> DataFrame:
    """Compare public volume and sentiment in the hour before and the hour after each official post."""
    inputs = JobInputs(spark, tables, model_folder)
    return trends.public_response(inputs.posts(OFFICIAL), inputs.scored(PUBLIC))
