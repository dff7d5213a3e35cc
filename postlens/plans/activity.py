"""Jobs that report feed volume and engagement (favorites plus retweets)."""

from pyspark.sql import DataFrame, SparkSession

from postlens.feeds import PUBLIC
from postlens.operators import activity
from postlens.plans.inputs import JobInputs


def feed_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Build the metadata sheet: row, post, author and day counts, time span and engagement totals per feed."""
    return activity.feed_metadata(JobInputs(spark, tables).posts())


def top_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Build the top-three sheet: each feed's highest-engagement posts, based on their latest stored counts."""
    return activity.top_posts(JobInputs(spark, tables).posts())


def share_of_voice(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each candidate's daily share of distinct public posts and of their engagement."""
    return activity.share_of_voice(JobInputs(spark, tables).posts(PUBLIC))


def engagement_by_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Compare engagement between positive and negative posts in each feed, counting each post once."""
    return activity.engagement_by_sentiment(JobInputs(spark, tables).scored())


def feed_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """List the date ranges in which a candidate's feed has no posts, so they can be backfilled."""
    inputs = JobInputs(spark, tables)
    return activity.feed_gaps(inputs.posts(), inputs.table("candidates"))
