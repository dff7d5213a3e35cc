"""Jobs that analyse the users who post about the candidates."""

from pyspark.sql import DataFrame, SparkSession

from postlens.feeds import PUBLIC
from postlens.operators import accounts, audience, graphs
from postlens.plans.inputs import JobInputs


def author_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each user's posts about each candidate: volume, sentiment, and first and last opinion."""
    return audience.author_sentiment(JobInputs(spark, tables).scored(PUBLIC))


def author_sentiment_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the users per day who keep or change their stance towards each candidate."""
    return audience.count_stance_transitions(JobInputs(spark, tables).scored(PUBLIC))


def head_to_head(spark: SparkSession, tables: str) -> DataFrame:
    """Report weekly which of two candidates is preferred by users who post about both, and with what confidence."""
    return audience.compare_subject_sentiment(JobInputs(spark, tables).scored(PUBLIC))


def audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the overlap between the sets of users who post about two candidates."""
    return audience.compute_audience_overlap(JobInputs(spark, tables).posts(PUBLIC))


def audience_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how many users keep posting about a candidate in the weeks after their first post."""
    return audience.compute_audience_retention(JobInputs(spark, tables).posts(PUBLIC))


def audience_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Weight each feed's daily sentiment by each author's follower count at the time of posting."""
    inputs = JobInputs(spark, tables)
    return accounts.audience_reach(inputs.scored(), inputs.table("account_snapshots"))


def mention_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Rank accounts by influence using 20 PageRank iterations over the mention and retweet graph."""
    inputs = JobInputs(spark, tables)
    return graphs.compute_pagerank(
        graphs.build_mention_edges(inputs.posts(), inputs.table("account_snapshots"))
    )
