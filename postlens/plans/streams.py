"""Streaming jobs that process all available data in a table, then stop and return the current result.

Rerunning a job with the same ``output`` resumes from its checkpoint. Late rows are never dropped,
and results do not depend on arrival order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.feeds import PUBLIC
from postlens.plans.inputs import JobInputs
from postlens.scratch import resolve_output_folder
from postlens.sources.tables import SCHEMAS, table_path
from postlens.streaming import accounts, posts, sentiment
from postlens.streaming.batches import read_landed_stream


def stream_search_feed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the cleaned public feeds from search results, deduplicated by subject and post."""
    output = resolve_output_folder(spark, output, "stream_search_feed")
    public_posts = _read_table_stream(spark, tables, "public_posts", output)
    return posts.stream_search_feed_updates(
        public_posts, JobInputs(spark, tables).phrases, output
    )


def stream_top_posts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain each official account's top three posts as later fetches update their engagement counts."""
    output = resolve_output_folder(spark, output, "stream_top_posts")
    return posts.stream_top_post_updates(
        _read_table_stream(spark, tables, "timeline_posts", output), output
    )


def stream_timeline_cursors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Advance each account's collection cursor as timeline posts arrive. Late posts never move it backwards."""
    output = resolve_output_folder(spark, output, "stream_timeline_cursors")
    return accounts.stream_cursor_updates(
        _read_table_stream(spark, tables, "timeline_posts", output), output
    )


def stream_latest_profiles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest profile per account as snapshots arrive. A late snapshot never overwrites a newer one."""
    output = resolve_output_folder(spark, output, "stream_latest_profiles")
    return accounts.stream_profile_updates(
        _read_table_stream(spark, tables, "account_snapshots", output), output
    )


def stream_author_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's posts, splitting on gaps over 30 minutes, to detect continuously active accounts."""
    output = resolve_output_folder(spark, output, "stream_author_sessions")
    return accounts.stream_session_updates(
        _read_table_stream(spark, tables, "public_posts", output), output
    )


def stream_daily_sentiment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain daily sentiment per feed. Duplicates are ignored, and late posts update the day they were posted."""
    output = resolve_output_folder(spark, output, "stream_daily_sentiment")
    stored_posts = _read_table_stream(spark, tables, "stored_posts", output)
    return sentiment.stream_daily_sentiment_updates(
        stored_posts, JobInputs(spark, tables).lexicon, output
    )


def stream_sliding_volume(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track public post volume and sentiment per candidate in six-hour windows sliding hourly, e.g. during a debate."""
    output = resolve_output_folder(spark, output, "stream_sliding_volume")
    public_posts = _read_table_stream(spark, tables, "stored_posts", output).filter(
        col("channel") == PUBLIC
    )
    return sentiment.stream_sliding_volume_updates(
        public_posts, JobInputs(spark, tables).lexicon, output
    )


def _read_table_stream(
    spark: SparkSession, tables: str, name: str, output: str
) -> DataFrame:
    arrival_col = "row_id" if name == "stored_posts" else "fetched_at"
    return read_landed_stream(
        spark, table_path(tables, name), SCHEMAS[name], arrival_col, f"{output}/replay"
    )
