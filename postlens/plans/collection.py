"""Jobs that ingest relevant posts from landed timelines and search results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postlens.feeds import POST_FIELDS, PUBLIC
from postlens.functions.posts import get_day_bounds
from postlens.operators import collection
from postlens.operators.annotation import with_clean_text
from postlens.operators.layout import range_partition_and_sort
from postlens.plans.inputs import JobInputs
from postlens.scratch import resolve_output_folder, materialize
from postlens.sources.cursors import Cursors
from postlens.sources.feed_store import FeedStore
from postlens.sources.published import Table


def collect_timelines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Collect and clean each tracked account's original posts since its cursor.

    Posts are appended to ``official_feeds`` before the ``cursors`` are advanced, so reruns into the
    same folder are idempotent and a failure between the two steps loses no data.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "collect_timelines")
    cursors = Cursors(spark, f"{output}/cursors")
    accounts = cursors.apply(inputs.table("tracked_accounts"))
    posts = materialize(
        collection.get_new_timeline_posts(inputs.table("timeline_posts"), accounts)
    )
    FeedStore(spark, f"{output}/official_feeds").append_new(
        collection.build_post_batch(posts)
    )
    cursors.save(collection.high_water_marks(accounts, posts))
    return with_clean_text(posts.select("handle", "subject", *POST_FIELDS))


def collect_search_posts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    run_date: date | None = None,
    limit: int = collection.DAILY_SEARCH_LIMIT,
) -> DataFrame:
    """Collect and clean the latest English posts matching each candidate's phrase, up to ``limit`` per day.

    Without ``run_date``, every landed day is processed. With it, only the previous day is processed, and
    only that day's partition of ``public_feeds`` is overwritten.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "collect_search_posts")
    feeds_table = Table(spark, f"{output}/public_feeds", ["day", "subject"])
    target_days = [get_day_bounds(run_date)[0]] if run_date else None
    posts = collection.search_posts(
        inputs.search_results(), inputs.phrases, target_days, limit
    )
    partitions = (
        list(map(str, target_days)) if target_days else feeds_table.parts_of(posts)
    )
    sorted_posts = range_partition_and_sort(
        posts.select("day", "subject", *POST_FIELDS), "day", "subject", "str_id"
    )
    feeds_table.replace(with_clean_text(sorted_posts), partitions)
    return feeds_table.read(partitions).drop("day")


def union_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Union all fetches of landed timelines and search results under a common post schema."""
    inputs = JobInputs(spark, tables)
    return collection.union_feeds(
        [
            "channel",
            "str_id",
            "author_id",
            "created_at",
            "full_text",
            "favorite_count",
            "retweet_count",
            "fetched_at",
        ],
        collection.conform_timeline(inputs.table("timeline_posts")),
        collection.conform_search(inputs.table("public_posts")),
    )


def high_water_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each tracked account's cursor for the next collection run. Cursors never decrease."""
    inputs = JobInputs(spark, tables)
    accounts = inputs.table("tracked_accounts").select("handle", "since_id")
    fetches = inputs.table("timeline_posts").select(
        "id", "screen_name", "created_at", "is_retweet", "fetched_at"
    )
    return collection.high_water_marks(
        accounts, collection.get_new_timeline_posts(fetches, accounts)
    )


def newest_per_phrase(spark: SparkSession, tables: str) -> DataFrame:
    """List the 25 latest search matches per candidate and daily run, with the total match count."""
    inputs = JobInputs(spark, tables)
    return collection.get_latest_matches(
        collection.match_posts(inputs.search_results(), inputs.phrases)
    )


def search_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report the matches that daily searches miss: over the limit, late-arriving or not stored."""
    inputs = JobInputs(spark, tables)
    matches = collection.match_posts(inputs.search_results(), inputs.phrases)
    return collection.compute_search_coverage(matches, inputs.posts(PUBLIC))
