"""Streaming jobs that maintain account tables from landed timelines, snapshots and search results.

Jobs that must count each post once deduplicate against a ``seen`` table of post keys. That table is
committed last, so a batch retried after a failure identifies the same new posts as the first attempt.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from postlens.functions.posts import to_epoch_minutes
from postlens.operators.collection import exclude_retweets
from postlens.operators.grouping import get_latest_records, aggregate_by
from postlens.scratch import materialize
from postlens.sources.published import Table
from postlens.streaming.batches import (
    append_batch,
    is_batch_committed,
    id_range,
    merge_batch,
    run_available_now,
    unseen,
)


def stream_profile_updates(snapshots_df: DataFrame, root: str) -> DataFrame:
    """Maintain each account's latest snapshot, first-seen time and peak follower count.

    A batch updates accounts scattered across the table, so updates are appended and merged on read.
    """
    profiles_table = Table(snapshots_df.sparkSession, f"{root}/profiles")

    def merge_profiles(df: DataFrame) -> DataFrame:
        agg_exprs = [
            "min(first_seen) AS first_seen",
            "max(peak_followers) AS peak_followers",
        ]
        return get_latest_records(df, ["author_id"], "fetched_at", *agg_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.selectExpr(
            "*", "fetched_at AS first_seen", "followers_count AS peak_followers"
        )
        append_batch(profiles_table, updates_df, merge_profiles, batch_id)

    run_available_now(snapshots_df, root, process_batch)
    return merge_profiles(profiles_table.read())


def stream_cursor_updates(fetches_df: DataFrame, root: str) -> DataFrame:
    """Maintain each author's latest post, distinct post count and fetch count, excluding retweets."""
    cursors_table = Table(fetches_df.sparkSession, f"{root}/cursors")
    seen_table = Table(fetches_df.sparkSession, f"{root}/seen", ["id_range"])

    def merge_cursors(df: DataFrame) -> DataFrame:
        return aggregate_by(
            df,
            ["author_id"],
            "max(newest) AS newest",
            "sum(n_posts) AS n_posts",
            "sum(n_fetches) AS n_fetches",
            "max(last_fetched_at) AS last_fetched_at",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(seen_table, batch_id):
            return
        original_posts_df = exclude_retweets(batch_df)
        new_posts_df = materialize(
            unseen(
                seen_table, original_posts_df.select("author_id", "id", id_range("id"))
            )
        )
        fetch_updates_df = original_posts_df.selectExpr(
            "author_id",
            "struct(id, fetched_at, created_at) AS newest",
            "1L AS n_fetches",
            "fetched_at AS last_fetched_at",
        )
        updates_df = fetch_updates_df.unionByName(
            new_posts_df.selectExpr("author_id", "1L AS n_posts"),
            allowMissingColumns=True,
        )
        merge_batch(cursors_table, updates_df, merge_cursors, batch_id)
        seen_table.append(seen_table.in_few_files(new_posts_df), batch_id=batch_id)

    run_available_now(fetches_df, root, process_batch)
    return cursors_table.read().selectExpr(
        "author_id",
        "newest.id AS since_id",
        "newest.created_at AS newest_at",
        "n_posts",
        "n_fetches",
        "last_fetched_at",
    )


def stream_session_updates(
    fetches_df: DataFrame, root: str, pause_minutes: int = 30
) -> DataFrame:
    """Sessionize each author's posts, starting a new session after a gap of more than ``pause_minutes``.

    Sessions are partitioned by end date. A new post can only extend sessions that end no earlier than
    ``pause_minutes`` before it, so a batch skips all earlier partitions.
    """
    sessions_table = Table(fetches_df.sparkSession, f"{root}/sessions", ["end_day"])
    seen_table = Table(fetches_df.sparkSession, f"{root}/seen", ["day"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(seen_table, batch_id):
            return
        posts_df = batch_df.selectExpr(
            "author_id", "id", "posted_at", "date(posted_at) AS day"
        )
        new_posts_df = materialize(
            unseen(seen_table, posts_df.filter("author_id IS NOT NULL"))
        )
        (first_day,) = new_posts_df.selectExpr(
            f"date(min(posted_at) - INTERVAL {pause_minutes} MINUTES)"
        ).collect()[0]
        affected_partitions = [
            day
            for day in sessions_table.parts
            if first_day and day >= first_day.isoformat()
        ]
        merge_sessions = partial(_merge_intervals, pause_minutes=pause_minutes)
        merge_batch(
            sessions_table,
            _build_session_intervals(new_posts_df, pause_minutes),
            merge_sessions,
            batch_id,
            affected_partitions,
        )
        seen_table.append(seen_table.in_few_files(new_posts_df), batch_id=batch_id)

    run_available_now(fetches_df, root, process_batch)
    return sessions_table.read().drop("end_day")


def _build_session_intervals(posts_df: DataFrame, pause_minutes: int) -> DataFrame:
    """Pre-aggregate each author's posts into time buckets of ``pause_minutes``.

    Posts in one bucket always belong to the same session. This limits skew: even the most active account
    contributes only a few dozen rows per day to the window function that merges the intervals.
    """
    return aggregate_by(
        posts_df,
        [
            "author_id",
            floor(to_epoch_minutes("posted_at") / pause_minutes).alias("slot"),
        ],
        "min(posted_at) AS session_start",
        "max(posted_at) AS session_end",
        "count(*) AS n_posts",
        "max(day) AS end_day",
    ).drop("slot")


def _merge_intervals(spans: DataFrame, pause_minutes: int) -> DataFrame:
    """Merge each author's intervals that overlap or are at most ``pause_minutes`` apart."""
    window_spec = "PARTITION BY author_id ORDER BY session_start"
    prev_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = spans.selectExpr(
        "*",
        f"session_start > {prev_max_end} + INTERVAL {pause_minutes} MINUTES AS after_pause",
    )
    return aggregate_by(
        flagged_df.selectExpr(
            "*", f"count_if(after_pause) OVER ({window_spec}) AS session"
        ),
        ["author_id", "session"],
        "min(session_start) AS session_start",
        "max(session_end) AS session_end",
        "sum(n_posts) AS n_posts",
        "max(end_day) AS end_day",
    ).drop("session")
