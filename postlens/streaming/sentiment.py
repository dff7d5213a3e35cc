"""Streaming jobs that maintain sentiment tables from the stored feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, window

from postlens.feeds import FEED, POST_KEY
from postlens.functions.labels import (
    LABELS,
    label_counts,
    net_sentiment,
    sum_label_counts,
)
from postlens.functions.posts import ID_PREFIX, to_week_start
from postlens.operators.activity import first_rows
from postlens.operators.grouping import get_latest_records, aggregate_by
from postlens.operators.sentiment import SentimentModel, score_sentiment
from postlens.scratch import materialize
from postlens.sources.published import Table
from postlens.streaming.batches import id_range, merge_batch, run_available_now


def stream_daily_sentiment_updates(
    posts_df: DataFrame, model: SentimentModel, root: str
) -> DataFrame:
    """Maintain label counts per feed and day, deduplicating each post to its first appended row.

    A batch adds its posts to the counts and retracts the rows they supersede, so only the affected days
    are rewritten. The counts are committed first, while the superseded rows are still readable.
    """
    scored_table = Table(posts_df.sparkSession, f"{root}/scored_posts", ["id_range"])
    daily_table = Table(posts_df.sparkSession, f"{root}/daily_sentiment", ["day"])
    post_id = expr(
        f"coalesce(try_cast(substr(str_id, {len(ID_PREFIX) + 1}) AS bigint), 0)"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_sentiment(batch_df, model).select(
            *POST_KEY, "row_id", "created_at", "label", id_range(post_id)
        )
        updates_df = materialize(first_rows(scored_df))
        affected_partitions = scored_table.parts_of(updates_df)
        deltas_df = _to_count_deltas(updates_df, 1)
        if scored_table.exists:
            # If a post is in both the table and the batch, retract the row with the larger row_id.
            latest_df = get_latest_records(
                scored_table.read(affected_partitions).unionByName(updates_df),
                POST_KEY,
                "row_id",
                "count(*) AS n_rows",
            )
            deltas_df = deltas_df.unionByName(
                _to_count_deltas(latest_df.filter("n_rows > 1"), -1)
            )
        merge_batch(
            daily_table,
            materialize(_sum_daily_counts(deltas_df)),
            lambda df: _sum_daily_counts(df).filter("n_posts > 0"),
            batch_id,
        )
        merge_batch(scored_table, updates_df, first_rows, batch_id, affected_partitions)

    run_available_now(posts_df, root, process_batch)
    return daily_table.read().withColumn("net_sentiment", net_sentiment())


def _to_count_deltas(posts_df: DataFrame, sign: int) -> DataFrame:
    """Convert labelled posts to daily count deltas. Use a ``sign`` of 1 to add them or -1 to retract them."""
    label_exprs = [
        f"IF(label = '{label}', {sign}L, 0) AS n_{label}" for label in LABELS
    ]
    return posts_df.selectExpr(
        *FEED, "date(created_at) AS day", f"{sign}L AS n_posts", *label_exprs
    )


def _sum_daily_counts(counts_df: DataFrame) -> DataFrame:
    return aggregate_by(counts_df, [*FEED, "day"], *sum_label_counts())


def stream_sliding_volume_updates(
    posts_df: DataFrame, model: SentimentModel, root: str, window_hours: int = 6
) -> DataFrame:
    """Maintain label counts per subject in windows that slide hourly, rewriting only the affected weeks.

    Each batch is pre-aggregated by hour, so the hourly counts rather than individual posts are
    replicated across overlapping windows.
    """
    windows_table = Table(posts_df.sparkSession, f"{root}/windows", ["week"])

    def sum_window_counts(counts_df: DataFrame) -> DataFrame:
        return aggregate_by(
            counts_df, ["subject", "window", "week"], *sum_label_counts()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_sentiment(batch_df, model)
        hourly_df = aggregate_by(
            scored_df, ["subject", window("created_at", "1 hour")], *label_counts()
        )
        updates_df = (
            materialize(
                hourly_df.withColumn("hour", col("window.start")).drop("window")
            )
            .withColumn("window", window("hour", f"{window_hours} hours", "1 hour"))
            .withColumn("week", to_week_start("window.start"))
            .drop("hour")
        )
        merge_batch(windows_table, updates_df, sum_window_counts, batch_id)

    run_available_now(posts_df, root, process_batch)
    window_bounds = [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return windows_table.read().select(
        "subject",
        *window_bounds,
        "n_posts",
        "n_positive",
        "n_negative",
        net_sentiment().alias("net_sentiment"),
    )
