"""Streaming jobs that maintain post tables from landed search results and timelines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from postlens.functions.cleaning import clean_text
from postlens.functions.posts import engagement
from postlens.operators.collection import (
    SearchPhrases,
    conform_search,
    exclude_retweets,
)
from postlens.operators.grouping import get_latest_records, explode_non_null
from postlens.operators.ranking import top_k
from postlens.sources.published import Table
from postlens.streaming.batches import id_range, merge_batch, run_available_now


def stream_search_feed_updates(
    fetches_df: DataFrame, phrases: SearchPhrases, root: str
) -> DataFrame:
    """Upsert the latest version of each subject's matching posts, with first-seen and last-seen times."""
    feeds_table = Table(fetches_df.sparkSession, f"{root}/feeds", ["id_range"])

    def merge_posts(df: DataFrame) -> DataFrame:
        return get_latest_records(
            df, ["subject", "str_id"], "last_seen", "min(first_seen) AS first_seen"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches_df = conform_search(
            explode_non_null(
                phrases.with_subjects(batch_df), batch_df.columns, "subjects", "subject"
            )
        )
        updates_df = matches_df.select(
            "subject",
            "str_id",
            "created_at",
            clean_text("full_text").alias("clean_text"),
            "favorite_count",
            "retweet_count",
            expr("fetched_at AS first_seen"),
            expr("fetched_at AS last_seen"),
            id_range("id"),
        )
        merge_batch(
            feeds_table,
            updates_df,
            merge_posts,
            batch_id,
            feeds_table.parts_of(batch_df.select(id_range("id"))),
        )

    run_available_now(fetches_df, root, process_batch)
    return feeds_table.read().drop("id_range")


def stream_top_post_updates(fetches_df: DataFrame, root: str, k: int = 3) -> DataFrame:
    """Maintain each author's top ``k`` posts by engagement, excluding retweets.

    Engagement can decrease, so every post is retained. The overall ranking is built from the top ``k``
    posts in each ID range, which a batch recomputes only for the affected ranges.
    """
    posts_table = Table(fetches_df.sparkSession, f"{root}/posts", ["id_range"])
    ranking_table = Table(fetches_df.sparkSession, f"{root}/ranking")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.select(
            "id",
            "author_id",
            "created_at",
            engagement().alias("engagement"),
            "is_retweet",
            "fetched_at",
            id_range("id"),
        )
        affected_partitions = posts_table.parts_of(updates_df)
        merge_batch(
            posts_table,
            updates_df,
            lambda df: get_latest_records(df, ["id"], "fetched_at"),
            batch_id,
            affected_partitions,
        )

        original_posts_df = exclude_retweets(
            posts_table.read(affected_partitions)
        ).drop("is_retweet", "fetched_at")
        top_posts_df = top_k(
            original_posts_df,
            ["author_id", "id_range"],
            [desc("engagement"), "id"],
            k,
            "post_rank",
        )
        if ranking_table.exists:
            top_posts_df = (
                ranking_table.read()
                .filter(~col("id_range").cast("string").isin(affected_partitions))
                .unionByName(top_posts_df)
            )
        overall_rank = expr(
            "row_number() OVER (PARTITION BY author_id ORDER BY engagement DESC, id)"
        )
        ranking_table.replace(top_posts_df.withColumn("post_rank", overall_rank))

    run_available_now(fetches_df, root, process_batch)
    return (
        ranking_table.read()
        .filter(f"post_rank <= {k}")
        .select("author_id", "post_rank", "id", "created_at", "engagement")
    )
