"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SCHEMAS = {
    "stored_posts": """
        row_id bigint, channel string, subject string, str_id string, author_id bigint,
        created_at timestamp_ntz, full_text string, favorite_count bigint, retweet_count bigint""",
    "public_posts": """
        id bigint, author_id bigint, posted_at timestamp_ntz, text string, lang string,
        favorites bigint, retweets bigint, fetched_at timestamp_ntz""",
    "timeline_posts": """
        id bigint, author_id bigint, screen_name string, created_at timestamp_ntz, full_text string,
        favorite_count bigint, retweet_count bigint, is_retweet boolean, fetched_at timestamp_ntz""",
    "account_snapshots": """
        author_id bigint, screen_name string, name string, description string, statuses_count bigint,
        friends_count bigint, followers_count bigint, fetched_at timestamp_ntz""",
    "landed_records": "record_id bigint, file_name string, body string",
    "post_labels": """
        row_id bigint, is_test boolean,
        annotations array<struct<result: string, rater: string, confidence: double>>""",
    "candidates": "subject string, phrase string",
    "tracked_accounts": "handle string, subject string, since_id bigint",
    "lemmas": "form string, lemma string",
    "word_tags": "word string, tag string",
    "lexicon": "word string, weight int",
    "stop_words": "word string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
    )
