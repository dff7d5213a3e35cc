"""CSV I/O that round-trips quotes, backslashes, line breaks and leading or trailing whitespace."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from postlens.feeds import FEED, POST_FIELDS
from postlens.operators.layout import range_partition_and_sort
from postlens.operators.ranking import add_row_numbers

# RFC 4180 quoting without trimming. Null is written as an empty field and an empty string as "".
WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# An unquoted empty field is always read as null. Setting nullValue to a sentinel that matches no real
# value prevents a quoted empty field from being read as null too.
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": uuid4().hex,
}

EXPORT_OPTIONS = {
    "timestampNTZFormat": "M/d/yyyy H:mm",
    "nullValue": "",
    "emptyValue": "",
}
EXPORT_SCHEMA = """
    row_index bigint, str_id string, created_at timestamp_ntz, full_text string, favorite_count bigint,
    retweet_count bigint, channel string, subject string"""


def write_exports(posts: DataFrame, folder: str) -> None:
    """Write posts as CSV partitioned by feed, newest first, with a zero-based index in an unnamed first column.

    A large feed is split into multiple files, whose names sort in row order.
    """
    selected = posts.select(*FEED, "row_id", *POST_FIELDS)
    indexed = add_row_numbers(
        selected,
        [desc("created_at"), desc("row_id")],
        FEED,
        "row_index",
        start=0,
        slice_col="slice",
    )
    ordered = range_partition_and_sort(indexed, *FEED, "row_index", slice_col="slice")
    exported = ordered.select(*FEED, col("row_index").alias(""), *POST_FIELDS)
    exported.write.partitionBy(*FEED).options(
        **{**WRITE_OPTIONS, **EXPORT_OPTIONS}
    ).csv(folder)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_exports``. Timestamps are truncated to the minute and empty text becomes null."""
    df = (
        spark.read.schema(EXPORT_SCHEMA)
        .options(**{**READ_OPTIONS, **EXPORT_OPTIONS})
        .csv(folder)
    )
    return df.fillna("", FEED).select(*FEED, "row_index", *POST_FIELDS)
