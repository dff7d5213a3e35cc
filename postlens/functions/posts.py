"""Columns derived from a post's id, timestamp, engagement counts and annotations."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, get, lit, substring, trunc

ID_PREFIX = "id_"


def add_id_prefix(post_id: Column | str) -> Column:
    """Prefix a post id so that spreadsheets treat its 19 digits as a string rather than a double."""
    return concat(lit(ID_PREFIX), post_id)


def parse_local_timestamp(iso_timestamp: Column | str) -> Column:
    """The time written in ``2024-02-09T07:05:00+05:30`` with its zone dropped, not converted."""
    return substring(iso_timestamp, 1, 19).try_cast("timestamp_ntz")


def to_day(timestamp_col: str = "created_at") -> Column:
    """Return the date of a timezone-naive timestamp."""
    return col(timestamp_col).cast("date")


def to_week_start(timestamp_col: str = "created_at") -> Column:
    """Return the Monday on or before a timezone-naive timestamp or a date."""
    return trunc(to_day(timestamp_col), "week")


def to_epoch_minutes(timestamp_col: str = "created_at") -> Column:
    """Convert a timezone-naive timestamp to epoch minutes. Unlike ``date_trunc``, this ignores the session time zone."""
    return expr(
        f"unix_date(date(`{timestamp_col}`)) * 1440L + hour(`{timestamp_col}`) * 60 + minute(`{timestamp_col}`)"
    )


def get_day_bounds(run_date: date) -> tuple[date, date]:
    """Return the half-open date range ``[run_date - 1 day, run_date)`` covered by a daily run."""
    return run_date - timedelta(days=1), run_date


def engagement() -> Column:
    """Sum favorites and retweets, treating null counts as 0."""
    return expr("coalesce(favorite_count, 0) + coalesce(retweet_count, 0)")


def get_first_annotation(annotations: Column | str = "annotations") -> Column:
    """Return the first annotation, which determines the post's annotated label, or null if there is none."""
    return get(annotations, 0)
