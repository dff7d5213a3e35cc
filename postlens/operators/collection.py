"""Incremental extraction of each feed's new posts from raw timeline and search results (one row per fetch)."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from postlens.feeds import FEED, OFFICIAL, POST_FIELDS, POST_KEY, PUBLIC
from postlens.functions.posts import to_day, to_epoch_minutes, add_id_prefix
from postlens.functions.tokens import extract_search_words
from postlens.operators.accounts import TrackedAccounts
from postlens.operators.dictionary import Dictionary
from postlens.operators.grouping import (
    get_latest_records,
    aggregate_by,
    explode_non_null,
)
from postlens.operators.ranking import top_k_with_pruning, top_k
from postlens.scratch import materialize

SEARCH_LANGUAGE = "en"
DAILY_SEARCH_LIMIT = 10_000

BATCH_COLUMNS = [*FEED, "author_id", *POST_FIELDS]


def conform_timeline(fetches: DataFrame) -> DataFrame:
    """Conform raw timeline rows to the post schema."""
    return fetches.withColumns(
        {"channel": lit(OFFICIAL), "str_id": add_id_prefix("id")}
    )


def conform_search(fetches: DataFrame) -> DataFrame:
    """Conform raw search rows to the post schema."""
    renames = {
        "posted_at": "created_at",
        "text": "full_text",
        "favorites": "favorite_count",
        "retweets": "retweet_count",
    }
    return fetches.withColumnsRenamed(renames).withColumns(
        {"channel": lit(PUBLIC), "str_id": add_id_prefix("id")}
    )


def union_feeds(columns: list[str], *feeds: DataFrame) -> DataFrame:
    """Union the given columns of several feeds without deduplicating."""
    return reduce(DataFrame.unionByName, [feed.select(*columns) for feed in feeds])


def exclude_retweets(posts: DataFrame) -> DataFrame:
    """Filter out retweets, keeping posts where ``is_retweet`` is null."""
    return posts.filter("is_retweet IS NOT TRUE")


def get_new_timeline_posts(fetches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the latest fetch of each tracked account's original posts after its ``since_id``.

    A first pass over IDs and handles finds the minimum candidate ID. Rows below it are filtered out
    before the shuffle, so a daily run shuffles only new data rather than the full history.
    """
    tracked = TrackedAccounts(accounts)

    def filter_new_posts(df: DataFrame) -> DataFrame:
        return tracked.pair_with(exclude_retweets(df)).filter(
            "since_id IS NULL OR id > since_id"
        )

    (min_id,) = filter_new_posts(fetches).selectExpr("min(id)").collect()[0]
    return conform_timeline(
        filter_new_posts(
            get_latest_records(
                fetches.filter(col("id") >= min_id), ["id"], "fetched_at"
            )
        )
    )


def high_water_marks(accounts: DataFrame, new_posts: DataFrame) -> DataFrame:
    """Return each tracked account with its next cursor, given ``new_posts`` from ``get_new_timeline_posts``."""
    watermarks = aggregate_by(
        new_posts,
        ["handle"],
        "count(*) AS n",
        "max(id) AS newest_id",
        "max_by(created_at, id) AS newest_at",
    )
    return accounts.join(watermarks, "handle", "left").selectExpr(
        *accounts.columns,
        "coalesce(n, 0) AS n_new",
        "coalesce(newest_id, since_id) AS next_since_id",
        "newest_at",
    )


class SearchPhrases:
    """Index of the subjects' search phrases. A text matches a phrase if it contains all its words, in any order or case.

    Each phrase is indexed by its longest word and is only checked against texts containing that word.
    """

    def __init__(self, candidates: DataFrame, language: str = SEARCH_LANGUAGE):
        self._language = language
        phrases = (
            candidates.select("subject", extract_search_words("phrase").alias("words"))
            .filter("array_size(words) > 0")
            .selectExpr(
                "*",
                "array_max(transform(words, word -> struct(length(word), word AS text))).text AS anchor",
            )
        )
        inverted_index = aggregate_by(
            phrases, ["anchor"], "collect_list(struct(subject, words)) AS phrases"
        )
        self._by_anchor = Dictionary(inverted_index, "anchor", "phrases")

    def with_subjects(self, fetches: DataFrame) -> DataFrame:
        """Add ``subjects``, the subjects whose phrase matches each raw search row. Only rows in the search language match."""
        tokenized = fetches.withColumn(
            "_words", when(col("lang") == self._language, extract_search_words("text"))
        )
        subjects_sql = """
            filter(
                flatten(array_compact(_phrases)),
                phrase -> forall(phrase.words, word -> array_contains(_words, word))
            ).subject"""
        with_phrases = self._by_anchor.look_up(tokenized, "_words", "_phrases")
        return with_phrases.withColumn("subjects", expr(subjects_sql)).drop(
            "_words", "_phrases"
        )


def match_posts(
    fetches: DataFrame,
    phrases: SearchPhrases,
    extra_cols: tuple[str, ...] = (),
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Return one row per ``subject`` and post whose latest fetch matches it, with ``first_fetched_at``.

    Matching runs before the shuffle, so apart from IDs and timestamps only the ``extra_cols`` of matching
    fetches are shuffled. If ``days`` is given, only posts from those days are returned.
    """
    in_scope = lit(True)
    if days is not None:
        in_scope = to_day("posted_at").isin(list(days))
        # IDs increase over time, so an ID range filter prunes other days' files but keeps every fetch of these posts.
        min_id, max_id = (
            fetches.filter(in_scope).selectExpr("min(id)", "max(id)").collect()[0]
        )
        fetches = fetches.filter(col("id").between(min_id, max_id))
    annotated = phrases.with_subjects(fetches).selectExpr(
        "id",
        "posted_at",
        "fetched_at",
        "subjects",
        *[f"IF(array_size(subjects) > 0, {c}, NULL) AS {c}" for c in extra_cols],
    )
    posts = get_latest_records(
        annotated, ["id"], "fetched_at", "min(fetched_at) AS first_fetched_at"
    ).filter(in_scope)
    return explode_non_null(
        posts,
        ["id", "posted_at", "first_fetched_at", *extra_cols],
        "subjects",
        "subject",
    )


def search_posts(
    fetches: DataFrame,
    phrases: SearchPhrases,
    days: Sequence[date] | None = None,
    limit: int = DAILY_SEARCH_LIMIT,
) -> DataFrame:
    """Return daily search results: the latest ``limit`` matches per subject and day, in the post schema."""
    matches = match_posts(
        fetches, phrases, ("author_id", "text", "favorites", "retweets"), days
    )
    daily_matches = materialize(matches.withColumn("day", to_day("posted_at")))
    newest_first = [desc("posted_at"), desc("id")]
    return conform_search(
        top_k_with_pruning(
            daily_matches,
            ["subject", "day"],
            newest_first,
            to_epoch_minutes("posted_at"),
            limit,
            "place",
        )
    )


def build_post_batch(official: DataFrame, *public: DataFrame) -> DataFrame:
    """Union the results of ``get_new_timeline_posts`` and ``search_posts`` into one row per feed and post.

    Timeline posts are deduplicated because an account may be tracked under two spellings of its handle.
    """
    return union_feeds(
        BATCH_COLUMNS, official.dropDuplicates(["id", "subject"]), *public
    )


def compute_ingest_counts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Count total and not yet stored posts per feed in a ``build_post_batch`` result, with the new posts' time range."""
    existing_keys = stored.selectExpr(*POST_KEY, "true AS known").distinct()
    return aggregate_by(
        batch.join(existing_keys, POST_KEY, "left").selectExpr(
            *FEED, "IF(known, NULL, created_at) AS new_at"
        ),
        FEED,
        "count(*) AS n_collected",
        "count(new_at) AS n_new",
        "min(new_at) AS first_new_at",
        "max(new_at) AS last_new_at",
    )


def get_latest_matches(matches: DataFrame, k: int = 25) -> DataFrame:
    """Return the latest ``k`` rows of ``match_posts`` per subject and daily run, with the total match count."""
    run_key = ["subject", "run_date"]
    run_matches = materialize(
        matches.selectExpr(
            "subject", "date(posted_at) + 1 AS run_date", "id", "posted_at"
        )
    )
    latest = top_k(
        run_matches, run_key, [desc("posted_at"), desc("id")], k, "recency_rank"
    )
    totals = aggregate_by(run_matches, run_key, "count(*) AS n_matches")
    return latest.join(totals, run_key).select(
        *run_key, "recency_rank", "id", "posted_at", "n_matches"
    )


def compute_search_coverage(
    matches: DataFrame, stored_public: DataFrame, limit: int = DAILY_SEARCH_LIMIT
) -> DataFrame:
    """Count the ``match_posts`` rows per subject and day that exceed the limit, arrive late, or are stored."""
    key_cols = ["subject", "str_id"]
    keyed_matches = matches.withColumn("str_id", add_id_prefix("id")).selectExpr(
        *key_cols,
        "date(posted_at) AS day",
        "datediff(date(first_fetched_at), date(posted_at)) >= 2 AS late",
    )
    # Union and aggregate to deduplicate the stored posts and join both sides in a single shuffle.
    combined = keyed_matches.unionByName(
        stored_public.selectExpr(*key_cols, "true AS stored"), allowMissingColumns=True
    )
    posts = aggregate_by(
        combined,
        key_cols,
        "max(day) AS day",
        "max(late) AS late",
        "max(stored) AS stored",
    )
    return aggregate_by(
        posts.filter("day IS NOT NULL"),
        ["subject", "day"],
        "count(*) AS n_matches",
        f"greatest(count(*) - {limit}, 0) AS n_over_limit",
        "count_if(late) AS n_late",
        "count(stored) AS n_stored",
        "count(stored) / count(*) AS stored_share",
    )
