"""Operators for labelling posts with a sentiment model."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postlens.feeds import FEED
from postlens.functions.cleaning import clean_text
from postlens.functions.tokens import tokenize_cleaned_text
from postlens.operators.annotation import (
    lemmatize,
    remove_stopwords,
    with_clean_text,
    with_words,
)
from postlens.operators.dictionary import Dictionary
from postlens.operators.grouping import aggregate_by, explode_non_null
from postlens.runtime import require_columns


class SentimentModel(Protocol):
    """Interface for models that label posts, such as a lexicon, a trained classifier or a pretrained network."""

    def score(self, posts: DataFrame, text_col: str) -> DataFrame:
        """Add ``label`` to posts that have ``text_col`` and ``words`` columns. Null text gets a null label."""


def score_sentiment(
    posts: DataFrame, model: SentimentModel, text_col: str = "full_text"
) -> DataFrame:
    """Add ``label`` and any other model output columns to every post."""
    return model.score(with_words(posts, text_col), text_col).drop("words")


def analyse_posts(
    posts: DataFrame,
    model: SentimentModel,
    lemmas: Dictionary,
    stop_words: Dictionary,
    text_col: str = "full_text",
) -> DataFrame:
    """Add ``clean_text``, ``text_length`` and ``label`` to every post in a single pass over its text."""
    require_columns(posts, [text_col])
    return analyse_cleaned(
        with_clean_text(posts, text_col), model, lemmas, stop_words, text_col
    )


def analyse_cleaned(
    posts: DataFrame,
    model: SentimentModel,
    lemmas: Dictionary,
    stop_words: Dictionary,
    text_col: str = "full_text",
) -> DataFrame:
    """Like ``analyse_posts``, for posts that already have ``clean_text``, such as those in the feed store."""
    tokenized = posts.withColumn("words", tokenize_cleaned_text("clean_text"))
    preprocessed = remove_stopwords(lemmatize(tokenized, lemmas), stop_words).drop(
        "lemmas", "unigrams"
    )
    return model.score(preprocessed, text_col).drop("words")


def select_sentiment_columns(
    analysed: DataFrame, *keys: str, text_col: str = "full_text"
) -> DataFrame:
    """Select the given keys and the eight columns of the sentiment table."""
    return analysed.selectExpr(
        *keys,
        "str_id",
        "created_at",
        f"`{text_col}` AS text_full",
        "favorite_count",
        "retweet_count",
        "clean_text AS text_pipe_clean",
        "text_length",
        "label AS sentiment_score",
    )


def compare_link_trims(posts: DataFrame, model: SentimentModel) -> DataFrame:
    """Return the posts corrupted by legacy link trimming, with their text and label before and after the fix."""
    cleaned = posts.select(
        "row_id",
        clean_text("full_text").alias("old_text"),
        clean_text("full_text", legacy_trim=False).alias("new_text"),
    )
    # Filter through a generator so the optimizer does not re-evaluate the text cleaning in the predicate.
    text_diff = expr(
        "IF(old_text != new_text, array(struct(old_text, new_text)), NULL)"
    )
    changed = explode_non_null(cleaned, ["row_id"], text_diff, "texts").select(
        "row_id", "texts.*"
    )
    for version in ("old", "new"):
        scored = model.score(
            changed.withColumn("words", tokenize_cleaned_text(f"{version}_text")),
            f"{version}_text",
        )
        changed = scored.selectExpr(*changed.columns, f"label AS {version}_label")
    return changed


def audit_row_counts(posts: DataFrame, analysed: DataFrame) -> DataFrame:
    """Reconcile the sentiment job's input and output row counts per feed, counting each side independently."""
    input_counts = aggregate_by(
        posts,
        FEED,
        "count(*) AS n_input",
        "count_if(full_text IS NULL) AS n_null_text",
        "count(full_text) AS n_non_null",
        "count(*) - count(DISTINCT str_id) AS n_repeats",
    )
    output_counts = aggregate_by(
        analysed,
        FEED,
        "count(*) AS n_output",
        "count(label) AS n_labelled",
        "count_if(text_length = 0) AS n_no_content",
    )
    return input_counts.join(output_counts, FEED, "full").fillna(0)
