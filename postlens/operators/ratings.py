"""Operators for rater labels. A post's label is its first annotation, with no fallback to later ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct

from postlens.functions.labels import LABELS, label_from_score
from postlens.functions.posts import get_first_annotation
from postlens.operators.grouping import aggregate_by, explode_non_null
from postlens.operators.ranking import top_k

# Additive smoothing: a pseudo-count of neutral posts per word, so rare words cannot rank highly by chance.
PRIOR_POSTS = 10


def attach_first_label(posts: DataFrame, post_labels: DataFrame) -> DataFrame:
    """Add ``label``, ``rater`` and ``confidence`` from each post's first annotation, plus ``n_annotations``."""
    first_labels = post_labels.withColumn("first", get_first_annotation()).selectExpr(
        "row_id",
        "first.result AS label",
        "first.rater",
        "first.confidence",
        "array_size(annotations) AS n_annotations",
    )
    return posts.join(first_labels, "row_id", "left").fillna(0, "n_annotations")


def get_rated_posts(posts: DataFrame, post_labels: DataFrame) -> DataFrame:
    """Return posts with text and a valid first label, adding that label as ``rated`` along with ``is_test``."""
    ratings = post_labels.select(
        "row_id", "is_test", get_first_annotation()["result"].alias("rated")
    )
    return posts.filter("full_text IS NOT NULL").join(
        ratings.filter(f"rated IN {LABELS}"), "row_id"
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count all nine ``rated``/``predicted`` combinations. On the diagonal, the shares are recall and precision."""
    cells = [
        f"struct('{rated}' AS rated, '{predicted}' AS predicted,"
        f" count_if(rated = '{rated}' AND predicted = '{predicted}') AS n_posts)"
        for rated in LABELS
        for predicted in LABELS
    ]
    return (
        predictions.selectExpr(f"array({', '.join(cells)}) AS cells")
        .selectExpr("inline(cells)")
        .selectExpr(
            "*",
            "try_divide(n_posts, sum(n_posts) OVER (PARTITION BY rated)) AS share_of_rated",
            "try_divide(n_posts, sum(n_posts) OVER (PARTITION BY predicted)) AS share_of_predicted",
        )
    )


def rater_agreement(post_labels: DataFrame) -> DataFrame:
    """Compute each rater's label count and pairwise agreement with the other labels on the same posts."""
    valid_sql = f"filter(annotations, entry -> entry.rater IS NOT NULL AND entry.result IN {LABELS})"
    counts = ", ".join(
        f"'{label}', array_size(filter(usable, entry -> entry.result = '{label}'))"
        for label in LABELS
    )
    annotations = (
        post_labels.selectExpr(f"{valid_sql} AS usable")
        .selectExpr(
            "usable", "array_size(usable) - 1 AS n_others", f"map({counts}) AS tallies"
        )
        .selectExpr("n_others", "tallies", "inline(usable)")
    )
    return aggregate_by(
        annotations,
        ["rater"],
        "count(*) AS n_labels",
        "sum(n_others) AS n_compared",
        "try_divide(sum(tallies[result] - 1), sum(n_others)) AS agreement",
        "avg(confidence) AS mean_confidence",
    )


def find_lexicon_candidates(
    rated_posts: DataFrame, lexicon: DataFrame, k: int = 25
) -> DataFrame:
    """Return the ``k`` most positive and ``k`` most negative ``words`` in rated posts that are not in the lexicon."""
    word_counts = aggregate_by(
        explode_non_null(rated_posts, ["rated"], array_distinct("words"), "word"),
        ["word"],
        "count(*) AS n_posts",
        "count_if(rated = 'positive') AS n_positive",
        "count_if(rated = 'negative') AS n_negative",
    )
    candidates = (
        word_counts.join(lexicon, "word", "left_anti")
        .filter("n_positive != n_negative")
        .selectExpr(
            "*", f"(n_positive - n_negative) / (n_posts + {PRIOR_POSTS}) AS leaning"
        )
        .withColumn("label", label_from_score("leaning"))
    )
    ranked = top_k(
        candidates, ["label"], [F.abs("leaning").desc(), "word"], k, "word_rank"
    )
    return ranked.select(
        "label", "word_rank", "word", "n_posts", "n_positive", "n_negative", "leaning"
    )
