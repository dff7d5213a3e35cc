"""Sentiment labels and aggregations over the ``label`` column. Posts without text have a null label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("positive", "negative", "neutral")


def label_from_score(score_col: str) -> Column:
    """Map the sign of a score to a sentiment label."""
    return F.expr(
        f"CASE sign(`{score_col}`) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral' END"
    )


def polarity() -> Column:
    """Map ``label`` to 1 (positive), -1 (negative) or 0 (neutral)."""
    return F.expr(
        "CASE label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 END"
    )


def label_counts() -> list[Column]:
    """Return aggregate expressions for ``n_posts``, ``n_positive``, ``n_negative`` and ``n_neutral``."""
    count_exprs = [f"count_if(label = '{label}') AS n_{label}" for label in LABELS]
    return [F.expr(expr) for expr in ["count(*) AS n_posts", *count_exprs]]


def sum_label_counts() -> list[Column]:
    """Return aggregate expressions that roll up the columns produced by ``label_counts``."""
    return [F.expr(f"sum(n_{name}) AS n_{name}") for name in ("posts", *LABELS)]


def net_sentiment() -> Column:
    """Compute (positive - negative) / labelled posts, or null if no posts are labelled."""
    return F.expr(
        "try_divide(n_positive - n_negative, n_positive + n_negative + n_neutral)"
    )
