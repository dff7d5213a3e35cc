"""Lexicon-based sentiment scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, expr

from postlens.functions.labels import label_from_score
from postlens.operators.dictionary import Dictionary

# Words that reverse the sentiment of the following word.
NEGATORS = ("not", "no", "never")


class LexiconModel:
    """Sum the lexicon weights of a post's words, flipping the sign of any word that directly follows a negator."""

    def __init__(self, weights: Dictionary):
        self._weights = weights

    def find_hits(self, posts: DataFrame) -> DataFrame:
        """Add ``hits``, an array of ``(word, negated, contribution)`` for each of ``words`` found in the lexicon."""
        negated_expr = f"coalesce(get(words, i - 1) IN {NEGATORS}, false)"
        hit_expr = f"struct(words[i] AS word, {negated_expr} AS negated, IF({negated_expr}, -1L, 1L) * weight AS contribution)"
        hits_expr = f"array_compact(transform(hits, (weight, i) -> IF(weight IS NULL, NULL, {hit_expr})))"
        return self._weights.look_up(posts, "words", "hits").withColumn(
            "hits", expr(hits_expr)
        )

    def score(self, posts: DataFrame, text_col: str = "full_text") -> DataFrame:
        """Add ``n_hits``, ``score`` and ``label``. Only the ``words`` column is used; ``text_col`` is ignored."""
        total = expr("aggregate(hits, 0L, (total, hit) -> total + hit.contribution)")
        return (
            self.find_hits(posts)
            .withColumns({"n_hits": array_size("hits"), "score": total})
            .withColumn("label", label_from_score("score"))
            .drop("hits")
        )
