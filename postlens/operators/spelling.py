"""Spelling correction based on corpus word frequencies. Only distinct words are compared, never whole posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_size, col, expr, length

from postlens.functions.cleaning import squeeze_repeats
from postlens.operators.dictionary import Dictionary
from postlens.operators.grouping import aggregate_by, explode_non_null
from postlens.scratch import materialize

MIN_LETTERS = 4
MIN_FREQUENCY_RATIO = 10

# Patterns for a single edit to ``form`` at 0-based index ``i``. A question mark is a wildcard for any letter.
_SUBSTITUTION_SQL = "left(form, i) || '?' || substr(form, i + 2)"
_INSERTION_SQL = "left(form, i) || '?' || substr(form, i + 1)"
_DELETION_SQL = "left(form, i) || substr(form, i + 2)"
_TRANSPOSITION_SQL = (
    "left(form, i) || reverse(substr(form, i + 1, 2)) || substr(form, i + 3)"
)


def learn_corrections(posts: DataFrame, known_words: DataFrame) -> DataFrame:
    """Return a ``correction`` for each misspelt ``word`` in the posts' ``words``, given a table of known words.

    An unknown word with at least ``MIN_LETTERS`` letters is normalized by collapsing repeated letters. If that
    form is known, it is the correction. Otherwise the correction is the most frequent known word one edit from
    that form, provided it is at least ``MIN_FREQUENCY_RATIO`` times as frequent as the misspelling.
    """
    known_words = known_words.select("word").distinct()
    counts = materialize(
        aggregate_by(
            explode_non_null(posts, [], "words", "word"), ["word"], "count(*) AS n"
        )
    )
    unknown_words = counts.filter(length("word") >= MIN_LETTERS).join(
        known_words, "word", "left_anti"
    )
    normalized = unknown_words.withColumn("form", squeeze_repeats("word"))
    known_forms = known_words.toDF("form")
    exact_matches = normalized.join(known_forms, "form", "left_semi").selectExpr(
        "word", "form AS correction"
    )
    frequent_words = counts.filter(col("n") >= MIN_FREQUENCY_RATIO).join(
        known_words, "word", "left_semi"
    )
    return exact_matches.unionByName(
        _find_nearest_words(
            normalized.join(known_forms, "form", "left_anti"), frequent_words
        )
    )


def _find_nearest_words(typos: DataFrame, frequent_words: DataFrame) -> DataFrame:
    """Match typos to frequent words one edit away, using an equi-join on edit patterns to avoid a cross join."""
    max_length = frequent_words.selectExpr("max(length(word))").scalar()
    edits = ", ".join(
        [_SUBSTITUTION_SQL, _INSERTION_SQL, _DELETION_SQL, _TRANSPOSITION_SQL]
    )
    typo_patterns = typos.filter(length("form") <= max_length + 1).selectExpr(
        "word",
        "n",
        f"explode(flatten(transform(sequence(0, length(form)), i -> array({edits})))) AS pattern",
    )
    candidate_patterns = frequent_words.toDF("form", "n").selectExpr(
        "form AS correction",
        "n AS n_right",
        f"explode(array(form) || transform(sequence(0, length(form) - 1), i -> {_SUBSTITUTION_SQL})) AS pattern",
    )
    matches = typo_patterns.join(candidate_patterns, "pattern").filter(
        f"n_right >= {MIN_FREQUENCY_RATIO} * n"
    )
    return aggregate_by(
        matches, ["word"], "min(struct(-n_right, correction)).correction AS correction"
    )


def apply_corrections(posts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply spelling corrections to each post's ``words`` and add ``n_corrected``."""
    df = Dictionary(corrections, "word", "correction").look_up(
        posts, "words", "_mended"
    )
    corrected = expr("zip_with(words, _mended, (word, fix) -> coalesce(fix, word))")
    return df.withColumns(
        {"words": corrected, "n_corrected": array_size(array_compact("_mended"))}
    ).drop("_mended")
