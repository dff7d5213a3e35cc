"""Text annotation pipeline: tokenization, lemmatization, stop word removal, n-grams and POS tagging.

Each step adds an array column to the post's row, so no step needs a join key or a shuffle, and
Spark prunes the steps whose output columns are unused.
"""

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size, concat, expr

from postlens.functions.cleaning import clean_text
from postlens.functions.tokens import (
    build_ngrams,
    clean_and_tokenize,
    tokenize_raw_text,
)
from postlens.operators.dictionary import Dictionary

# Fallback POS tags for lemmas missing from the dictionary: match by suffix, then use the default.
SUFFIX_TAGS = {"ing": "VBG", "ed": "VBD", "ly": "RB"}
DEFAULT_TAG = "NN"


def load_english_stop_words(spark: SparkSession) -> Dictionary:
    """Load Spark ML's English stop words, for callers without their own stop word table."""
    words = pa.table({"word": StopWordsRemover.loadDefaultStopWords("english")})
    return Dictionary.of_words(spark.createDataFrame(words))


def with_clean_text(
    posts: DataFrame, text_col: str = "full_text", legacy_trim: bool = True
) -> DataFrame:
    """Add ``clean_text``."""
    return posts.withColumn("clean_text", clean_text(text_col, legacy_trim))


def with_words(posts: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Add ``words``: the tokens of the cleaned text."""
    return posts.withColumn("words", clean_and_tokenize(text_col))


def lemmatize(posts: DataFrame, lemmas: Dictionary) -> DataFrame:
    """Add ``lemmas``: the lemma of each token in ``words``, falling back to the token itself."""
    with_lemmas = lemmas.look_up(posts, "words", "lemmas")
    return with_lemmas.withColumn(
        "lemmas",
        expr("zip_with(words, lemmas, (word, lemma) -> coalesce(lemma, word))"),
    )


def mask_stopwords(
    posts: DataFrame, stop_words: Dictionary, words_col: str, output_col: str
) -> DataFrame:
    """Add a copy of ``words_col`` with each stop word replaced by null."""
    masked = expr(
        f"zip_with(`{words_col}`, `{output_col}`, (word, listed) -> IF(listed, NULL, word))"
    )
    return stop_words.look_up(posts, words_col, output_col).withColumn(
        output_col, masked
    )


def remove_stopwords(
    posts: DataFrame, stop_words: Dictionary, words_col: str = "lemmas"
) -> DataFrame:
    """Add ``unigrams`` (the non-stop words, preserving order and duplicates) and their count, ``text_length``."""
    return (
        mask_stopwords(posts, stop_words, words_col, "unigrams")
        .withColumn("unigrams", array_compact("unigrams"))
        .withColumn("text_length", array_size("unigrams"))
    )


def tag_pos(posts: DataFrame, word_tags: Dictionary) -> DataFrame:
    """Add ``pos``: the part-of-speech tag of each lemma, from the dictionary or else from suffix rules."""
    suffix_cases = " ".join(
        f"WHEN endswith(lemma, '{suffix}') THEN '{tag}'"
        for suffix, tag in SUFFIX_TAGS.items()
    )
    tags_sql = f"zip_with(lemmas, pos, (lemma, tag) -> coalesce(tag, CASE {suffix_cases} ELSE '{DEFAULT_TAG}' END))"
    return word_tags.look_up(posts, "lemmas", "pos").withColumn("pos", expr(tags_sql))


def annotate(
    posts: DataFrame,
    lemmas: Dictionary,
    stop_words: Dictionary,
    word_tags: Dictionary | None = None,
    text_col: str = "full_text",
) -> DataFrame:
    """Run the full pipeline, adding ``words``, ``lemmas``, ``unigrams``, ``text_length``, ``ngrams`` and ``terms``.

    Also adds ``pos`` if ``word_tags`` is given. N-grams retain stop words and include single words,
    so ``terms``, the concatenation of unigrams and n-grams, contains each content word twice.
    """
    annotated = (
        remove_stopwords(lemmatize(with_words(posts, text_col), lemmas), stop_words)
        .withColumn("ngrams", build_ngrams("lemmas"))
        .withColumn("terms", concat("unigrams", "ngrams"))
    )
    return tag_pos(annotated, word_tags) if word_tags else annotated


def annotate_light(
    posts: DataFrame, stop_words: Dictionary, text_col: str = "full_text"
) -> DataFrame:
    """Add ``unigrams`` and ``text_length`` only, skipping cleaning, lemmatization and n-grams."""
    return remove_stopwords(
        posts.withColumn("_raw", tokenize_raw_text(text_col)), stop_words, "_raw"
    ).drop("_raw")
