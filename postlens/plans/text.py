"""Jobs that clean, tokenize, annotate and vectorize the text of the stored posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from postlens.functions import cleaning, tokens
from postlens.models.tagger import ContextTagger
from postlens.operators import annotation, spelling
from postlens.operators.vocabulary import (
    TermEncoder,
    as_arrays,
    heaviest_terms,
    learn_vocabulary,
    with_rarity,
)
from postlens.plans.inputs import JobInputs
from postlens.scratch import resolve_output_folder, materialize
from postlens.sources.published import Table, publish


def clean_posts(
    spark: SparkSession, tables: str, legacy_trim: bool = True
) -> DataFrame:
    """Remove mentions, links, hash signs, punctuation and digits from each post's text.

    ``legacy_trim=False`` preserves the leading and trailing letters that the legacy link trim strips.
    """
    cleaned = annotation.with_clean_text(
        JobInputs(spark, tables).texts(), legacy_trim=legacy_trim
    )
    return cleaned.select("row_id", "clean_text")


def squeeze_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Collapse runs of a repeated character to two, as in elongated words, and count the characters removed."""
    collapsed = (
        JobInputs(spark, tables)
        .texts()
        .withColumn("squeezed", cleaning.squeeze_repeats("full_text"))
    )
    return collapsed.selectExpr(
        "row_id", "squeezed", "length(full_text) - length(squeezed) AS n_removed"
    )


def tokenize_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize raw posts on whitespace. Return one row per token, with its original and normalized forms."""
    posts = JobInputs(spark, tables).texts()
    tokenized = posts.select(
        "row_id", posexplode(tokens.tokenize("full_text")).alias("token_index", "token")
    )
    return tokenized.withColumn("normalized", tokens.normalize_token("token"))


def lemmatize_and_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the lemma and part-of-speech (POS) tag of every word of every post in the dictionaries."""
    inputs = JobInputs(spark, tables)
    tagged = annotation.tag_pos(inputs.lemmatized(), inputs.word_tags)
    words = tagged.selectExpr(
        "row_id", "posexplode(arrays_zip(words, lemmas, pos)) AS (word_index, entry)"
    )
    return words.selectExpr(
        "row_id",
        "word_index",
        "entry.words AS word",
        "entry.lemmas AS lemma",
        "entry.pos AS tag",
    )


def tag_unlisted_words(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict POS tags for out-of-vocabulary lemmas from their suffixes and neighbouring words.

    The ``tagger`` table stores the model weights, learned from the contexts of the lemmas in the dictionary.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "tag_unlisted_words")
    partly_tagged = inputs.word_tags.look_up(
        inputs.lemmatized(), "lemmas", "listed_tags"
    )
    weights = publish(
        ContextTagger.fit(partly_tagged, "listed_tags").weights, f"{output}/tagger"
    )
    return ContextTagger(weights).tag(partly_tagged, known_col="listed_tags")


def tag_pos_in_context(
    spark: SparkSession, tables: str, model_folder: str
) -> DataFrame:
    """Predict every lemma's POS tag from its context, using the weights saved in ``model_folder``."""
    return ContextTagger(Table(spark, model_folder).read()).tag(
        JobInputs(spark, tables).lemmatized()
    )


def correct_spelling(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Correct typos and elongated words based on corpus usage, and return the sentiment labels before and after.

    The ``corrections`` table maps each misspelled word to its replacement.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "correct_spelling")
    posts = annotation.with_words(inputs.texts()).select("row_id", "words")
    corrections = publish(
        spelling.learn_corrections(posts, inputs.listed_words()),
        f"{output}/corrections",
    )
    original_scores = inputs.lexicon.score(posts).selectExpr(
        "row_id", "words", "label AS old_label"
    )
    corrected_scores = inputs.lexicon.score(
        spelling.apply_corrections(original_scores, corrections)
    )
    return corrected_scores.selectExpr(
        "row_id",
        "array_join(words, ' ') AS corrected_text",
        "n_corrected",
        "old_label",
        "label AS new_label",
    )


def annotate_posts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Annotate each post with its content lemmas, n-grams of up to three words, POS tags and combined terms.

    The ``annotated_posts`` table stores these four columns as arrays; the result has them as space-separated strings.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "annotate_posts")
    array_cols = ["unigrams", "ngrams", "pos"]
    annotated = annotation.annotate(
        inputs.texts(), inputs.lemmas, inputs.stop_words, inputs.word_tags
    )
    published = publish(
        annotated.select("row_id", *array_cols, "terms"), f"{output}/annotated_posts"
    )
    concatenated = published.selectExpr(
        "row_id",
        *[f"array_join({name}, ' ') AS {name}" for name in array_cols],
        "array_size(unigrams) AS text_length",
        "array_size(unigrams) + array_size(ngrams) AS n_terms",
    )
    # Derive terms from unigrams and ngrams to avoid reading and concatenating a column that is about half the table.
    terms_expr = "IF(text_length = 0, ngrams, concat(unigrams, ' ', ngrams)) AS terms"
    return concatenated.selectExpr(
        "row_id", *array_cols, terms_expr, "text_length", "n_terms"
    )


def annotate_light(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the content words from raw posts, skipping cleaning, lemmatization and n-grams."""
    annotated = JobInputs(spark, tables).lightly_annotated()
    return annotated.selectExpr(
        "row_id", "array_join(unigrams, ' ') AS unigrams", "text_length"
    )


def term_vocabulary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build and save an indexed vocabulary of the most frequent words and n-grams across all stored posts."""
    vocabulary = learn_vocabulary(JobInputs(spark, tables).annotated(), "terms")
    return publish(
        vocabulary,
        f"{resolve_output_folder(spark, output, 'term_vocabulary')}/vocabulary",
    )


def tf_idf_weights(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute term frequencies and TF-IDF weights for vocabulary terms. Return one row per post and term.

    The ``weights`` table has one row per post; ``vocabulary`` stores the terms and IDF values for weighting new posts.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "tf_idf_weights")
    weights = _weights(
        inputs, publish(_vocabulary_with_rarity(inputs), f"{output}/vocabulary")
    )
    return publish(weights, f"{output}/weights").selectExpr(
        "row_id", "inline(arrays_zip(term_id, tf, weight))"
    )


def post_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return each post's top five terms by TF-IDF weight, as both term IDs and readable keywords."""
    inputs = JobInputs(spark, tables)
    vocabulary = materialize(_vocabulary_with_rarity(inputs))
    return heaviest_terms(_weights(inputs, vocabulary), vocabulary).selectExpr(
        "row_id",
        "nullif(array_join(CAST(term_id AS array<string>), ' '), '') AS term_ids",
        "nullif(array_join(term, ' '), '') AS keywords",
        "get(weight, 0) AS top_weight",
    )


def _vocabulary_with_rarity(inputs: JobInputs) -> DataFrame:
    return with_rarity(
        learn_vocabulary(inputs.annotated(), "terms"),
        inputs.posts().filter("full_text IS NOT NULL"),
    )


def _weights(inputs: JobInputs, vocabulary: DataFrame) -> DataFrame:
    return as_arrays(
        TermEncoder(vocabulary).encode(
            inputs.annotated().select("row_id", "terms"), "terms"
        )
    )
