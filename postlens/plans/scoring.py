"""Sentiment scoring jobs for the stored posts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from postlens.feeds import POST_FIELDS
from postlens.models.classifier import SCORE_COLUMNS
from postlens.models.pretrained import PretrainedModel
from postlens.operators import sentiment
from postlens.operators.layout import range_partition_and_sort
from postlens.operators.ranking import add_row_numbers
from postlens.operators.sentiment import SentimentModel
from postlens.plans.inputs import JobInputs
from postlens.runtime import require_columns, require_equal_counts
from postlens.scratch import resolve_output_folder, materialize
from postlens.sources.published import Table, publish
from postlens.sources.tables import table_path

log = logging.getLogger(__name__)

PREVIEW_ROWS = 4


def sentiment_table(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    text_col: str = "full_text",
    model: SentimentModel | None = None,
) -> DataFrame:
    """Run the full sentiment pipeline: compute each stored post's cleaned text, content-word count and label.

    Posts are scored with the lexicon unless another ``model`` is given. The ``sentiment`` table is written
    in ``row_id`` order, and its row counts and first rows are logged.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "sentiment_table")
    # Validate the inferred schema, since an explicit schema would read a missing column as nulls.
    posts = spark.read.parquet(table_path(tables, "stored_posts"))
    require_columns(
        posts,
        ["row_id", text_col, *(name for name in POST_FIELDS if name != "full_text")],
    )

    # Range-partition before scoring so that the partitioner's sampling pass does not score every post a second time.
    analysed = inputs.analyse(
        range_partition_and_sort(posts, "row_id"), model, text_col
    )
    scores = sentiment.select_sentiment_columns(
        analysed, "row_id", text_col=text_col
    ).orderBy("row_id")
    table = Table(spark, f"{output}/sentiment")
    with table.replacing(scores) as draft:
        n_input = posts.count()
        counts = draft.read().selectExpr(
            "count_if(text_full IS NULL)", "count(sentiment_score)", "count(*)"
        )
        n_null_text, n_scored, n_output = counts.collect()[0]
        log.info(
            "%d rows in, %d without text, %d scored, %d rows out",
            n_input,
            n_null_text,
            n_scored,
            n_output,
        )
        require_equal_counts("sentiment table", n_input, n_output)
    if log.isEnabledFor(logging.INFO):
        for row in table.read().orderBy("row_id").take(PREVIEW_ROWS):
            log.info("%s", row)
    return table.read()


def score_sentiment_lexicon(spark: SparkSession, tables: str) -> DataFrame:
    """Score and label every post using lexicon word weights, with negation handling."""
    return (
        JobInputs(spark, tables).scored().select("row_id", "n_hits", "score", "label")
    )


def repair_link_trim(spark: SparkSession, tables: str) -> DataFrame:
    """Re-clean posts that lost leading or trailing letters to the legacy link trim, and return old and new labels."""
    inputs = JobInputs(spark, tables)
    return sentiment.compare_link_trims(inputs.texts(), inputs.lexicon)


def number_and_realign(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Assign row numbers to the texts, score them without their keys, and join the results back by row number.

    The ``numbered_texts`` table is the input an external scorer would receive: it exposes only the
    text of each post. Posts with null text are kept, with a null row number and label.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "number_and_realign")
    posts = inputs.posts()
    numbered = add_row_numbers(
        posts.filter("full_text IS NOT NULL").select("row_id", "full_text"), ["row_id"]
    )
    texts = publish(
        numbered.select("row_number", "full_text"), f"{output}/numbered_texts"
    )
    results = sentiment.score_sentiment(texts, inputs.lexicon).select(
        "row_number", "label"
    )
    keyed_results = numbered.select("row_id", "row_number").join(results, "row_number")
    return posts.select("row_id").join(keyed_results, "row_id", "left")


def row_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the sentiment job's input and output row counts per feed, and report how much text is unusable.

    Raises ``DataCheckError`` with both counts if a feed's input and output differ.
    """
    inputs = JobInputs(spark, tables)
    audit = materialize(
        sentiment.audit_row_counts(inputs.posts(), inputs.analyse(inputs.texts()))
    )
    for feed in audit.filter("n_input != n_output OR n_non_null != n_labelled").take(1):
        require_equal_counts(
            f"output of {feed.channel} {feed.subject}", feed.n_input, feed.n_output
        )
        require_equal_counts(
            f"labels of {feed.channel} {feed.subject}", feed.n_non_null, feed.n_labelled
        )
    return audit


def score_sentiment_pretrained(
    spark: SparkSession, tables: str, model_folder: str, output: str | None = None
) -> DataFrame:
    """Label every stored post by batch inference with the pretrained neural network in ``model_folder``."""
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "score_sentiment_pretrained")
    scored = PretrainedModel(spark, model_folder).score(inputs.texts())
    return publish(
        scored.select("row_id", "str_id", *SCORE_COLUMNS), f"{output}/scores"
    )
