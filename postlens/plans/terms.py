"""Term analysis jobs for keywords, phrases and hashtags. Input rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from postlens.feeds import PUBLIC
from postlens.operators import graphs, terms
from postlens.operators.annotation import tag_pos, with_words
from postlens.plans.inputs import JobInputs


def sentiment_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 lexicon words that contribute most to each feed's sentiment."""
    inputs = JobInputs(spark, tables)
    return terms.top_sentiment_drivers(
        inputs.lexicon.find_hits(with_words(inputs.texts()))
    )


def top_hashtags(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent hashtags per feed and week, with the sentiment of the posts that use them."""
    return terms.top_hashtags(JobInputs(spark, tables).scored())


def hashtag_sentiment_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Score each hashtag's positivity from 0 to 1 by propagating sentiment between posts that share hashtags."""
    return graphs.compute_hashtag_positivity(JobInputs(spark, tables).scored())


def pasted_slogans(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top ten copy-pasted phrases per candidate by user count, which may indicate a coordinated campaign.

    Matching ignores mentions, links, digits, case and punctuation.
    """
    return terms.find_copy_paste_phrases(
        with_words(JobInputs(spark, tables).texts(PUBLIC))
    )


def trending_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top ten trending words per day in public posts about each candidate."""
    return terms.trending_terms(JobInputs(spark, tables).annotated(PUBLIC))


def distinctive_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 15 words that best distinguish each candidate's feed from the other feeds in the same channel."""
    return terms.distinctive_terms(JobInputs(spark, tables).annotated())


def key_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each feed's 15 most frequent two-word noun phrases using part-of-speech tags."""
    inputs = JobInputs(spark, tables)
    return terms.key_phrases(
        tag_pos(inputs.lemmatized(), inputs.word_tags), inputs.stop_words
    )
