"""Access to the input tables and the derived datasets that jobs share."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from postlens.models.classifier import LearnedModel
from postlens.models.lexicon import LexiconModel
from postlens.operators.annotation import (
    annotate,
    annotate_light,
    lemmatize,
    with_words,
)
from postlens.operators.collection import SearchPhrases
from postlens.operators.dictionary import Dictionary
from postlens.operators.layout import repartition_if_small
from postlens.operators.sentiment import SentimentModel, analyse_posts, score_sentiment
from postlens.sources.published import VersionedArtifact
from postlens.sources.tables import read_table


class JobInputs:
    """Loads input tables on demand and caches each dictionary.

    Posts are labelled by the classifier saved in ``model_folder`` if given, otherwise by the lexicon.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_folder: str | None = None
    ):
        self.spark = spark
        self._folder = folder
        self._saved_model = (
            VersionedArtifact(spark, model_folder) if model_folder else None
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self._folder, name)

    def posts(self, channel: str | None = None) -> DataFrame:
        """Return the stored posts, optionally filtered by channel."""
        return _filter_by_channel(self.table("stored_posts"), channel)

    def texts(self, channel: str | None = None) -> DataFrame:
        """Return the same rows as ``posts``, partitioned for text processing."""
        return _filter_by_channel(
            repartition_if_small(self.table("stored_posts"), "row_id"), channel
        )

    def search_results(self) -> DataFrame:
        """Return the landed search results, partitioned for text processing."""
        return repartition_if_small(self.table("public_posts"))

    def scored(self, channel: str | None = None) -> DataFrame:
        """Return the stored posts with their sentiment ``label``."""
        return score_sentiment(self.texts(channel), self.model)

    def lemmatized(self) -> DataFrame:
        """Return the stored posts with ``words`` and ``lemmas``."""
        return lemmatize(with_words(self.texts()), self.lemmas)

    def annotated(self, channel: str | None = None) -> DataFrame:
        """Return the stored posts after the full annotation pipeline, without part-of-speech tags."""
        return annotate(self.texts(channel), self.lemmas, self.stop_words)

    def lightly_annotated(self, channel: str | None = None) -> DataFrame:
        """Return the stored posts after the lightweight annotation pipeline."""
        return annotate_light(self.texts(channel), self.stop_words)

    def analyse(
        self,
        posts: DataFrame,
        model: SentimentModel | None = None,
        text_col: str = "full_text",
    ) -> DataFrame:
        """Add ``clean_text``, ``text_length`` and ``label`` to ``posts``, optionally overriding the ``model``."""
        return analyse_posts(
            posts, model or self.model, self.lemmas, self.stop_words, text_col
        )

    def listed_words(self) -> DataFrame:
        """Return every ``word`` found in any dictionary, without deduplicating."""
        word_dfs = [
            self.table(name).select("word")
            for name in ("word_tags", "lexicon", "stop_words")
        ]
        return reduce(
            DataFrame.union,
            word_dfs,
            self.table("lemmas").selectExpr("explode(array(form, lemma)) AS word"),
        )

    def digest(self, *table_names: str) -> str:
        """Return a short content hash of the given tables that is independent of row order."""
        hashes = [
            self.table(name).selectExpr(f"xxhash64('{name}', *) AS hash")
            for name in table_names
        ]
        (hash_sum,) = (
            reduce(DataFrame.union, hashes)
            .selectExpr("sum(CAST(hash AS decimal(38)))")
            .first()
        )
        return f"{int(hash_sum or 0) % 2**64:016x}"

    @cached_property
    def model(self) -> SentimentModel:
        """The sentiment model used to label posts."""
        return (
            LearnedModel.load(self._saved_model.folder)
            if self._saved_model
            else self.lexicon
        )

    @cached_property
    def model_version(self) -> str:
        """A version identifier for ``model`` that changes whenever its predictions could change."""
        return (
            self._saved_model.name
            if self._saved_model
            else f"lexicon-{self.digest('lexicon')}"
        )

    @cached_property
    def lexicon(self) -> LexiconModel:
        """The sentiment model built from the ``lexicon`` table."""
        return LexiconModel(Dictionary(self.table("lexicon"), "word", "weight"))

    @cached_property
    def lemmas(self) -> Dictionary:
        """The mapping from word form to lemma."""
        return Dictionary(self.table("lemmas"), "form", "lemma")

    @cached_property
    def word_tags(self) -> Dictionary:
        """The mapping from lemma to part-of-speech tag."""
        return Dictionary(self.table("word_tags"), "word", "tag")

    @cached_property
    def stop_words(self) -> Dictionary:
        """The stop word dictionary."""
        return Dictionary.of_words(self.table("stop_words"))

    @cached_property
    def phrases(self) -> SearchPhrases:
        """The candidates' search phrases."""
        return SearchPhrases(self.table("candidates"))


def _filter_by_channel(posts: DataFrame, channel: str | None) -> DataFrame:
    return posts.filter(posts["channel"] == channel) if channel else posts
