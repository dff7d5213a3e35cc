"""Jobs that use rater labels to evaluate the lexicon, measure inter-rater agreement and train a classifier."""

import logging

from pyspark.sql import DataFrame, SparkSession

from postlens.models.classifier import SCORE_COLUMNS, LearnedModel, UntrainedModel
from postlens.operators import ratings
from postlens.operators.annotation import with_words
from postlens.operators.sentiment import SentimentModel, score_sentiment
from postlens.plans.inputs import JobInputs
from postlens.scratch import resolve_output_folder, materialize
from postlens.sources.published import VersionedArtifact, publish

log = logging.getLogger(__name__)


def attach_first_label(spark: SparkSession, tables: str) -> DataFrame:
    """Join each post to its first rater annotation, keeping unlabelled posts."""
    inputs = JobInputs(spark, tables)
    return ratings.attach_first_label(
        inputs.posts().select("row_id", "str_id"), inputs.table("post_labels")
    )


def rater_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Compute how often each rater's labels agree with the other labels for the same posts."""
    return ratings.rater_agreement(JobInputs(spark, tables).table("post_labels"))


def evaluate_lexicon(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate lexicon predictions against rater labels, returning a confusion matrix with recall and precision."""
    inputs = JobInputs(spark, tables)
    scored = score_sentiment(_load_labelled_examples(inputs), inputs.lexicon)
    return ratings.confusion_matrix(scored.withColumnRenamed("label", "predicted"))


def lexicon_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest the 25 out-of-lexicon words most associated with each of the positive and negative labels.

    The test set is excluded, so a lexicon extended with these words can still be evaluated on it without leakage.
    """
    inputs = JobInputs(spark, tables)
    return ratings.find_lexicon_candidates(
        with_words(_load_labelled_examples(inputs).filter("NOT is_test")),
        inputs.table("lexicon"),
    )


def train_sentiment_classifier(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on rater labels and return its predictions for the test set.

    The model is saved as ``model``. Test set accuracy, precision and recall are logged.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "train_sentiment_classifier")
    model = _train_model(inputs, VersionedArtifact(spark, f"{output}/model"))
    predictions = model.score(
        _load_labelled_examples(inputs).filter("is_test"), "full_text"
    ).selectExpr(
        "row_id",
        "rated",
        "label AS predicted",
        "greatest(p_positive, p_negative, p_neutral) AS confidence",
    )
    predictions = publish(predictions, f"{output}/test_predictions")
    _log_evaluation_metrics(predictions)
    return predictions


def score_sentiment_learned(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict the label and class probabilities of every stored post with a saved classifier.

    If ``model_folder`` contains no model yet, one is trained and saved there first. The ``scores`` table
    also records the model version.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "score_sentiment_learned")
    artifact = load_or_train_model(inputs, model_folder or f"{output}/model")
    model, version = (
        (LearnedModel.load(artifact.folder), artifact.name)
        if artifact.exists
        else (UntrainedModel(), "untrained")
    )
    scored = model.score(inputs.texts(), "full_text")
    scores = scored.selectExpr(
        "row_id", "str_id", *SCORE_COLUMNS, f"'{version}' AS model_version"
    )
    return publish(scores, f"{output}/scores").drop("model_version")


def load_or_train_model(inputs: JobInputs, folder: str) -> VersionedArtifact:
    """Return the model artifact in ``folder``, training the model first if it is missing and training data exists."""
    artifact = VersionedArtifact(inputs.spark, folder)
    if not artifact.exists:
        _train_model(inputs, artifact)
    return artifact


def _load_labelled_examples(inputs: JobInputs) -> DataFrame:
    return ratings.get_rated_posts(
        inputs.texts().select("row_id", "full_text"), inputs.table("post_labels")
    )


def _train_model(inputs: JobInputs, artifact: VersionedArtifact) -> SentimentModel:
    train_df = materialize(_load_labelled_examples(inputs).filter("NOT is_test"))
    if train_df.isEmpty():
        log.warning("there is no rated post to train on")
        return UntrainedModel()
    model = LearnedModel.fit(train_df)
    with artifact.draft() as folder:
        model.save(folder)
    return model


def _log_evaluation_metrics(predictions: DataFrame) -> None:
    cells = ratings.confusion_matrix(predictions).collect()
    diagonal = [cell for cell in cells if cell.rated == cell.predicted]
    n_posts = sum(cell.n_posts for cell in cells)
    if n_posts:
        log.info(
            "accuracy on %d held-out posts: %.3f",
            n_posts,
            sum(cell.n_posts for cell in diagonal) / n_posts,
        )
    for cell in diagonal:
        log.info(
            "%s: precision %s, recall %s",
            cell.rated,
            cell.share_of_predicted,
            cell.share_of_rated,
        )
