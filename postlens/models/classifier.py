"""Sentiment classifier: logistic regression on a post's words, trained on rater labels."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from postlens.functions.labels import LABELS
from postlens.models.lexicon import NEGATORS

# Matches an emoji, or a word outside a mention, hashtag or link along with any immediately preceding negator.
FEATURE_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}_@#/])(?:(?:{'|'.join(NEGATORS)}) )?\p{{L}}+|\p{{So}}"
)

SCORE_COLUMNS = ["label", *(f"p_{label}" for label in LABELS)]


def with_probabilities(posts: DataFrame, probabilities_col: str) -> DataFrame:
    """Replace a probability array in ``LABELS`` order with the most likely ``label`` and one ``p_`` column per label."""
    label_expr = f"get(array{LABELS}, int(array_position({probabilities_col}, array_max({probabilities_col}))) - 1)"
    probability_exprs = [
        f"{probabilities_col}[{index}] AS p_{label}"
        for index, label in enumerate(LABELS)
    ]
    return posts.selectExpr(
        f"* EXCEPT ({probabilities_col})", f"{label_expr} AS label", *probability_exprs
    )


class LearnedModel:
    """A Spark ML pipeline from raw text to probabilities, so the saved model includes its preprocessing."""

    def __init__(self, pipeline: PipelineModel):
        self._pipeline = pipeline

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text_col: str = "full_text",
        reg_param: float = 0.01,
        max_iter: int = 20,
        hash_bits: int = 17,
    ) -> "LearnedModel":
        """Train a model to predict ``rated`` from the text. Training is deterministic for the same examples.

        Words are hashed to ``hash_bits`` bits, so no word is out of vocabulary and the model size is fixed.
        """
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
        target = expr(f"double(array_position(array{LABELS}, rated) - 1)").alias(
            "_class", metadata=label_metadata
        )
        tokenizer = RegexTokenizer(
            inputCol="_text", outputCol="_terms", pattern=FEATURE_PATTERN, gaps=False
        )
        tokenized = tokenizer.transform(
            examples.select(col(text_col).alias("_text"), target)
        )
        vectorizer = HashingTF(
            numFeatures=2**hash_bits,
            binary=True,
            inputCol="_terms",
            outputCol="_features",
        )
        regression = LogisticRegression(
            featuresCol="_features",
            labelCol="_class",
            probabilityCol="_probability",
            predictionCol="",
            rawPredictionCol="",
            family="multinomial",
            regParam=reg_param,
            elasticNetParam=0.5,
            maxIter=max_iter,
        )
        return cls(
            PipelineModel(
                [tokenizer, vectorizer, regression.fit(vectorizer.transform(tokenized))]
            )
        )

    @classmethod
    def load(cls, model_dir: str) -> "LearnedModel":
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(model_dir))

    def save(self, model_dir: str) -> None:
        """Save the pipeline to a new directory."""
        self._pipeline.save(model_dir)

    def score(self, posts: DataFrame, text_col: str = "full_text") -> DataFrame:
        """Add ``label``, ``p_positive``, ``p_negative`` and ``p_neutral``."""
        predictions = self._pipeline.transform(
            posts.withColumn("_text", coalesce(text_col, lit("")))
        )
        probabilities = when(
            col(text_col).isNotNull(), vector_to_array("_probability")
        ).alias("_p")
        return with_probabilities(
            predictions.select(*posts.columns, probabilities), "_p"
        )


class UntrainedModel:
    """Placeholder that returns null predictions until training examples are available."""

    def score(self, posts: DataFrame, text_col: str = "full_text") -> DataFrame:
        """Add the same columns as ``LearnedModel.score``, all null."""
        return with_probabilities(
            posts.withColumn("_p", lit(None).cast("array<double>")), "_p"
        )
