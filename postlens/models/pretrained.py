"""Sentiment scoring with a pretrained neural network. Requires ``onnxruntime`` and ``tokenizers`` on the executors."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pandas_udf

from postlens.files import HadoopFileSystem
from postlens.functions.labels import LABELS
from postlens.models import network_task
from postlens.models.classifier import with_probabilities
from postlens.models.network_task import OnnxClassifierSession

# Pickle the inference module by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(network_task)

MODEL_FILE_SUFFIXES = (".onnx", "tokenizer.json")


class PretrainedModel:
    """A text classifier in a folder with an ``.onnx`` file and a ``tokenizer.json``.

    The network takes ``input_ids``, and at will ``attention_mask`` and ``token_type_ids``, and gives one
    logit for each of ``labels``. Each executor fetches the files once, and each task loads them once.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        labels: Sequence[str] = LABELS,
        max_tokens: int = 512,
        batch_size: int = 64,
    ):
        if not set(labels) <= set(LABELS):
            raise ValueError(f"labels must be among {LABELS}")
        file_names = HadoopFileSystem(spark, model_dir).names()
        model_files = [
            name
            for suffix in MODEL_FILE_SUFFIXES
            for name in file_names
            if name.endswith(suffix)
        ]
        if len(model_files) != len(MODEL_FILE_SUFFIXES):
            raise ValueError(
                f"{model_dir} must hold one file that ends in each of {MODEL_FILE_SUFFIXES}"
            )
        for name in model_files:
            spark.sparkContext.addFile(f"{model_dir}/{name}")
        self._settings = (model_files, list(labels), max_tokens, batch_size)

    def score(self, posts: DataFrame, text_col: str = "full_text") -> DataFrame:
        """Add ``label``, ``p_positive``, ``p_negative`` and ``p_neutral``."""
        model_files, labels, max_tokens, batch_size = self._settings

        @pandas_udf("array<double>")
        def predict_probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            session = OnnxClassifierSession(
                *map(SparkFiles.get, model_files), max_tokens, batch_size
            )
            for texts in batches:
                unique_texts = list(dict.fromkeys(texts.dropna()))
                results = (
                    dict(zip(unique_texts, session.probabilities(unique_texts)))
                    if unique_texts
                    else {}
                )
                yield pd.Series([results.get(text) for text in texts], dtype=object)

        probabilities_sql = ", ".join(
            f"_p[{labels.index(label)}]" if label in labels else "0D"
            for label in LABELS
        )
        predictions = posts.withColumn("_p", predict_probabilities(text_col))
        return with_probabilities(
            predictions.withColumn(
                "_p", expr(f"IF(_p IS NULL, NULL, array({probabilities_sql}))")
            ),
            "_p",
        )
