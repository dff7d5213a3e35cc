"""Held-out fold assignment and bounded sampling of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from postlens.llm.batches import Kernel, map_rows


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    feature_fn: Kernel,
    feature_type: str,
    max_examples: int,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the features and labels of at most ``max_examples`` labelled documents, sampled by ID hash.

    Features are extracted from the full text on the executors. Labels other than 0 and 1, null IDs and labels
    with no matching document are excluded. Repeated IDs are deduplicated by taking the maximum label and text.
    The sample and its order are independent of input partitioning.
    """
    label = col(label_col).cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = map_rows(
        texts,
        ["text"],
        feature_fn,
        f"features array<{feature_type}>",
        ["doc_id", "label"],
    ).toArrow()

    feature_rows = [row.values.to_numpy() for row in sample["features"]]
    order = np.argsort(sample["doc_id"].to_numpy())
    return [feature_rows[index] for index in order], sample["label"].to_numpy()[order]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large magnitudes."""
    return np.exp(-np.logaddexp(0.0, -log_odds))
