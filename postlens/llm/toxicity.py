"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013). Each feature has its own learning
rate, and L1 regularization keeps nearly all weights at exactly zero, so the broadcast model is a
short list of hashes. Features are scaled by their log-count ratio between toxic and clean texts
(Wang and Manning, 2012), which keeps common words out of a model trained on few labels.
"""

from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postlens.llm.batches import ID_COLUMNS, unique_column_name, map_rows, share
from postlens.llm.training import sigmoid, sample_examples
from postlens.llm.words import (
    distinct,
    find_sorted,
    hash_ngrams,
    find_run_starts,
    split_terms,
)

# Per-occurrence value of each feature kind: words, stems, bigrams and skip-grams. Word pairs are
# down-weighted so that they only get a nonzero weight when no single word is sufficient.
FEATURE_KIND_WEIGHTS = np.array([1.0, 1.0, 0.25, 0.25], np.float32)
HASH_BITS = 29
STEM_LENGTH = 5
# Occurrences of a feature beyond this cap add no evidence.
MAX_TERM_FREQUENCY = 4
# Smooth each feature's log-count ratio as if it had also occurred in this many texts of average toxicity.
PRIOR_PSEUDOCOUNT = 8
PASSAGE_WORDS = 2_000


class FtrlSettings(NamedTuple):
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 7.0
    l2: float = 0.01
    epochs: int = 12
    seed: int = 0


class ToxicityModel(NamedTuple):
    """Sparse linear model: sorted feature hashes, their nonzero log-odds weights per occurrence, and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, features: np.ndarray) -> float:
        """Return the probability that a text with these feature occurrences is toxic."""
        _, indices = find_sorted(self.features, features)
        return float(sigmoid(self.intercept + self.weights[indices].sum()))


def extract_hashed_features(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's sorted feature hashes, repeated per occurrence up to ``MAX_TERM_FREQUENCY`` times.

    The bits above ``HASH_BITS`` encode the feature kind. A stem is a fixed-length prefix of a longer word,
    which lets inflections of the same insult share a feature.
    """
    return [_features(words, stems) for words, stems in _hash_words_and_stems(texts)]


def _hash_words_and_stems(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = split_terms(texts)
    stems = words._replace(
        vocabulary=pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LENGTH)
    )
    return zip(words.hashes(), stems.hashes())


def _features(words: np.ndarray, stems: np.ndarray) -> np.ndarray:
    hashes_by_kind = (
        words,
        stems[stems != words],
        hash_ngrams(words, (0, 1)),
        hash_ngrams(words, (0, 2)),
    )
    tagged_hashes = [
        hashes >> (64 - HASH_BITS) | kind << HASH_BITS
        for kind, hashes in enumerate(hashes_by_kind)
    ]
    sorted_features = np.sort(np.concatenate(tagged_hashes).astype(np.int32))
    within_cap = np.ones(len(sorted_features), bool)
    within_cap[MAX_TERM_FREQUENCY:] = (
        sorted_features[MAX_TERM_FREQUENCY:] != sorted_features[:-MAX_TERM_FREQUENCY]
    )
    return sorted_features[within_cap]


def _split_passages(n_words: int) -> list[slice]:
    """Return sliding windows of ``PASSAGE_WORDS`` words, with 50% overlap so that no phrase is lost at a boundary."""
    step = PASSAGE_WORDS // 2
    return [
        slice(start, start + PASSAGE_WORDS)
        for start in range(0, max(n_words - step, 1), step)
    ]


def fit_ftrl(
    examples: Sequence[np.ndarray], labels: np.ndarray, settings: FtrlSettings
) -> ToxicityModel:
    """Train online, one example at a time, in a seeded random order. The intercept has no L1 penalty."""
    features, feature_values = _select_features(examples, labels == 1)
    rows = [
        np.unique(find_sorted(features, example)[1], return_counts=True)
        for example in examples
    ]
    feature_state = _FtrlState(len(features), settings)
    intercept_state = _FtrlState(1, settings._replace(l1=0.0))

    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for index in rng.permutation(len(examples)):
            active, counts = rows[index]
            values = feature_values[active] * counts
            weights = feature_state.weights(active)
            bias = intercept_state.weights(0)
            error = float(sigmoid(bias + weights @ values) - labels[index])
            feature_state.update(active, weights, error * values)
            intercept_state.update(0, bias, error)

    nonzero_indices = feature_state.nonzero()
    weights = feature_state.weights(nonzero_indices) * feature_values[nonzero_indices]
    return ToxicityModel(
        features[nonzero_indices], weights, float(intercept_state.weights(0))
    )


def _select_features(
    examples: Sequence[np.ndarray], is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features that occur in multiple examples and have a positive toxic-to-clean log-count ratio.

    Return the sorted features and their per-occurrence values.
    """
    toxic_features = np.sort(
        np.concatenate(
            [np.zeros(0, np.int32), *map(distinct, compress(examples, is_toxic))]
        )
    )
    starts = find_run_starts(toxic_features)
    features = toxic_features[starts]
    n_toxic = np.diff(starts, append=len(toxic_features))
    n_clean = np.zeros(len(starts), np.int32)
    for example in compress(examples, ~is_toxic):
        n_clean[find_sorted(features, distinct(example))[1]] += 1

    toxic_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    log_ratios = np.log1p(n_toxic / (PRIOR_PSEUDOCOUNT * toxic_rate)) - np.log1p(
        n_clean / (PRIOR_PSEUDOCOUNT * (1 - toxic_rate))
    )
    selected = (log_ratios > 0) & (n_toxic + n_clean > 1)
    return (
        features[selected],
        FEATURE_KIND_WEIGHTS[features[selected] >> HASH_BITS] * log_ratios[selected],
    )


class _FtrlState:
    """The two per-feature FTRL-proximal accumulators, ``z`` and ``sqrt(n)``, which give the weights in closed form."""

    def __init__(self, size: int, settings: FtrlSettings):
        self._pull = np.zeros(size, np.float32)
        self._gradient_norm = np.zeros(size, np.float32)
        self._settings = settings

    def weights(self, active: np.ndarray | int) -> np.ndarray:
        alpha, beta, l1, l2, *_ = self._settings
        z = self._pull[active]
        return (z.clip(-l1, l1) - z) / (
            (beta + self._gradient_norm[active]) / alpha + l2
        )

    def update(
        self,
        active: np.ndarray | int,
        weights: np.ndarray,
        gradient: np.ndarray | float,
    ) -> None:
        old_norm = self._gradient_norm[active]
        new_norm = np.sqrt(old_norm * old_norm + gradient * gradient)
        self._pull[active] += (
            gradient - (new_norm - old_norm) / self._settings.alpha * weights
        )
        self._gradient_norm[active] = new_norm

    def nonzero(self) -> np.ndarray:
        return np.flatnonzero(np.abs(self._pull) > self._settings.l1)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 10_000,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_examples`` labelled documents, which also bounds the model size.

    If there are no usable labels, the model scores every text as 0.5.
    """
    examples, targets = sample_examples(
        docs,
        labels,
        label_col,
        lambda texts: [extract_hashed_features(texts)],
        "int",
        max_examples,
    )
    return fit_ftrl(examples, targets, settings)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep: Sequence[str] = ID_COLUMNS,
    score_col: str = "score",
) -> DataFrame:
    """Compute the toxicity probability over the full text of every row, including duplicates.

    Text that is null or has no words gets the model's base rate. Long text gets its maximum passage score,
    so length neither dilutes an insult nor accumulates weight from harmless words that are far apart.
    """
    broadcast_model = share(docs.sparkSession, model)

    def max_passage_score(words: np.ndarray, stems: np.ndarray) -> float:
        return max(
            broadcast_model.value.score(_features(words[passage], stems[passage]))
            for passage in _split_passages(len(words))
        )

    def score_batch(texts: pa.Array) -> list[list[float]]:
        return [
            [
                max_passage_score(words, stems)
                for words, stems in _hash_words_and_stems(texts)
            ]
        ]

    return map_rows(docs, ["text"], score_batch, f"`{score_col}` double", keep)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, with all their columns. An untrained model drops no rows."""
    if not len(model.features) and not model.intercept:
        return docs
    score_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, docs.columns, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )
