"""Text quality scoring with an additive model over language-agnostic features that need no word lists."""

import math
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from postlens.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from postlens.llm.batches import ID_COLUMNS, map_rows, share
from postlens.llm.training import sample_examples
from postlens.llm.words import distinct, hash_ngrams, find_run_starts, split_words

FEATURES = (
    "capital_share",
    "letter_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "vocabulary_richness",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "log_line_length",
    "repeated_line_share",
    "finished_line_share",
)

_SENTENCE_ENDS = tuple(".!?…\"'”’»。！？")
_PROSE_PUNCTUATION = ".,;:!?'\"()-–—…“”‘’«»。，、！？"
_CAPITAL, _LETTER, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _CAPITAL
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


# Class lookup by UTF-16 code unit. Characters outside the Basic Multilingual Plane, mostly emoji, count as symbols.
_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code_unit)) for code_unit in range(1 << 16)], np.uint8
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, without truncation. A null text is treated as empty and gets all zeros."""
    words = split_words(pc.utf8_lower(texts))
    word_lengths = words.per_text(pc.utf8_length(words.vocabulary).to_numpy())
    rows = zip(texts.fill_null("").to_pylist(), words.hashes(), word_lengths)
    return np.array(
        [
            (
                *_character_features(text),
                *_words(hashes, lengths),
                *_line_features(text),
            )
            for text, hashes, lengths in rows
        ]
    )


def _character_features(text: str) -> tuple[float, ...]:
    classes = _CHARACTER_CLASSES[np.frombuffer(text.encode("utf-16-le"), np.uint16)]
    n_upper, n_lower, n_digits, n_punctuation, n_symbols = (
        np.count_nonzero(classes == char_class) for char_class in range(_SPACE)
    )
    n_letters = n_upper + n_lower
    n_chars = max(len(classes), 1)
    return (
        n_upper / max(n_letters, 1),
        n_letters / n_chars,
        n_digits / n_chars,
        n_punctuation / n_chars,
        n_symbols / n_chars,
    )


def _words(hashes: np.ndarray, lengths: np.ndarray) -> tuple[float, ...]:
    n_words = len(hashes)
    if not n_words:
        return (0.0,) * 8
    frequencies = np.diff(find_run_starts(np.sort(hashes)), append=n_words)
    trigrams = hash_ngrams(hashes, (0, 1, 2))
    return (
        math.log1p(n_words),
        lengths.mean(),
        lengths.std(),
        np.count_nonzero((lengths > 1) & (lengths < 5)) / n_words,
        math.log1p(len(frequencies)) / math.log1p(n_words),
        frequencies.max() / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        (len(trigrams) - len(distinct(trigrams))) / n_words,
    )


def _line_features(text: str) -> tuple[float, ...]:
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    if not lines:
        return 0.0, 0.0, 0.0
    n_chars = sum(map(len, lines))
    n_terminated = sum(line.endswith(_SENTENCE_ENDS) for line in lines)
    return (
        math.log1p(n_chars / len(lines)),
        1 - sum(map(len, set(lines))) / n_chars,
        n_terminated / len(lines),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model on a sample of at most ``max_examples`` labelled documents.

    If there are no usable labels, the model scores every text 0.5.
    """
    examples, targets = sample_examples(
        docs,
        labels,
        label_col,
        lambda texts: [list(extract_text_features(texts))],
        "double",
        max_examples,
    )
    return fit_additive_model(np.array(examples), targets, settings)


def score_quality(
    docs: DataFrame, model: AdditiveModel, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute ``score`` for every row, including duplicates: the probability that its full text is good quality.

    A null text is scored as an empty string. The broadcast model is only a few fixed-size tables.
    """
    broadcast_model = share(docs.sparkSession, model)
    return map_rows(
        docs,
        ["text"],
        lambda texts: [broadcast_model.value.score(extract_text_features(texts))],
        "score double",
        keep,
    )
