"""Word tokenization for batches of texts, and array helpers for word hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The two multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as UTF-8 ``bytes`` objects."""
        return self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)

    def hashes(self) -> list[np.ndarray]:
        """Return the 64-bit word hashes of each text, in word order."""
        return self.per_text(
            np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)
        )

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Given one value per vocabulary entry, return the values of each text's words, in word order."""
        word_values = values[self.codes]
        return [
            word_values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Given one integer per vocabulary entry, return the sum over each text's words."""
        return np.diff(sizes_to_offsets(values[self.codes])[self.offsets])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null text yields no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = sizes_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]+", " ")
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that scatters nearby values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def hash_ngrams(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash the words at the given offsets from each position: ``(0, 1)`` gives bigrams, ``(0, 2)`` skip-grams."""
    count = max(len(words) - offsets[-1], 0)
    hashes = words[:count]
    for offset in offsets[1:]:
        hashes = hashes * _MIX_FIRST + words[offset : offset + count]
    return hashes


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On short arrays this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning a mask of the targets found and their indices in the array."""
    if not len(sorted_values):
        return np.zeros(len(targets), bool), np.zeros(0, np.intp)
    indices = sorted_values.searchsorted(targets)
    found = sorted_values.take(indices, mode="clip") == targets
    return found, indices[found]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets
