"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per signature coordinate. This variant needs only two: sigma maps
the shingles to positions in a circular space of size 2**32, and pi ranks those positions. Coordinate
``k`` is the minimum rank in the set after pi is circularly shifted by ``k``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postlens.llm.words import distinct, hash_ngrams, mix64, split_words

SKETCH_SCHEMA = "n_shingles bigint, set_key binary, buckets array<bigint>"

# The multipliers must be odd for sigma and pi to be permutations of the 32-bit integers.
_SIGMA = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
_PI = (0xED5AD4BB, 0xAC4C1B51, 0x31848BAB)
_SHINGLE_BATCH_SIZE = 512


class MinHashSettings(NamedTuple):
    """MinHash LSH parameters. Two sets match if their Jaccard similarity is at least ``percent`` percent.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** rows) ** bands``. With the
    defaults, this false negative rate is 5e-6 at a similarity of 0.75 and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle. A text with no words yields none.
    """
    return [
        (
            distinct(hash_ngrams(words, tuple(range(min(shingle_size, len(words))))))
            if len(words)
            else words
        )
        for words in split_words(pc.ascii_lower(texts)).hashes()
    ]


def compute_signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Return the first ``length`` coordinates of a shingle set's MinHash signature."""
    positions = _permute((shingles >> 32).astype(np.uint32), _SIGMA)
    shifts = np.arange(1, length + 1, dtype=np.uint32)
    signature = np.full(length, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
        ranks = _permute(
            positions[start : start + _SHINGLE_BATCH_SIZE] - shifts[:, None], _PI
        )
        np.minimum(signature, ranks.min(axis=1), out=signature)
    return signature


def _permute(values: np.ndarray, multipliers: tuple[int, ...]) -> np.ndarray:
    """Apply a bijective hash to 32-bit integers, in place."""
    values *= np.uint32(multipliers[0])
    for multiplier in multipliers[1:]:
        values ^= values >> 15
        values *= np.uint32(multiplier)
    return values


def sketch(texts: pa.Array, settings: MinHashSettings) -> tuple[list, list, list]:
    """Compute the ``SKETCH_SCHEMA`` columns: each shingle set's size, 128-bit digest and LSH bucket per band."""
    shingle_sets = compute_shingle_sets(texts, settings.shingle_words)
    signatures = np.stack(
        [
            compute_signature(shingles, settings.bands * settings.rows)
            for shingles in shingle_sets
        ]
    )
    buckets = mix64(np.arange(1, settings.bands + 1, dtype=np.uint64))
    for row in range(settings.rows):
        buckets = mix64(buckets + signatures[:, row :: settings.rows])
    digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
    return (
        [len(shingles) for shingles in shingle_sets],
        digests,
        list(buckets.view(np.int64)),
    )
