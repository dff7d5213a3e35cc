"""Block-max WAND (Ding and Suel, 2011) over one shard, with cursors that advance one window at a time.

A document is scored only if the block maxima of the terms it may contain reach the threshold, which
is the current k-th best score. Each window of document ranges is processed in four steps:

1. Shallow move: skip any range whose block maxima sum to less than the threshold, without reading it.
2. Pivot: the longest posting lists, whose combined maxima are well below the threshold, lag and are not scanned.
3. Weak AND: a document in the other lists is a pivot if their block maxima plus the lagging ones reach the threshold.
4. Deep move: score the pivots and advance the lagging cursors to those that can still enter the top k.

The threshold then rises, so later windows and shards are pruned more aggressively.
"""

from typing import NamedTuple

import numpy as np

from postlens.llm.index_shards import DOC_BITS, RANGE_BITS, Shard
from postlens.llm.words import find_sorted, sizes_to_offsets

# Term scores are quantized to multiples of this, so sums are exact in any order and identical texts tie exactly.
SCORE_UNIT = 2.0**-30

# Posting lists lag while their summed maxima stay below this fraction of the threshold. Any value up to 1 gives
# exact results; a small one suits long queries, where one seek costs as much as scanning many postings.
LAGGING_SHARE = 0.2
WINDOW_GROWTH_FACTOR = 8


class Bm25Params(NamedTuple):
    """The BM25 parameters ``k1`` and ``b``, and the mean document length across all shards."""

    k1: float
    b: float
    mean_length: float


class TopKResults:
    """A query's running top-k documents, by descending score then ascending ID, and the minimum score to qualify."""

    def __init__(self, k: int, min_score: float):
        self._k = k
        self.threshold = max(min_score, SCORE_UNIT)
        self.scores = np.zeros(0)
        self.doc_ids = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge fully scored documents into the top k and update the threshold."""
        qualifies = scores >= self.threshold
        scores = np.concatenate([self.scores, scores[qualifies]])
        doc_ids = np.concatenate([self.doc_ids, doc_ids[qualifies]])
        top_indices = np.lexsort((doc_ids, -scores))[: self._k]
        self.scores, self.doc_ids = scores[top_indices], doc_ids[top_indices]
        if len(top_indices) == self._k:
            self.threshold = self.scores[-1]


class ShardSearcher:
    """Search one shard using corpus-wide statistics.

    ``vocabulary`` holds the sorted terms of all queries, and ``idf`` their inverse document frequencies.
    """

    def __init__(
        self, shard: Shard, vocabulary: np.ndarray, idf: np.ndarray, bm25: Bm25Params
    ):
        self._shard = shard
        self._n_ranges = ((len(shard.doc_ids) - 1) >> RANGE_BITS) + 1
        self.n_scored = 0

        found, list_ids = find_sorted(shard.terms, vocabulary)
        self._list_of_term = np.full(len(vocabulary), -1)
        self._list_of_term[found] = list_ids
        list_idf = np.zeros(len(shard.terms))
        list_idf[list_ids] = idf[found]
        self._impacts = _impacts(shard, list_idf, bm25)

        self._keys = np.repeat(
            np.arange(len(shard.terms)) << DOC_BITS, shard.doc_counts
        )
        self._keys |= shard.posting_docs
        self._block_starts = sizes_to_offsets(shard.block_sizes)[:-1]
        self._first_blocks = self._block_starts.searchsorted(
            sizes_to_offsets(shard.doc_counts)
        )
        self._block_ranges = shard.posting_docs[self._block_starts] >> RANGE_BITS
        self._block_maxima = np.maximum.reduceat(self._impacts, self._block_starts)

    def search(self, terms: np.ndarray, top_k: TopKResults) -> None:
        """Update ``top_k`` with all qualifying documents. ``terms`` are vocabulary indices, most frequent first."""
        list_ids = self._list_of_term[terms]
        list_ids = list_ids[list_ids >= 0]
        if not len(list_ids):
            return
        n_blocks = self._first_blocks[list_ids + 1] - self._first_blocks[list_ids]
        query_blocks = _concatenated_ranges(self._first_blocks[list_ids], n_blocks)
        flat_indices = (np.arange(len(list_ids)) * self._n_ranges).repeat(
            n_blocks
        ) + self._block_ranges.take(query_blocks)
        blocks = np.zeros((len(list_ids), self._n_ranges), np.intp)
        maxima = np.zeros((len(list_ids), self._n_ranges))
        blocks.ravel()[flat_indices], maxima.ravel()[flat_indices] = (
            query_blocks,
            self._block_maxima.take(query_blocks),
        )
        upper_bounds = maxima.cumsum(axis=0)

        # Nothing can be pruned without a threshold, so start with small windows if there is none yet.
        start, end = 0, self._n_ranges if top_k.threshold > SCORE_UNIT else 1
        while start < self._n_ranges:
            self._search_window(
                list_ids,
                *(matrix[:, start:end] for matrix in (blocks, maxima, upper_bounds)),
                start,
                top_k
            )
            start, end = end, end * WINDOW_GROWTH_FACTOR

    def _search_window(
        self,
        list_ids: np.ndarray,
        blocks: np.ndarray,
        maxima: np.ndarray,
        upper_bounds: np.ndarray,
        start: int,
        top_k: TopKResults,
    ) -> None:
        """Search one window of document ranges.

        ``blocks``, ``maxima`` and ``upper_bounds`` (the cumulative sums of ``maxima``) each have one row per
        posting list and one column per range.
        """
        shard, threshold = self._shard, top_k.threshold
        is_leading = upper_bounds >= LAGGING_SHARE * threshold
        scanned_blocks = blocks[
            is_leading & (maxima > 0) & (upper_bounds[-1] >= threshold)
        ]
        if not len(scanned_blocks):
            return
        n_lagging = is_leading.argmax(axis=0)
        pivot_index = (n_lagging, np.arange(len(n_lagging)))
        min_scores = np.concatenate(
            [
                np.full(start, np.inf),
                threshold - upper_bounds[pivot_index] + maxima[pivot_index],
            ]
        )
        min_scores = min_scores.repeat(1 << RANGE_BITS)

        sizes = shard.block_sizes.take(scanned_blocks).astype(np.intp)
        postings = _concatenated_ranges(self._block_starts.take(scanned_blocks), sizes)
        docs = shard.posting_docs.take(postings).astype(np.intp)
        is_pivot = (
            np.bincount(
                docs,
                self._block_maxima.take(scanned_blocks).repeat(sizes),
                len(min_scores),
            )
            >= min_scores
        )
        if not is_pivot.any():
            return

        pivot_positions = np.flatnonzero(is_pivot.take(docs))
        scores = np.bincount(
            docs.take(pivot_positions),
            self._impacts.take(postings.take(pivot_positions)),
            len(min_scores),
        )
        candidates = np.flatnonzero(scores >= min_scores)
        if len(candidates):
            self.n_scored += len(candidates)
            lagging_scores = self._lagging_scores(
                list_ids, candidates, n_lagging[(candidates >> RANGE_BITS) - start]
            )
            top_k.offer(scores[candidates] + lagging_scores, shard.doc_ids[candidates])

    def _lagging_scores(
        self, list_ids: np.ndarray, docs: np.ndarray, n_lagging: np.ndarray
    ) -> np.ndarray:
        """Return each document's score from its first ``n_lagging`` posting lists, looked up by binary search."""
        list_indices, doc_indices = np.nonzero(
            np.arange(n_lagging.max())[:, None] < n_lagging
        )
        found, postings = find_sorted(
            self._keys, list_ids[list_indices] << DOC_BITS | docs[doc_indices]
        )
        return np.bincount(doc_indices[found], self._impacts.take(postings), len(docs))


def _impacts(shard: Shard, list_idf: np.ndarray, bm25: Bm25Params) -> np.ndarray:
    """Compute each posting's BM25 score contribution. Operations are in place because shards are large."""
    length_norm = bm25.k1 * (1 - bm25.b + bm25.b * shard.doc_lengths / bm25.mean_length)
    impacts = length_norm[shard.posting_docs]
    impacts += shard.posting_counts
    np.divide(shard.posting_counts, impacts, out=impacts)
    impacts *= np.repeat(list_idf * (bm25.k1 + 1) / SCORE_UNIT, shard.doc_counts)
    np.ceil(impacts, out=impacts)
    impacts *= SCORE_UNIT
    return impacts


def _concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = sizes.cumsum()
    indices = (starts - ends + sizes).repeat(sizes)
    indices += np.arange(ends[-1])
    return indices
