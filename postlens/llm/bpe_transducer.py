"""Byte-pair encoding as a transducer with bounded lookahead (Berglund and van der Merwe, 2023).

Future input can only change the last few tokens, within a lookahead distance that depends solely on
the merge list. Tokens that end before that distance are final, so a word of any length can be encoded
with a fixed-size buffer.
"""

from collections.abc import Sequence
from itertools import pairwise

BUFFER_LOOKAHEADS = 2

# Sentinel placed at both ends of a word. It never matches a merge rule.
_BOUNDARY_ID = -1


class MergeList:
    """Merge rules ``(left, right, merged)`` over token ids, highest priority first.

    ``byte_ids`` maps each byte value to its token id, and ``last_byte_ids`` to its end-of-word token id.
    """

    def __init__(
        self,
        rules: Sequence[tuple[int, int, int]],
        byte_ids: Sequence[int],
        last_byte_ids: Sequence[int],
    ):
        self.byte_ids = byte_ids
        self.last_byte_ids = last_byte_ids
        self.sizes = dict.fromkeys([*byte_ids, *last_byte_ids], 1)
        for left, right, merged in rules:
            if (
                left not in self.sizes
                or right not in self.sizes
                or merged in self.sizes
            ):
                raise ValueError(
                    "no lookahead is sufficient unless each token is made once, before it is used"
                )
            self.sizes[merged] = self.sizes[left] + self.sizes[right]
        self._merged = [merged for _, _, merged in rules]
        self._ranks: dict[int, dict[int, int]] = {
            token: {} for token in [_BOUNDARY_ID, *self.sizes]
        }
        for rank, (left, right, _) in enumerate(rules):
            self._ranks[left][right] = rank
        self.lookahead = self._sufficient_lookahead(rules)

    def _sufficient_lookahead(self, rules: Sequence[tuple[int, int, int]]) -> int:
        """Return the number of bytes that must follow a token for it to be final.

        ``max_distance`` is how far before the unread input a token can start and still change. Each rule
        propagates this dependency from its right token to its left token, and only affects later rules.
        One extra byte is buffered because it may turn out to be the last byte of the word.
        """
        max_distance = dict.fromkeys(self.sizes, 0)
        for left, right, merged in rules:
            max_distance[left] = max_distance[merged] = max(
                max_distance[left], max_distance[right] + self.sizes[left]
            )
        return max(max_distance.values()) + 1

    def apply(self, tokens: Sequence[int]) -> list[int]:
        """Repeatedly merge the highest-priority pair, leftmost first on ties, until no rule applies."""
        ranks = self._ranks
        no_merge_rank = len(self._merged)
        padded = [_BOUNDARY_ID, *tokens, _BOUNDARY_ID]
        pair_ranks = [
            ranks[left].get(right, no_merge_rank) for left, right in pairwise(padded)
        ]
        while (rank := min(pair_ranks)) < no_merge_rank:
            pos = pair_ranks.index(rank)
            padded[pos] = merged = self._merged[rank]
            del padded[pos + 1], pair_ranks[pos]
            pair_ranks[pos - 1] = ranks[padded[pos - 1]].get(merged, no_merge_rank)
            pair_ranks[pos] = ranks[merged].get(padded[pos + 1], no_merge_rank)
        return padded[1:-1]


class BpeTransducer:
    """Consumes a word's bytes in chunks of any size and emits each token once it is final."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        self._capacity = BUFFER_LOOKAHEADS * merges.lookahead
        self.buffer = b""

    def feed(self, data: bytes) -> list[int]:
        """Append bytes to the current word and return the tokens that further input cannot change."""
        final_tokens, start = [], 0
        while (stop := start + self._capacity - len(self.buffer)) < len(data):
            self.buffer += data[start:stop]
            final_tokens += self._take_final()
            start = stop
        self.buffer += data[start:]
        return final_tokens

    def end_word(self) -> list[int]:
        """Flush the buffer and return the current word's remaining tokens."""
        data, self.buffer = self.buffer, b""
        if not data:
            return []
        merges = self._merges
        return merges.apply(
            [
                *map(merges.byte_ids.__getitem__, data[:-1]),
                merges.last_byte_ids[data[-1]],
            ]
        )

    def _take_final(self) -> list[int]:
        merges = self._merges
        final_tokens = []
        n_consumed = 0
        for token in merges.apply([merges.byte_ids[byte] for byte in self.buffer]):
            if n_consumed + merges.sizes[token] + merges.lookahead > len(self.buffer):
                break
            final_tokens.append(token)
            n_consumed += merges.sizes[token]
        self.buffer = self.buffer[n_consumed:]
        return final_tokens
