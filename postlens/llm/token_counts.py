"""Count greedy WordPiece tokens in linear time without materializing them (Song et al., 2021).

The vocabulary is stored as a trie. When the next byte has no edge, a failure link leads to the node
that remains after popping the longest matches, and the number of popped tokens is precomputed.
Each byte is therefore read only once.
"""

import json
from collections import deque
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.batches import ID_COLUMNS, map_rows, share
from postlens.llm.memo import MemoCache
from postlens.llm.tokenizer_files import symbols_to_bytes
from postlens.llm.words import split_words

WORD_START = b" "
_ROOT, _NO_MATCH = 0, -1


class PieceAutomaton:
    """Longest-match automaton for a vocabulary whose word-initial pieces are prefixed with a space."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in sorted(set(pieces) - {b"", WORD_START}):
            node = _ROOT
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure = [_NO_MATCH] * len(children)
        self._pops = [0] * len(children)
        self._known: MemoCache | None = None
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._pops[node] = _ROOT, 1
                else:
                    self._failure[node], self._pops[node] = self._step(
                        self._failure[parent], self._pops[parent], byte
                    )
                queue.append(node)

    @classmethod
    def from_word_pieces(
        cls, tokens: Iterable[str], continuation_prefix: str = "##"
    ) -> "PieceAutomaton":
        """Build the automaton from a WordPiece vocabulary, where a prefix marks continuation pieces."""
        return cls(
            (
                token.removeprefix(continuation_prefix).encode()
                if token.startswith(continuation_prefix)
                else WORD_START + token.encode()
            )
            for token in tokens
        )

    @classmethod
    def from_file(cls, path: str) -> "PieceAutomaton":
        """Build the automaton from a WordPiece or byte-level ``tokenizers`` file.

        For a byte-level vocabulary, every byte is added as a word-initial piece so that no word is unknown.
        """
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model["type"] == "WordPiece":
            return cls.from_word_pieces(
                model["vocab"], model["continuing_subword_prefix"]
            )
        if model.get("end_of_word_suffix"):
            raise ValueError(
                f"{path} marks the ends of words, but longest matches need their starts"
            )
        return cls(
            [
                *map(symbols_to_bytes, model["vocab"]),
                *(WORD_START + bytes([byte]) for byte in range(256)),
            ]
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        node, count = _ROOT, 0
        for byte in WORD_START + word:
            node, count = self._step(node, count, byte)
        while node > _ROOT:
            node, count = self._failure[node], count + self._pops[node]
        return count if node == _ROOT else 0

    def count_all(self, words: Iterable[bytes]) -> np.ndarray:
        """Apply ``count`` to each word, caching recent results."""
        if self._known is None:
            self._known = MemoCache(self.count)
        return np.fromiter(map(self._known.__getitem__, words), np.int64)

    def _step(self, node: int, count: int, byte: int) -> tuple[int, int]:
        """Follow failure links, counting popped tokens, until a node has an edge for the byte."""
        while node != _NO_MATCH:
            if child := self._edges.get(node << 8 | byte):
                return child, count
            node, count = self._failure[node], count + self._pops[node]
        return _NO_MATCH, 0


def count_tokens(
    docs: DataFrame, automaton: PieceAutomaton, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute ``n_words``, ``n_tokens`` and ``n_unknown`` over the full text of every row, including duplicates.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized is unknown
    and counts as one token. Null or blank text yields zeros. The broadcast size is bounded by the vocabulary.
    """
    broadcast_automaton = share(docs.sparkSession, automaton)

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = split_words(texts)
        piece_counts = broadcast_automaton.value.count_all(words.spellings())
        return (
            np.diff(words.offsets),
            words.totals(np.maximum(piece_counts, 1)),
            words.totals(piece_counts == 0),
        )

    return map_rows(
        docs,
        ["text"],
        count_batch,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
        keep,
    )
