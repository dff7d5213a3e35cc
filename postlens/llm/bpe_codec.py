"""Streaming byte-level BPE encoder and decoder for Hugging Face ``tokenizers`` files."""

import codecs
import json
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from postlens.llm.bpe_transducer import MergeList, BpeTransducer
from postlens.llm.bpe_words import WINDOW_CHARS, WordSplitter
from postlens.llm.memo import MemoCache
from postlens.llm.tokenizer_files import BYTE_SYMBOLS, symbols_to_bytes

WINDOW_TOKENS = 16_384

# A word always ends where whitespace begins. Python treats U+001C to U+001F as whitespace, but Unicode does not.
_WORD_END = re.compile(r"[\S\x1c-\x1f](?=[^\S\x1c-\x1f])|\Z")


class Encoder:
    """Encodes text as token ids, each packed as a little-endian unsigned 32-bit integer."""

    def __init__(self, path: str):
        config = _read_bpe_file(path)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        self.merges = MergeList(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
            [vocab[symbol] for symbol in BYTE_SYMBOLS],
            [vocab[symbol + suffix] for symbol in BYTE_SYMBOLS],
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._splitter = WordSplitter(config, Tokenizer.from_file(path))
        self._known: MemoCache | None = None

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield packed token ids as they are finalized. Special tokens in the text map to their own ids."""
        start = 0
        for special_match in self._special.finditer(text):
            yield from self._encode_ordinary(text, start, special_match.start())
            yield _pack_ids([self._special_ids[special_match[0]]])
            start = special_match.end()
        yield from self._encode_ordinary(text, start, len(text))

    def _encode_ordinary(self, text: str, start: int, end: int) -> Iterator[bytes]:
        # The transducer keeps no state between words, so its output can be cached per word.
        if self._known is None:
            self._known = MemoCache(self._transduce)
        while start < end:
            stop = _WORD_END.search(text, min(start + WINDOW_CHARS, end), end).end()
            window, start = text[start:stop], stop
            if (words := self._splitter.whole_words(window)) is None:
                yield from self._transduce_pieces(window)
            else:
                yield b"".join(map(self._known.__getitem__, words))

    def _transduce(self, word: str) -> bytes:
        transducer = BpeTransducer(self.merges)
        return _pack_ids(transducer.feed(word.encode()) + transducer.end_word())

    def _transduce_pieces(self, text: str) -> Iterator[bytes]:
        transducer = BpeTransducer(self.merges)
        for chunk, is_word_end in self._splitter.pieces(text):
            if is_word_end and not transducer.buffer:
                yield self._known[chunk]
            else:
                yield _pack_ids(
                    transducer.feed(chunk.encode())
                    + (transducer.end_word() if is_word_end else [])
                )


class Decoder:
    """Decodes token ids using the tokenizer config. If it defines no decoder, tokens are joined with spaces.

    With ``readable``, tokens are always decoded to their underlying bytes, and end-of-word suffixes to spaces.
    """

    def __init__(self, path: str, readable: bool = False):
        config = _read_bpe_file(path)
        suffix = config["model"]["end_of_word_suffix"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = config["model"]["vocab"] | special_ids
        self._separator = b"" if readable or config["decoder"] else b" "

        def token_to_bytes(token: str) -> bytes:
            if self._separator or token in special_ids:
                return self._separator + token.encode()
            if suffix and token.endswith(suffix):
                return symbols_to_bytes(token.removesuffix(suffix)) + b" "
            return symbols_to_bytes(token)

        self._pieces = np.full(max(vocab.values()) + 1, b"", object)
        for token, token_id in vocab.items():
            self._pieces[token_id] = token_to_bytes(token)

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Yield decoded text one window at a time. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.

        The only state carried between windows is any incomplete UTF-8 sequence and whether a token has been seen.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        started = False
        for start in range(0, len(ids), WINDOW_TOKENS):
            window = ids[start : start + WINDOW_TOKENS]
            data = b"".join(
                self._pieces[
                    window[(window >= 0) & (window < len(self._pieces))]
                ].tolist()
            )
            yield utf8_decoder.decode(
                data if started else data.removeprefix(self._separator)
            )
            started = started or bool(data)
        yield utf8_decoder.decode(b"", final=True)


def _read_bpe_file(path: str) -> dict:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError(f"{path} does not encode by merges alone")
    return config


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
