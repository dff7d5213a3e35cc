"""Text normalization and pre-tokenization as configured in a Hugging Face ``tokenizers`` file."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial

import regex
from tokenizers import Tokenizer

WINDOW_CHARS = 16_384

# Default pre-tokenizer regex for byte-level tokenizers that do not specify one.
_DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A pre-tokenizer regex needs fewer than this many characters to determine a word boundary, as in "'ll".
_PATTERN_LOOKAHEAD = 4
# Hangul vowel and final consonant jamo, which compose with the preceding character.
_JAMO_TAILS = range(0x1160, 0x1200)


class WordSplitter:
    """Applies a tokenizer's normalizer and pre-tokenizer regex.

    The Python fast path is several times faster than ``tokenizers`` but uses a different Unicode version.
    It is therefore limited to text on which versions agree: NFC-normalized, with no unassigned characters.
    """

    def __init__(self, config: dict, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        normalizer = config["normalizer"] or {"normalizers": []}
        self._steps = [
            _build_normalizer_step(step)
            for step in normalizer.get("normalizers", [normalizer])
        ]
        self._pattern = regex.compile(_get_word_pattern(config["pre_tokenizer"] or {}))

    def whole_words(self, text: str) -> list[str] | None:
        """Split short, plain text into words on the fast path, or return None if ``pieces`` must be used."""
        if len(text) > 2 * WINDOW_CHARS or not _is_plain(text):
            return None
        for step in self._steps:
            text = step(text)
        return self._pattern.findall(text)

    def pieces(self, text: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(chunk, is_word_end)`` for the words of any text. Long words span several chunks."""
        carryover, start = "", 0
        while start < len(text):
            stop = _find_next_starter(text, start + WINDOW_CHARS)
            raw_text, start = text[start:stop], stop
            window = carryover + (
                self._normalizer.normalize_str(raw_text) if self._steps else raw_text
            )
            safe_end = len(window) - (_PATTERN_LOOKAHEAD if stop < len(text) else 0)
            carryover = ""
            for _, (word_start, word_end) in self._splitter.pre_tokenize_str(window):
                if word_end > safe_end:
                    split_pos = max(word_start, word_end - _PATTERN_LOOKAHEAD)
                    yield window[word_start:split_pos], False
                    carryover = window[split_pos:]
                    break
                yield window[word_start:word_end], True


def _build_normalizer_step(step: dict) -> Callable[[str], str]:
    """Build the Python equivalent of one normalizer step. Only valid for plain text."""
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases each character independently, so it never produces a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return lambda text: re.sub("  +", " ", _replace_breaks_and_tabs(text))
    raise ValueError(f"unsupported normaliser: {step}")


def _get_word_pattern(pre_tokenizer: dict) -> str:
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return _DEFAULT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        f"not a byte-level word pattern without a prefix space: {pre_tokenizer}"
    )


def _is_plain(text: str) -> bool:
    return _replace_breaks_and_tabs(text).isprintable() and unicodedata.is_normalized(
        "NFC", text
    )


def _replace_breaks_and_tabs(text: str) -> str:
    return text.replace("\n", " ").replace("\r", " ").replace("\t", " ")


def _find_next_starter(text: str, pos: int) -> int:
    """Return the first index at or after ``pos`` whose character cannot combine with the preceding one."""
    while pos < len(text) and (
        unicodedata.category(text[pos])[0] == "M" or ord(text[pos]) in _JAMO_TAILS
    ):
        pos += 1
    return pos
