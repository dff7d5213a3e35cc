"""Tokenization and n-gram extraction. Null text yields null; text without words yields an empty array."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

from postlens.functions.cleaning import (
    HANDLE,
    PUNCTUATION,
    WHITESPACE_CHARS,
    normalize_post_text,
)

# Word pattern shared by search and hashtag extraction.
SEARCH_WORD_PATTERN = r"[\p{L}\p{N}_]+"
NGRAM_SEPARATOR = "_"


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def _split_alpha_tokens(text: Column | str, separators: str) -> Column:
    """Split on ``separators`` (which must be non-letters), strip non-letters and drop empty tokens."""
    # With the lookbehind, only the few non-letters are tested against the large separator class.
    return _extract_matches(
        regexp_replace(text, rf"\P{{L}}(?<![{separators}])", ""), r"\p{L}+"
    )


def tokenize(text: Column | str) -> Column:
    """Split text on whitespace without normalizing the tokens."""
    return _extract_matches(text, f"[^{WHITESPACE_CHARS}]+")


def normalize_token(token: Column | str) -> Column:
    """Lowercase a token and strip non-letters, returning null if nothing remains."""
    return nullif(regexp_replace(lower(token), r"\P{L}+", ""), lit(""))


def tokenize_raw_text(text: Column | str) -> Column:
    """Split uncleaned text into normalized tokens. Links and mentions also produce tokens."""
    return _split_alpha_tokens(lower(text), WHITESPACE_CHARS)


def tokenize_cleaned_text(cleaned_text: Column | str) -> Column:
    """Split already cleaned text into normalized tokens."""
    return array_remove(
        split(regexp_replace(cleaned_text, r"\P{L}(?<! )", ""), " "), ""
    )


def clean_and_tokenize(text: Column | str) -> Column:
    """Compute ``tokenize_cleaned_text(clean_text(text))`` in fewer passes over the text.

    Hashtag symbols and digits are dropped with the other non-letters, so they need no separate pass.
    """
    normalized_text = normalize_post_text(text)
    for letter in filter(str.isalpha, PUNCTUATION):
        normalized_text = replace(normalized_text, lit(letter), lit(" "))
    return _split_alpha_tokens(normalized_text, PUNCTUATION + WHITESPACE_CHARS)


def extract_search_words(text: Column | str) -> Column:
    """Extract the distinct lowercase words used for search matching."""
    return array_distinct(_extract_matches(lower(text), SEARCH_WORD_PATTERN))


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercase hashtags, without the leading ``#``."""
    return array_distinct(_extract_matches(lower(text), f"#({SEARCH_WORD_PATTERN})", 1))


def extract_mentions(text: Column | str) -> Column:
    """Extract mentioned handles in their original case, without the leading ``@``."""
    return _extract_matches(text, f"@({HANDLE})", 1)


def ngrams(words_col: str, n: int) -> Column:
    """Return all n-grams of ``n`` words, in text order.

    Takes a column name because an expression would be re-evaluated for every word.
    """
    if n == 1:
        return col(words_col)
    concat_args = f", '{NGRAM_SEPARATOR}', ".join(
        f"`{words_col}`[start + {offset}]" for offset in range(n)
    )
    return expr(f"""
        transform(
            slice(`{words_col}`, 1, greatest(array_size(`{words_col}`) - {n - 1}, 0)),
            (word, start) -> concat({concat_args}))""")


def build_ngrams(words_col: str, max_n: int = 3) -> Column:
    """Return all n-grams of up to ``max_n`` words, ordered by length and then by position."""
    return concat(*[ngrams(words_col, n) for n in range(1, max_n + 1)])
