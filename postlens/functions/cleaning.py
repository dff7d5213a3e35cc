"""Text cleaning for posts. Every step preserves nulls and empty strings."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, lower, regexp_replace, when

# Regex character class contents: Unicode whitespace plus U+001C to U+001F, and word-separating
# punctuation. The punctuation excludes '#' and backslash, and includes the 'â' from mis-decoded quotes.
WHITESPACE_CHARS = r" \t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}"
PUNCTUATION = r"""!"$%\&'()*+,\-./:;<=>?@\[\]\^_`{|}~•â"""

# Patterns removed during cleaning, and the placeholder that some sources substitute for links.
HANDLE = "[A-Za-z][A-Za-z0-9_-]+"
RETWEET_MARKER = f"RT[{WHITESPACE_CHARS}]@{HANDLE}"
MENTION = f"@{HANDLE}"
WEB_LINK = f"http[^{WHITESPACE_CHARS}]+"
SHORT_LINK = rf"bit[^\n]ly/[^{WHITESPACE_CHARS}]+"
LINK_MARKER = "[link]"


def strip_mentions(text: Column | str) -> Column:
    """Remove retweet markers, then mentions."""
    return regexp_replace(regexp_replace(text, RETWEET_MARKER, ""), MENTION, "")


def strip_links(text: Column | str) -> Column:
    """Remove HTTP URLs, then bit.ly short links."""
    return regexp_replace(regexp_replace(text, WEB_LINK, ""), SHORT_LINK, "")


def strip_link_marker(text: Column | str, legacy_trim: bool = True) -> Column:
    """Remove a leading or trailing link marker.

    ``legacy_trim`` matches how existing feeds were cleaned: it trims the marker's individual
    *characters*, so a trailing "win" becomes "w". When disabled, only a complete marker is removed.
    """
    if legacy_trim:
        return btrim(text, lit(LINK_MARKER))
    return regexp_replace(text, rf"\A\Q{LINK_MARKER}\E|\Q{LINK_MARKER}\E\z", "")


def strip_hashtag_symbols(text: Column | str) -> Column:
    """Convert ``#word`` to ``word``."""
    return regexp_replace(text, f"#([^{WHITESPACE_CHARS}]+)", "$1")


def replace_punctuation(text: Column | str) -> Column:
    """Replace each run of punctuation with a single space."""
    return regexp_replace(text, f"[{PUNCTUATION}]+", " ")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each whitespace run to a single space, without trimming. The regex skips lone spaces."""
    return regexp_replace(
        text, f"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))", " "
    )


def strip_digits(text: Column | str) -> Column:
    """Remove ASCII digits."""
    return regexp_replace(text, "[0-9]+", "")


def normalize_post_text(text: Column | str, legacy_trim: bool = True) -> Column:
    """Remove mentions and links, then lowercase the text.

    Substring checks are much cheaper than regex matching and let most posts skip most of the patterns.
    """
    raw_text = col(text) if isinstance(text, str) else text
    without_mentions = when(raw_text.contains("@"), strip_mentions(raw_text)).otherwise(
        raw_text
    )
    without_links = when(
        raw_text.contains("http") | raw_text.contains("/"),
        strip_links(without_mentions),
    ).otherwise(without_mentions)
    return lower(strip_link_marker(without_links, legacy_trim))


def clean_text(text: Column | str, legacy_trim: bool = True) -> Column:
    """Apply all cleaning steps. Digits are removed last and whitespace is not trimmed, so double spaces can remain."""
    return strip_digits(
        collapse_whitespace(
            replace_punctuation(
                strip_hashtag_symbols(normalize_post_text(text, legacy_trim))
            )
        )
    )


def squeeze_repeats(text: Column | str) -> Column:
    """Shorten each run of three or more identical characters, except line feeds, to two."""
    return regexp_replace(text, r"([^\n])\1{2,}", "$1$1")
