"""Detect and redact secrets using only built-in Spark functions.

Three regex rules match known secret formats. In addition, any token or token segment with at least
``MIN_TOKEN_LENGTH`` characters that passes the randomness tests is reported as kind ``random``. The
corpus is scanned twice, once to fit the rejection thresholds and once to find spans. No text is shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from postlens.llm.arrays import bind_once, prefix_sums
from postlens.llm.batches import ID_COLUMNS, column, get_passthrough_columns
from postlens.llm.randomness import (
    CHUNK_LENGTH,
    is_random_token,
    compute_rejection_thresholds,
)


class SecretRule(NamedTuple):
    """A regex rule whose capture ``group`` holds the secret and must end where the match ends.

    Matches whose secret is shorter than ``min_length`` are dropped.
    """

    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = {
    "assign": SecretRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretRule("AKIA[A-Z0-9]{16,}"),
    "hex": SecretRule("[0-9a-f]{24,}"),
}
RANDOM_KIND = "random"
# Below this length, the randomness tests cannot reliably distinguish a key from a word or a name.
MIN_TOKEN_LENGTH = 16
CANDIDATE_RULE = SecretRule(f"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}=*")
SECRET_KINDS = [*BASE_RULES, RANDOM_KIND]

SHORT_SEGMENT_LENGTH = 64
# Each pattern is applied to the token independently, since a key may itself contain some of the separators.
SPLIT_PATTERNS = {
    "nowhere": "(?!)",
    "at every separator": "[-_+/]",
    "around base64": "[-_]",
    "around base64url": "[+/]",
    "at plain words": "(?:^|[-_+/])(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|v?[0-9]++)(?:[-_+/]|$))++",
    "at filler": r"([^=])\1{7,}+",
    "into stretches": rf"(?<=\G.{{{CHUNK_LENGTH}}})(?=.{{{CHUNK_LENGTH // 2}}})",
    "into short stretches": rf"(?<=\G.{{{SHORT_SEGMENT_LENGTH}}})(?=.{{{SHORT_SEGMENT_LENGTH // 2}}})",
}

FALSE_DISCOVERY_RATE = 0.01
MASK = "[REDACTED]"

LengthFunction = Callable[[Column], Column]


def scan_secrets(
    docs: DataFrame,
    keep: Sequence[str] = ID_COLUMNS,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return a ``secrets`` array of ``(kind, start, end)`` for the full text of every row, including duplicates.

    Offsets are zero-based code points, and ``end`` is exclusive. Secrets of different kinds may overlap.
    They are sorted by start, then in ``SECRET_KINDS`` order. Null or empty text yields an empty array.
    An assignment's span covers only its value, or starts at its keyword if ``whole_matches`` is set.
    """
    secrets = _find_secrets(
        _text(),
        _fit_rejection_thresholds(docs, false_discovery_rate),
        length,
        whole_matches,
    )
    return docs.select(
        *map(column, get_passthrough_columns(keep, ["secrets"])),
        secrets.alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with ``mask``, preserving all rows, columns and nulls."""

    def mask_spans(secrets: Column, text_bytes: Column) -> Column:
        # With starts and ends sorted independently, no secret covers the text between the nth end and the next start.
        gap_starts = concat(array(lit(0)), sort_array(secrets["end"]))
        gap_ends = concat(secrets["start"], array(length(text_bytes) + 1))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, stop: when(
                (stop > start) | (start == 0),
                text_bytes.substr(start + 1, stop - start),
            ),
        )
        return array_join(gaps.cast("array<string>"), mask)

    def redact_text(secrets: Column) -> Column:
        masked_text = bind_once(
            col("text").cast("binary"),
            lambda text_bytes: mask_spans(secrets, text_bytes),
        )
        return when(size(secrets) > 0, masked_text).otherwise(col("text"))

    # Use byte offsets so that each substring can be extracted without rescanning the text from the start.
    secret_spans = _find_secrets(
        _text(), _fit_rejection_thresholds(docs, false_discovery_rate), octet_length
    )
    return docs.withColumn("text", bind_once(secret_spans, redact_text))


def _text() -> Column:
    return coalesce("text", lit(""))


def _fit_rejection_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    tokens = docs.select(
        explode(regexp_extract_all("text", lit(CANDIDATE_RULE.pattern), 0)).alias(
            "token"
        )
    )
    return compute_rejection_thresholds(
        tokens.select(inline(_pieces(col("token")))), false_discovery_rate
    )


def _pieces(token: Column) -> Column:
    """Split a token by ``SPLIT_PATTERNS`` and return each distinct, long enough segment as ``(start, end, token)``."""

    def build_segment(segment_text: Column, end: Column) -> Column:
        return struct(
            (end - octet_length(segment_text)).alias("start"),
            end.alias("end"),
            segment_text.alias("token"),
        )

    def locate_segments(parts: Column, pattern: Column) -> Column:
        separators = concat(array(lit("")), regexp_extract_all(token, pattern, 0))
        ends = prefix_sums(
            zip_with(
                separators,
                parts,
                lambda sep, part: octet_length(sep) + octet_length(part),
            )
        )
        return F.filter(
            zip_with(parts, ends, build_segment),
            lambda segment: segment["token"].rlike(CANDIDATE_RULE.pattern),
        )

    def deduplicate(sorted_segments: Column) -> Column:
        # Compare adjacent elements, because array_distinct is quadratic on structs.
        return F.filter(
            sorted_segments,
            lambda segment, index: ~segment.eqNullSafe(get(sorted_segments, index - 1)),
        )

    by_pattern = transform(
        lit([*SPLIT_PATTERNS.values()]),
        lambda pattern: bind_once(
            split(token, pattern), partial(locate_segments, pattern=pattern)
        ),
    )
    return bind_once(sort_array(flatten(by_pattern)), deduplicate)


def _find_random_spans(token: Column, thresholds: Mapping[str, int]) -> Column:
    """Return the packed spans of the token's random segments, merging adjacent or overlapping ones."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(end < get(starts, index + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, _pack_span)

    def to_spans(segments: Column) -> Column:
        return bind_once(
            segments["start"],
            lambda starts: bind_once(
                sort_array(segments["end"]), partial(merge_intervals, starts)
            ),
        )

    return bind_once(
        F.filter(
            _pieces(token),
            lambda segment: is_random_token(segment["token"], thresholds),
        ),
        to_spans,
    )


def _find_secrets(
    text: Column,
    thresholds: Mapping[str, int],
    length_fn: LengthFunction,
    whole_matches: bool = False,
) -> Column:
    def append_random_spans(base_spans: Column) -> Column:
        random_spans = _find_rule_spans(
            text,
            CANDIDATE_RULE,
            length_fn,
            lambda token: _find_random_spans(token, thresholds),
        )
        return concat(
            base_spans, array(array_except(random_spans, flatten(base_spans)))
        )

    def unpack_spans(spans: Column, rank: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                shiftright(span, 32).cast("int").alias("start"),
                rank.alias("rank"),
                (span % (1 << 32)).cast("int").alias("end"),
            ),
        )

    def resolve_kind(span: Column) -> Column:
        kind = get(lit(SECRET_KINDS), span["rank"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans_by_rule = [
        _find_rule_spans(text, rule, length_fn, whole_matches=whole_matches)
        for rule in BASE_RULES.values()
    ]
    spans_by_kind = bind_once(array(*spans_by_rule), append_random_spans)
    return transform(
        sort_array(flatten(transform(spans_by_kind, unpack_spans))), resolve_kind
    )


def _pack_span(start: Column, end: Column) -> Column:
    return shiftleft(start.cast("bigint"), 32) + end


def _find_rule_spans(
    text: Column,
    rule: SecretRule,
    length_fn: LengthFunction,
    find_subspans: Callable[[Column], Column] | None = None,
    whole_matches: bool = False,
) -> Column:
    """Return the spans of a rule's secrets, or those ``find_subspans`` finds in them, packed as ``start * 2**32 + end``.

    Spark does not expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    """
    empty_spans = array().cast("array<bigint>")

    def build_spans(match: Column, end: Column, secret: Column) -> Column:
        span_text = match if whole_matches else secret
        relative_spans = (
            find_subspans(span_text)
            if find_subspans
            else array(_pack_span(lit(0), length_fn(span_text)))
        )
        absolute_spans = bind_once(
            end - length_fn(span_text),
            lambda start: transform(
                relative_spans, lambda span: span + _pack_span(start, start)
            ),
        )
        return when(length(secret) >= rule.min_length, absolute_spans).otherwise(
            empty_spans
        )

    def match_to_spans(match: Column, end: Column) -> Column:
        return bind_once(
            regexp_extract(match, rule.pattern, rule.group),
            partial(build_spans, match, end),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(
                gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
            )
        )
        return when(
            size(matches) > 0, flatten(zip_with(matches, ends, match_to_spans))
        ).otherwise(empty_spans)

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)
