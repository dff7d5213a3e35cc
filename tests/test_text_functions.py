"""Tests for text cleaning and tokenization, using synthetic text."""

import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, lower

from postlens.functions import cleaning, tokens
from postlens.functions.cleaning import clean_text, squeeze_repeats
from postlens.functions.posts import (
    get_day_bounds,
    to_epoch_minutes,
    add_id_prefix,
    parse_local_timestamp,
    to_week_start,
)
from postlens.operators.annotation import annotate, load_english_stop_words
from postlens.operators.dictionary import Dictionary
from postlens.plans.text import annotate_posts
from postlens.sources.published import Table
from tests.support import at, make_df, sorted_rows, stored_post, write_tables

# (input text, expected with the fixed link trimming, expected with the legacy link trimming)
CLEANING_CASES = [
    ("RT @alice_1: Hello, World!", " hello world ", " hello world "),
    ("see https://sho.example/x1 now", "see now", "see now"),
    ("go bit.ly/abc bitXly/q ok", "go ok", "go o"),
    ("link in the garden", "link in the garden", " in the garde"),
    ("[link] hello [link]", " hello ", " hello "),
    ("seen\n", "seen ", "seen "),
    ("HTTP://A.B/c", "http a b c", "http a b c"),
    ("#Vote #a#b # x", "vote a#b # x", "vote a#b # x"),
    ("Top 10 of 2020", "top  of ", "top  of "),
    ("mail bob@example.com @a @9z", "mail bob com a z", "mail bob com a z"),
    ("a\\b [c] château • don’t", "a\\b c ch teau don’t", "a\\b c ch teau don’t"),
    ("A\u00a0\u00a0B\nC", "a b c", "a b c"),
    ("Q&amp;A", "q amp a", "q amp a"),
    ("LINK 😀", "link 😀", "link 😀"),
    ("ΟΔΟΣ İZ", "οδος i\u0307z", "οδος i\u0307z"),
    ("", "", ""),
    (None, None, None),
]

TEXT_FRAGMENTS = [
    *string.punctuation,
    *" \n\u00a0\u200b\x1cabinZ7âÉ•’😀𝒜\u0301",
    "RT ",
    "@ab",
    "http",
    "bit.ly/",
    "[link]",
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=40,
    max_size=40,
)


def apply(spark, values, *expressions):
    rows = (
        make_df(spark, [(value,) for value in values], "text string")
        .select(*expressions)
        .collect()
    )
    return [tuple(row) for row in rows]


def test_cleaning_cases(spark):
    cleaned = apply(
        spark,
        [case[0] for case in CLEANING_CASES],
        "text",
        clean_text("text", False),
        clean_text("text"),
    )
    assert cleaned == CLEANING_CASES


@settings(max_examples=10, deadline=None, database=None)
@given(texts)
def test_optimized_tokenizers_match_reference_implementation(spark, values):
    def strip_non_letters(raw_tokens):
        return [
            word
            for token in raw_tokens
            if (word := "".join(filter(str.isalpha, token)))
        ]

    cleaned_col = clean_text("text")
    results = apply(
        spark,
        values,
        cleaned_col,
        tokens.tokenize_cleaned_text(cleaned_col),
        tokens.clean_and_tokenize("text"),
        tokens.tokenize_raw_text("text"),
    )
    for text, (cleaned_text, two_step_tokens, one_step_tokens, raw_text_tokens) in zip(
        values, results
    ):
        assert not re.search("[0-9]", cleaned_text)
        assert (
            two_step_tokens
            == one_step_tokens
            == strip_non_letters(cleaned_text.split(" "))
        )
        assert raw_text_tokens == strip_non_letters(text.lower().split())


@settings(max_examples=10, deadline=None, database=None)
@given(texts)
def test_optimized_normalization_matches_applying_every_regex(spark, values):
    reference_col = lower(
        cleaning.strip_link_marker(
            cleaning.strip_links(cleaning.strip_mentions("text"))
        )
    )
    links_split_by_mentions = [
        "bit.ly@ab/x",
        "bit@ab.ly/x",
        "ht@abRT @cd tp:x",
        "httpRT @ab:x",
    ]
    results = apply(
        spark,
        [*values, *links_split_by_mentions],
        cleaning.normalize_post_text("text"),
        reference_col,
    )
    assert all(actual == expected for actual, expected in results)


def test_squeeze_repeats_counts_code_points_and_preserves_line_feeds(spark):
    cases = {
        "sooooo goood!!!! aa": "soo good!! aa",
        "😀😀😀 aAa": "😀😀 aAa",
        "a\n\n\n\r\r\rb": "a\n\n\n\r\rb",
        "x" * 50_000: "xx",
    }
    squeezed_col = squeeze_repeats("text")
    assert apply(spark, cases, squeezed_col, squeeze_repeats(squeezed_col)) == [
        (expected, expected) for expected in cases.values()
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        (None, None),
        ("", []),
        ("x", ["x"]),
        ("a b a", ["a", "b", "a", "a_b", "b_a", "a_b_a"]),
    ],
)
def test_ngrams_are_ordered_by_length_then_position(spark, text, expected):
    words_df = make_df(spark, [(text,)], "text string").select(
        tokens.tokenize("text").alias("words")
    )
    assert words_df.select(tokens.build_ngrams("words")).first()[0] == expected


def test_annotate_terms_include_content_words_twice_and_stop_words_once(spark):
    lemmas_df = make_df(
        spark, [("votes", "vote"), ("counted", "count")], "form string, lemma string"
    )
    posts_df = make_df(spark, [("The votes counted",)], "full_text string")
    post = annotate(
        posts_df, Dictionary(lemmas_df, "form", "lemma"), load_english_stop_words(spark)
    ).first()
    assert (post.unigrams, post.text_length) == (["vote", "count"], 2)
    assert post.terms == [
        "vote",
        "count",
        "the",
        "vote",
        "count",
        "the_vote",
        "vote_count",
        "the_vote_count",
    ]


def test_concatenated_terms_match_written_arrays_for_null_empty_and_duplicate_posts(
    spark, tmp_path, output
):
    posts = [
        (None, "tax"),
        (1, None),
        (2, ""),
        (3, "the"),
        (4, "the votes"),
        (4, "the votes"),
        (5, "um"),
    ]
    tables_dir = write_tables(
        tmp_path,
        stored_posts=[stored_post(*post) for post in posts],
        lemmas=[("votes", "vote"), ("um", "")],
        stop_words=[("the",)],
        word_tags=[("the", "DT")],
    )
    result_rows = sorted_rows(annotate_posts(spark, tables_dir, output))
    assert result_rows == [
        (None, "tax", "tax", "NN", "tax tax", 1, 2),
        (1, None, None, None, None, None, None),
        (2, "", "", "", "", 0, 0),
        (3, "", "the", "DT", "the", 0, 1),
        *[(4, "vote", "the vote the_vote", "DT NN", "vote the vote the_vote", 1, 4)]
        * 2,
        (5, "", "", "NN", " ", 1, 2),
    ]
    written_df = Table(spark, f"{output}/annotated_posts").read()
    assert written_df.dtypes[1:] == [
        (name, "array<string>") for name in ("unigrams", "ngrams", "pos", "terms")
    ]
    assert [
        None if terms is None else " ".join(terms)
        for *_, terms in sorted_rows(written_df)
    ] == [row[4] for row in result_rows]


def test_add_id_prefix_preserves_precision(spark):
    assert (
        spark.range(1).select(add_id_prefix(lit(1300000000000000001))).first()[0]
        == "id_1300000000000000001"
    )


def test_timestamps_preserve_wall_clock_time_in_session_time_zone_dst_gap(spark):
    timestamps_df = make_df(
        spark, [("2024-03-10T02:30:59+02:00",)], "text string"
    ).select(parse_local_timestamp("text").alias("created_at"))
    created_at, epoch_minutes, week_start = timestamps_df.select(
        "created_at", to_epoch_minutes(), to_week_start()
    ).first()
    assert created_at == at("2024-03-10 02:30:59")
    assert epoch_minutes == (created_at - at("1970-01-01")).total_seconds() // 60
    assert week_start == at("2024-03-04").date()


def test_day_bounds_cover_day_before_run_date():
    assert get_day_bounds(at("2024-03-01").date()) == (
        at("2024-02-29").date(),
        at("2024-03-01").date(),
    )
