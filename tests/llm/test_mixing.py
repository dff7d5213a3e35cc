"""Test that source mixing keeps every source within one block of its target proportion."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from postlens.llm.mixing import (
    MixSettings,
    mix_sources,
    build_pfair_cycle,
    schedule_sources,
    weights_to_slot_counts,
)
from tests.llm.support import collect_sorted_by_id
from tests.support import make_df


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (doc_id, source, doc_id % 7 or None) for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, rows, "doc_id bigint, source string, slot int")


def max_lag(source_order, weights):
    counts, lag = Counter(), 0
    for elapsed, source in enumerate(source_order, 1):
        counts[source] += 1
        lag = max(
            lag,
            *(abs(weight * elapsed - counts[name]) for name, weight in weights.items()),
        )
    return lag


def take_until_exhausted(rows, source):
    return rows[
        : max(index for index, row in enumerate(rows) if row["source"] == source) + 1
    ]


def count_by_source(rows):
    return Counter(row["source"] for row in rows)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_cycle_keeps_lag_below_one_block(slot_counts):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(build_pfair_cycle(slot_counts))
        for slot in slots
    }
    weights = {
        source: Fraction(count, sum(slot_counts))
        for source, count in enumerate(slot_counts)
    }
    assert (
        max_lag([source_by_slot[slot] for slot in range(sum(slot_counts))] * 2, weights)
        < 1
    )


def test_converts_weights_to_integer_slot_counts():
    assert weights_to_slot_counts([0.5, 0.3, 0.2]) == [
        5,
        3,
        2,
    ] and weights_to_slot_counts([7, 7, 7]) == [1, 1, 1]
    assert weights_to_slot_counts([1, 1e-12]) == [100_000, 1]


def test_schedule_respects_windows_and_fills_every_slot_until_a_source_is_exhausted(
    spark,
):
    docs = make_corpus(spark, {"web": 900, "books": 90, None: 200, "spam": 5})
    weights = {"web": Fraction(1, 2), "books": Fraction(3, 10), None: Fraction(1, 5)}
    mix_settings = MixSettings(weights | {"absent": 1.0}, block_size=3)
    rows = collect_sorted_by_id(schedule_sources(docs, mix_settings))
    assert (
        rows
        == collect_sorted_by_id(schedule_sources(docs.repartition(9), mix_settings))
        and len(rows) == 1195
    )
    assert {
        (row["slot"], row["in_mix"]) for row in rows if row["source"] == "spam"
    } == {(None, False)}

    scheduled = sorted(
        (row for row in rows if row["source"] != "spam"),
        key=lambda row: (row["slot"], row["place"]),
    )
    assert len({(row["slot"], row["place"]) for row in scheduled}) == len(scheduled)
    assert all(
        row["release_slot"] <= row["slot"] < row["deadline_slot"] for row in scheduled
    )
    assert all(row["in_mix"] for row in scheduled)
    source_by_slot = {
        row["slot"]: row["source"] for row in take_until_exhausted(scheduled, "books")
    }
    assert (
        list(source_by_slot) == list(range(len(source_by_slot)))
        and Counter(source_by_slot.values())["books"] == 30
    )
    assert max_lag(source_by_slot.values(), weights) < 1

    mixed_df = mix_sources(docs, mix_settings)
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row["doc_id"] for row in scheduled if row["in_mix"]
    ]


def test_default_weights_downweight_large_source_and_handle_tiny_source(spark):
    docs = make_corpus(spark, {"web": 40_000, "books": 10_000, "stray": 1})
    mixed_rows = mix_sources(docs).collect()
    assert count_by_source(take_until_exhausted(mixed_rows, "books")) == {
        "web": pytest.approx(20_000, abs=24),
        "books": 10_000,
        "stray": 1,
    }
    assert len(mixed_rows) == 50_001


@pytest.mark.parametrize(
    "small", [{"stray": 10}, {f"blog{i}": 1 + i % 5 for i in range(300)}]
)
def test_exhausted_small_sources_redistribute_weight_without_truncating_mix(
    spark, small
):
    sizes = {"web": 40_000, "books": 10_000} | small
    docs = make_corpus(spark, sizes)
    full_mix = mix_sources(docs).collect()
    assert count_by_source(full_mix) == sizes

    budgeted_mix = mix_sources(docs, MixSettings(budget=24_000)).collect()
    assert (
        24_000 <= len(budgeted_mix) < 24_008
        and budgeted_mix == full_mix[: len(budgeted_mix)]
    )
    expected_books = (len(budgeted_mix) - sum(small.values())) / 3
    assert (
        count_by_source(budgeted_mix)
        == {
            "web": pytest.approx(2 * expected_books, abs=8),
            "books": pytest.approx(expected_books, abs=8),
        }
        | small
    )


@pytest.mark.parametrize(
    "budget, length", [(0, 0), (1, 1), (95, 95), (100, 100), (1000, 100)]
)
def test_budget_limits_output_row_count(spark, budget, length):
    docs = make_corpus(spark, {"web": 90, "stray": 10})
    assert mix_sources(docs, MixSettings(block_size=1, budget=budget)).count() == length


def test_blocks_can_be_measured_by_size_column(spark):
    docs = make_corpus(spark, {"a": 700, "b": 700}).selectExpr(
        "doc_id", "source", "if(source = 'a', slot, 1) AS n"
    )
    mixed_rows = mix_sources(
        docs, MixSettings({"a": 1, "b": 1}, size=col("n"), block_size=20)
    ).collect()
    size_by_source = {
        name: sum(
            row.n or 0
            for row in take_until_exhausted(mixed_rows, "b")
            if row.source == name
        )
        for name in "ab"
    }
    assert (
        size_by_source == {"a": pytest.approx(700, abs=26), "b": 700}
        and len(mixed_rows) == 1400
    )


def test_raises_on_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr("postlens.llm.mixing.MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        schedule_sources(make_corpus(spark, dict.fromkeys("abc", 1)))
