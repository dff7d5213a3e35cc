"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from postlens.llm.components import connected_components
from postlens.llm.jaccard import find_cross_component_candidates
from postlens.llm.minhash import MinHashSettings, compute_signature
from postlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import EDGE_CASE_TEXTS, WORDS, documents
from tests.support import make_df, sorted_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(texts):
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]


def smallest_reached(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def edited(rng, words, n_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = rng.choice(WORDS)
    return words


@pytest.fixture(scope="module")
def corpus():
    """Build texts with near-threshold variants, chained edits, a shared passage, exact duplicates and a 0.75 Jaccard pair."""
    rng = random.Random(1)
    base = rng.choices(WORDS, k=90)
    passage = rng.choices(WORDS, k=60)
    chain = [rng.choices(WORDS, k=80)]
    for _ in range(30):
        chain.append(edited(rng, chain[-1], 2))
    variants = [edited(rng, base, rng.randint(1, 4)) for _ in range(150)]
    with_shared_passage = [
        passage + rng.choices(WORDS, k=rng.randint(5, 40)) for _ in range(150)
    ]
    texts = [
        " ".join(words)
        for words in [*variants, *chain, *with_shared_passage, *[chain[5]] * 150]
    ]
    texts += [
        "a b c d e f g",
        "A B C D E F G h",
        "p q r s t u",
        "p q r s t u v",
        "É x",
        "é x",
        "ONE",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_groups_match_brute_force(spark, corpus, monkeypatch, broadcast_rows):
    monkeypatch.setattr("postlens.operators.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("postlens.llm.jaccard.HOLDERS_PER_SHARD", 20)
    group_ids = smallest_reached(range(len(corpus)), brute_force_similar_pairs(corpus))
    expected = [
        (doc_id, len(shingles(text)), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, text in enumerate(corpus)
    ]
    assert (
        sorted_rows(near_duplicate_groups(documents(spark, corpus).repartition(5)))
        == expected
    )


def test_prefix_filter_prunes_candidates_without_false_negatives(spark, corpus):
    texts = sorted(set(filter(None, corpus)))
    docs = documents(spark, texts).selectExpr("*", "doc_id AS component_id")
    candidate_pairs = {
        tuple(sorted(row[:2]))
        for row in sorted_rows(find_cross_component_candidates(docs, MinHashSettings()))
    }
    assert (
        set(brute_force_similar_pairs(texts)) <= candidate_pairs
        and len(candidate_pairs) < len(texts) ** 2 / 20
    )


def test_signatures_estimate_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(0, 2**64, (200, 1000), np.uint64)
    estimates = [
        np.mean(compute_signature(row[:875], 128) == compute_signature(row[125:], 128))
        for row in hashes
    ]
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 1.15 * np.sqrt(0.75 * 0.25 / 128)


def test_connected_components_contracts_graph_to_fit_one_task(spark):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(900, n) for n in range(200, 300)]
        + [(500, 501), (501, 500)]
    )
    components = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), max_task_links=25
    )
    assert dict(sorted_rows(components.table)) == smallest_reached(
        {node for edge in edges for node in edge}, edges
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b", 7),
        (1, "a b", 7),
        (2, "A b", 7),
        (None, "a b", 7),
        (3, None, None),
        (4, None, 7),
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string, kept int")
    assert sorted_rows(drop_near_duplicates(docs)) == [
        (None, "a b", 7),
        (1, "a b", 7),
        (3, None, None),
        (4, None, 7),
    ]
