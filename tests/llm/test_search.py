"""Test sharded BM25 search with WAND pruning against brute-force scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from postlens.llm.index_shards import read_shards
from postlens.llm.search import build_index, search
from postlens.llm.wand import Bm25Params, TopKResults, ShardSearcher
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words
from tests.support import make_df, sorted_rows


def brute_force_search(docs, queries, k):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    doc_term_counts = [(doc_id, Counter(tokenize(text))) for doc_id, text in docs]
    lengths = [counts.total() for _, counts in doc_term_counts]
    mean_length = sum(lengths) / len(docs)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    hits = []
    for query_id, text in sorted(queries):
        query_terms, scored_docs = set(tokenize(text)), []
        for (doc_id, counts), length in zip(doc_term_counts, lengths):
            length_norm = 1.2 * (0.25 + 0.75 * length / mean_length)
            if matched_terms := query_terms & counts.keys():
                scored_docs.append(
                    (
                        -math.fsum(
                            idf[t] * 2.2 * counts[t] / (counts[t] + length_norm)
                            for t in matched_terms
                        ),
                        doc_id,
                    )
                )
        for rank, (neg_score, doc_id) in enumerate(sorted(scored_docs)[:k], 1):
            hits.append((query_id, rank, doc_id, pytest.approx(-neg_score, abs=1e-5)))
    return hits


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randint(3, 90))) for _ in range(3000)]
    return [*EDGE_CASE_TEXTS, *texts, *[texts[0]] * 40]


@pytest.mark.parametrize(
    "parts, shard_postings, batch_terms", [(1, 10**6, 10**6), (40, 1500, 700)]
)
def test_search_matches_brute_force(spark, corpus, parts, shard_postings, batch_terms):
    queries = list(
        enumerate(
            [*corpus[:35], "unheardofword", " ".join(random_words(random.Random(2), 2))]
        )
    )
    index = build_index(documents(spark, corpus).repartition(parts), shard_postings)
    hits_df = search(
        index,
        make_df(spark, queries, "query_id bigint, text string"),
        k=7,
        batch_terms=batch_terms,
    )
    assert sorted_rows(hits_df) == brute_force_search(
        list(enumerate(corpus)), queries, 7
    )


def test_pruning_skips_most_documents(spark, corpus):
    index = build_index(documents(spark, corpus[len(EDGE_CASE_TEXTS) :]).repartition(1))
    (shard,) = read_shards(index.shards.toArrow().to_batches())
    idf = np.log1p((index.n_docs - shard.doc_counts + 0.5) / (shard.doc_counts + 0.5))
    searcher = ShardSearcher(
        shard, shard.terms, idf, Bm25Params(1.2, 0.75, index.n_words / index.n_docs)
    )
    searcher.search(np.argsort(-shard.doc_counts)[:400:10], TopKResults(5, 0.0))
    assert 5 <= searcher.n_scored < index.n_docs / 4


def test_handles_null_and_duplicate_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "c")]
    docs = make_df(spark, [*rows, (None, "a")], "doc_id int, text string").selectExpr(
        "*", "0 AS score"
    )
    queries = make_df(
        spark,
        [(5, "a", 0), (5, "a", 0), (None, "c", 0)],
        "query_id int, text string, rank int",
    )
    assert sorted_rows(search(build_index(docs), queries)) == brute_force_search(
        rows, [(5, "a")], 10
    )


@pytest.mark.parametrize(
    "texts, asked", [([], ["a"]), ([None, ""], ["a"]), (["a"], []), (["a"], [None])]
)
def test_empty_corpus_or_queries_return_no_hits(spark, texts, asked):
    hits_df = search(
        build_index(documents(spark, texts)),
        documents(spark, asked).toDF("query_id", "text"),
    )
    assert (
        hits_df.columns == ["query_id", "rank", "doc_id", "score"] and hits_df.isEmpty()
    )
