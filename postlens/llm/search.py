"""Exact BM25 top-k search over a sharded inverted index.

Every shard is scored with corpus-wide statistics, so scores are comparable across shards and merging
their top-k results is exact. Queries are broadcast in batches of bounded size. Shards are searched in
rounds of increasing size, and each round uses the k-th best scores so far as its pruning thresholds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    desc,
    explode,
    inline,
    size,
)

from postlens.llm.batches import map_rows, share
from postlens.llm.index_shards import SHARD_SCHEMA, build_shards, read_shards
from postlens.llm.offsets import with_offsets
from postlens.llm.wand import Bm25Params, TopKResults, ShardSearcher
from postlens.llm.words import distinct, sizes_to_offsets, split_terms
from postlens.operators.ranking import top_k
from postlens.scratch import materialize
from postlens.sources.tables import empty_dataframe

POSTINGS_PER_SHARD = 2_000_000
TERMS_PER_BATCH = 1_000_000
WAVE_GROWTH_FACTOR = 8

_HIT_SCHEMA = "query_id bigint, doc_id bigint, score double"


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized index shards and corpus statistics: document frequency (``doc_count``) per ``term``, and totals."""

    shards: DataFrame
    doc_counts: DataFrame
    n_parts: int
    n_docs: int
    n_words: int


class _QueryBatch(NamedTuple):
    """Queries in CSR layout: ``terms[offsets[i]:offsets[i + 1]]`` holds the vocabulary indices of query ``i``."""

    ids: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray


def build_index(
    docs: DataFrame, shard_postings: int = POSTINGS_PER_SHARD
) -> InvertedIndex:
    """Index the lowercased words of each full text and materialize the index in the shared scratch directory.

    A null text is treated as an empty document. Duplicate rows are indexed as separate documents. Rows
    with a null id are skipped, because they could not be identified in the results.
    """
    valid_docs = docs.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    shards = materialize(
        valid_docs.mapInArrow(
            partial(build_shards, shard_postings=shard_postings), SHARD_SCHEMA
        )
    )
    shard_doc_counts = shards.select(
        inline(arrays_zip("terms", "doc_counts")).alias("term", "doc_count")
    )
    doc_counts = materialize(
        shard_doc_counts.groupBy("term").agg(F.sum("doc_count").alias("doc_count"))
    )
    totals = shards.agg(F.max("part") + 1, F.sum("n_docs"), F.sum("n_words")).first()
    return InvertedIndex(shards, doc_counts, *(total or 0 for total in totals))


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    batch_terms: int = TERMS_PER_BATCH,
) -> DataFrame:
    """Return the top ``k`` documents for each ``query_id`` and its full ``text``: ``query_id, rank, doc_id, score``.

    Each distinct query term counts once. Ties go to the smaller document id. Only documents that share a
    term with the query are hits, so a query that is null or has no words returns none. Queries with a null
    id are ignored, and a duplicate id is searched once, using its lexicographically greatest text. Each
    broadcast holds at most ``batch_terms`` terms plus those of one query.
    """

    def tokenize(texts: pa.Array) -> list[list[np.ndarray]]:
        return [
            [distinct(words.view(np.int64)) for words in split_terms(texts).hashes()]
        ]

    unique_queries = queries.groupBy(
        col("query_id").cast("bigint").alias("query_id")
    ).agg(F.max("text").alias("text"))
    tokenized = materialize(
        map_rows(
            unique_queries.filter("query_id IS NOT NULL"),
            ["text"],
            tokenize,
            "terms array<bigint>",
            ["query_id"],
        )
    )
    query_offsets = with_offsets(
        tokenized.withColumn("size", size("terms") + k), [], "query_id", "size"
    )
    batched = materialize(
        query_offsets.selectExpr(
            "query_id", "terms", f"offset div {batch_terms} AS batch"
        )
    )
    n_batches = (
        (batched.agg(F.max("batch") + 1).first()[0] or 0) if index.n_words else 0
    )

    bm25 = Bm25Params(k1, b, index.n_words / max(index.n_docs, 1))
    results = [
        _search_batch(
            index,
            _load_query_batch(index, batched.filter(f"batch = {batch_id}")),
            k,
            bm25,
        )
        for batch_id in range(n_batches)
    ]
    hits = reduce(
        DataFrame.unionByName,
        results,
        empty_dataframe(queries.sparkSession, f"{_HIT_SCHEMA}, rank int"),
    )
    return hits.select("query_id", "rank", "doc_id", "score")


def _load_query_batch(index: InvertedIndex, queries: DataFrame) -> _QueryBatch:
    """Collect one batch of queries to the driver, with the corpus-wide IDF of their terms."""
    table = queries.select("query_id", "terms").toArrow().sort_by("query_id")
    term_lists = table["terms"].combine_chunks()
    vocabulary, terms = np.unique(term_lists.flatten().to_numpy(), return_inverse=True)
    query_terms = broadcast(queries.select(explode("terms").alias("term")).distinct())
    term_stats = index.doc_counts.join(query_terms, "term", "left_semi").toArrow()
    doc_counts = np.zeros(len(vocabulary))
    doc_counts[vocabulary.searchsorted(term_stats["term"].to_numpy())] = term_stats[
        "doc_count"
    ].to_numpy()
    idf = np.log1p((index.n_docs - doc_counts + 0.5) / (doc_counts + 0.5))

    query_lengths = term_lists.value_lengths().to_numpy()
    terms_by_idf = terms[
        np.lexsort((idf[terms], np.arange(len(query_lengths)).repeat(query_lengths)))
    ].astype(np.int32)
    return _QueryBatch(
        table["query_id"].to_numpy(),
        terms_by_idf,
        sizes_to_offsets(query_lengths),
        vocabulary,
        idf,
    )


def _search_batch(
    index: InvertedIndex, batch: _QueryBatch, k: int, bm25: Bm25Params
) -> DataFrame:
    spark = index.shards.sparkSession
    broadcast_batch = share(spark, batch)
    top_hits = empty_dataframe(spark, f"{_HIT_SCHEMA}, rank int")
    thresholds = np.zeros(len(batch.ids))
    start = 0
    end = spark.sparkContext.defaultParallelism
    while start < index.n_parts:
        if start:
            kth_hits = top_hits.filter(f"rank = {k}").toArrow()
            thresholds[batch.ids.searchsorted(kth_hits["query_id"].to_numpy())] = (
                kth_hits["score"].to_numpy()
            )
        round_shards = index.shards.filter(f"part >= {start} AND part < {end}")
        hits = round_shards.mapInArrow(
            partial(
                _search_shards,
                queries=broadcast_batch,
                floors=thresholds,
                k=k,
                bm25=bm25,
            ),
            _HIT_SCHEMA,
        )
        top_hits = materialize(
            top_k(
                hits.unionByName(top_hits.drop("rank")),
                ["query_id"],
                [desc("score"), "doc_id"],
                k,
                "rank",
            )
        )
        start, end = end, end * WAVE_GROWTH_FACTOR
    broadcast_batch.destroy()
    return top_hits


def _search_shards(
    rows: Iterator[pa.RecordBatch],
    queries: Broadcast,
    floors: np.ndarray,
    k: int,
    bm25: Bm25Params,
) -> Iterator[pa.RecordBatch]:
    batch: _QueryBatch = queries.value
    results = [TopKResults(k, threshold) for threshold in floors]
    for shard in read_shards(rows):
        searcher = ShardSearcher(shard, batch.vocabulary, batch.idf, bm25)
        for terms, result in zip(np.split(batch.terms, batch.offsets[1:-1]), results):
            searcher.search(terms, result)
    if results:
        yield pa.record_batch(
            {
                "query_id": batch.ids.repeat(
                    [len(result.doc_ids) for result in results]
                ),
                "doc_id": np.concatenate([result.doc_ids for result in results]),
                "score": np.concatenate([result.scores for result in results]),
            }
        )
