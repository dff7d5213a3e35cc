"""Exact Jaccard verification on full shingle sets, and a lossless prefix filter for pruning candidate pairs."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from postlens.llm.batches import map_rows, slice_batches
from postlens.llm.minhash import MinHashSettings, compute_shingle_sets
from postlens.llm.words import find_sorted
from postlens.operators.joins import (
    Lookup,
    explode_salts,
    assign_salt,
    salt_bucket_count,
)
from postlens.operators.layout import get_shuffle_partitions
from postlens.scratch import materialize

SHINGLES_PER_TILE = 8_000_000
HOLDERS_PER_SHARD = 200


def verify_candidate_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the pairs ``a, b`` whose full shingle sets meet the Jaccard threshold.

    The input column ``work`` is the combined size of the two sets. Pairs are hash-partitioned into tiles
    by ``b``, so a skewed ``a`` with many candidates is spread across all tiles. Each text is shuffled once
    per tile that needs it, not once per pair.
    """
    observation = Observation()
    pairs_df = materialize(
        pairs_df.select("a", "b", "work")
        .distinct()
        .observe(observation, F.sum("work").alias("work"))
    )
    n_tiles = max(
        4 * get_shuffle_partitions(pairs_df),
        math.ceil((observation.get["work"] or 0) / SHINGLES_PER_TILE),
    )
    tiled_df = pairs_df.withColumn("tile", pmod(xxhash64("b"), lit(n_tiles)))

    tile_texts_df = (
        tiled_df.selectExpr("tile", "stack(2, true, a, false, b) AS (held, doc_id)")
        .distinct()
        .join(texts_df, "doc_id")
    )
    comparisons_df = tiled_df.selectExpr(
        "tile", "false AS held", "b AS doc_id", "a AS partner"
    )
    tile_rows_df = tile_texts_df.unionByName(
        comparisons_df, allowMissingColumns=True
    ).repartition("tile")
    tile_rows_df = tile_rows_df.sortWithinPartitions(
        "tile", desc("held"), "doc_id", asc_nulls_first("partner")
    )
    return tile_rows_df.mapInArrow(
        partial(_verify_tiles, settings=settings), "a bigint, b bigint"
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in each tile that meet the Jaccard threshold.

    Rows in a tile must be sorted: first the build-side (``held``) texts to keep in memory, then each
    probe-side text followed by the ``partner`` ids to compare it with.
    """
    current_tile = None
    build_sets = {}
    probe_set = None
    for batch in slice_batches(batches, ["text"]):
        matches = {"a": [], "b": []}
        keys = (
            batch[name].to_pylist() for name in ("tile", "held", "doc_id", "partner")
        )
        for tile, is_build_side, doc_id, partner_id, shingles in zip(
            *keys, compute_shingle_sets(batch["text"], settings.shingle_words)
        ):
            if tile != current_tile:
                current_tile, build_sets = tile, {}
            if is_build_side:
                build_sets[doc_id] = shingles
            elif partner_id is None:
                probe_set = shingles
            elif _meets_jaccard_threshold(
                build_sets[partner_id], probe_set, settings.percent
            ):
                matches["a"].append(partner_id)
                matches["b"].append(doc_id)
        yield pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in matches.items()}
        )


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold_percent: int
) -> bool:
    n_common = len(find_sorted(left, right)[1])
    return 100 * n_common >= threshold_percent * (len(left) + len(right) - n_common)


def find_cross_component_candidates(
    docs_df: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return candidate pairs ``a, b, work`` covering every match between documents of different ``component_id``.

    This is a positional prefix filter (Xiao et al., 2008). Two matching sets are joined on their rarest shared
    shingle, and from that position each must have enough shingles left to reach the required overlap.
    Boilerplate shared by many documents sorts last in each of them, so it generates no candidate pairs.
    """
    threshold_percent = settings.percent
    prefix_df = materialize(_build_prefix_index(docs_df, settings))
    component_stats_df = prefix_df.groupBy("shingle", "component_id").agg(
        count("*").alias("n"), F.min("size").alias("size")
    )
    shingle_stats_df = component_stats_df.groupBy("shingle").agg(
        F.max(struct("n", "component_id"))["component_id"].alias("largest_component"),
        count("*").alias("n_components"),
        F.sum("n").alias("n_holders"),
        F.min("size").alias("least_size"),
    )
    shingle_stats_df = shingle_stats_df.filter("n_components > 1").withColumn(
        "shards", salt_bucket_count("n_holders", HOLDERS_PER_SHARD)
    )

    def can_meet_threshold(
        max_overlap: Column, size_col: str, other_size_col: str
    ) -> Column:
        return (100 + threshold_percent) * max_overlap >= threshold_percent * (
            col(size_col) + col(other_size_col)
        )

    postings_df = (
        Lookup.computed(shingle_stats_df)
        .join(prefix_df, ["shingle"])
        .filter(can_meet_threshold(col("room"), "size", "least_size"))
    )
    non_largest_df = postings_df.filter("component_id != largest_component").withColumn(
        "shard", explode_salts("shards")
    )
    postings_df = postings_df.withColumn("shard", assign_salt("doc_id", "shards"))
    return (
        non_largest_df.alias("x")
        .join(postings_df.alias("y"), ["shingle", "shard"])
        .filter(
            "y.component_id = y.largest_component OR x.component_id < y.component_id"
        )
        .filter(can_meet_threshold(least("x.room", "y.room"), "x.size", "y.size"))
        .selectExpr("x.doc_id AS a", "y.doc_id AS b", "x.size + y.size AS work")
    )


def _build_prefix_index(docs_df: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each document's prefix: the shingles that could be its rarest overlap with a match in another component.

    ``room`` is an upper bound on that overlap: the number of the document's shingles that also occur in
    another component and are at least as frequent as this one.
    """

    def kernel(texts: pa.Array) -> tuple[list, list]:
        shingle_sets = compute_shingle_sets(texts, settings.shingle_words)
        return [len(shingles) for shingles in shingle_sets], [
            shingles.view(np.int64) for shingles in shingle_sets
        ]

    key_cols = ["doc_id", "component_id"]
    shingle_sets_df = materialize(
        map_rows(
            docs_df, ["text"], kernel, "size bigint, shingles array<bigint>", key_cols
        )
    )
    postings_df = shingle_sets_df.select(
        *key_cols, "size", explode("shingles").alias("shingle")
    )
    spans_components = F.min("component_id") != F.max("component_id")
    doc_freqs_df = postings_df.groupBy("shingle").agg(
        count("*").alias("n_holders"), spans_components.alias("shared")
    )
    shared_df = Lookup.computed(doc_freqs_df.filter("shared").drop("shared")).join(
        postings_df, ["shingle"]
    )
    max_overlap = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("n_holders"), "shingle")
    )
    ranked_df = shared_df.select(
        "shingle", *key_cols, "size", max_overlap.cast("bigint").alias("room")
    )
    return ranked_df.filter(f"100 * room >= {settings.percent} * size")
