"""Iterative graph algorithms: PageRank over account mentions and label propagation over co-occurring hashtags.

Very active accounts and popular hashtags have a large share of all edges. To avoid join skew, their
edges are salted into shards and the vertex value is replicated to each shard.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lower, sort_array

from postlens.functions.tokens import hashtags, extract_mentions
from postlens.operators.grouping import aggregate_by, explode_non_null
from postlens.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    Lookup,
    explode_salts,
    assign_salt,
    salt_bucket_count,
)
from postlens.operators.layout import get_shuffle_partitions
from postlens.scratch import checkpoint, materialize

CHECKPOINT_INTERVAL = 5


def build_mention_edges(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build distinct edges from an author (``source``) to each other account they mention (``target``).

    A handle resolves to the account in its latest snapshot.
    """
    handle_owners = aggregate_by(
        snapshots,
        [lower("screen_name").alias("handle")],
        "max(struct(fetched_at, author_id)).author_id AS target",
    )
    mentions = explode_non_null(
        posts.filter("author_id IS NOT NULL"),
        ["author_id"],
        extract_mentions("full_text"),
        "handle",
    )
    pairs = mentions.selectExpr(
        "author_id AS source", "lower(handle) AS handle"
    ).distinct()
    edges = Lookup.computed(handle_owners).join(pairs, ["handle"])
    return edges.filter("source != target").select("source", "target").distinct()


def compute_pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    rows_per_shard: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute PageRank over distinct edges. The rank of dangling nodes is redistributed uniformly."""
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (author_id, incoming, outgoing)"
    )
    degrees = aggregate_by(
        endpoints, ["author_id"], "sum(incoming) AS n_in", "sum(outgoing) AS n_out"
    )
    accounts = materialize(
        degrees.withColumn("n_shards", salt_bucket_count("n_out", rows_per_shard))
    )
    n_accounts = max(accounts.count(), 1)
    # Cache the edges partitioned and sorted by the join key, so each iteration shuffles only one row per account.
    weighted_edges = _compute_edge_weights(edges, accounts, damping).repartition(
        get_shuffle_partitions(edges), "source", "shard"
    )
    weighted_edges = weighted_edges.sortWithinPartitions("source", "shard").persist()

    # An account's rank is the sum of its incoming contributions plus a uniform base rank.
    contributions = accounts.selectExpr("author_id", "n_shards", "0D AS received")
    base_rank = 1 / n_accounts
    try:
        for _ in range(iterations):
            rank = expr(f"received + {base_rank!r}D AS value")
            salted_ranks = contributions.select(
                expr("author_id AS source"),
                explode_salts("n_shards").alias("shard"),
                rank,
            )
            next_contributions = aggregate_by(
                weighted_edges.join(salted_ranks, ["source", "shard"]),
                ["author_id"],
                "max(n_shards) AS n_shards",
                "sum(share * value) AS received",
            )
            observation = Observation()
            contributions = checkpoint(
                next_contributions.observe(
                    observation, expr("coalesce(sum(received), 0) AS received")
                )
            )
            base_rank = (1 - observation.get["received"]) / n_accounts
    finally:
        weighted_edges.unpersist()
    ranked = accounts.join(contributions, "author_id")
    return ranked.selectExpr(
        "author_id", "n_in", "n_out", f"received + {base_rank!r}D AS influence"
    )


def _compute_edge_weights(
    edges: DataFrame, accounts: DataFrame, damping: float
) -> DataFrame:
    """Compute the fraction of the source's rank that each edge contributes to ``author_id``.

    Every account also gets a zero-weight self-loop, which preserves its row and shard count
    across iterations without an extra join.
    """
    sources = Lookup.stored(
        accounts.selectExpr("author_id AS source", "n_out", "n_shards")
    )
    outgoing = sources.join(edges, ["source"]).select(
        "source",
        assign_salt("target", "n_shards").alias("shard"),
        expr("target AS author_id"),
        expr(f"{damping}D / n_out AS share"),
    )
    self_loops = accounts.selectExpr(
        "author_id AS source", "0 AS shard", "author_id", "0D AS share", "n_shards"
    )
    return outgoing.unionByName(self_loops, allowMissingColumns=True)


def compute_hashtag_positivity(
    scored: DataFrame, iterations: int = 10, rows_per_shard: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Score hashtag positivity by label propagation between posts and their hashtags.

    Positive posts are clamped to 1 and negative posts to 0; neutral posts start at 0.5. Each iteration sets
    every hashtag to the mean of its posts, then every neutral post to the mean of its hashtags. Neutral
    posts with the same hashtags always have the same score, so they are grouped into one weighted set.
    """
    tagged = scored.filter("contains(full_text, '#')").withColumn(
        "hashtags", sort_array(hashtags("full_text"))
    )
    hashtag_sets = aggregate_by(
        tagged,
        ["hashtags"],
        "min(row_id) AS set_id",
        "count(*) AS n",
        "count_if(label = 'positive') AS n_positive",
        "count_if(label = 'neutral') AS n_neutral",
    )
    edges = materialize(
        explode_non_null(hashtag_sets, hashtag_sets.columns[1:], "hashtags", "hashtag")
    )
    totals = aggregate_by(
        edges,
        ["hashtag"],
        "sum(n) AS n_posts",
        "sum(n - n_neutral) AS n_polar",
        "sum(n_positive) AS fixed_total",
        "sum(n_positive + n_neutral / 2) / sum(n) AS positivity",
        "count_if(n_neutral > 0) AS n_sets",
    )
    tag_scores = materialize(
        totals.withColumn("n_shards", salt_bucket_count("n_sets", rows_per_shard))
    )
    memberships = (
        Lookup.stored(tag_scores)
        .join(edges.filter("n_neutral > 0"), ["hashtag"])
        .withColumn("shard", assign_salt("set_id", "n_shards"))
        .select(
            "set_id",
            "n_neutral",
            "hashtag",
            "shard",
            "n_shards",
            "fixed_total",
            "n_posts",
        )
    )
    propagated = _propagate_labels(
        tag_scores.filter("n_sets > 0"), materialize(memberships), iterations - 1
    )
    return tag_scores.join(
        propagated.selectExpr("hashtag", "positivity AS moved"), "hashtag", "left"
    ).selectExpr(
        "hashtag", "n_posts", "n_polar", "coalesce(moved, positivity) AS positivity"
    )


def _propagate_labels(
    tag_scores: DataFrame, memberships: DataFrame, iterations: int
) -> DataFrame:
    """Propagate scores from hashtags to their neutral sets and back. Set size is bounded by one post's hashtag count."""
    for iteration in range(1, iterations + 1):
        salted_scores = tag_scores.select(
            "hashtag", explode_salts("n_shards").alias("shard"), "positivity"
        )
        set_scores = memberships.join(salted_scores, ["hashtag", "shard"]).selectExpr(
            "*", "avg(positivity) OVER (PARTITION BY set_id) AS set_value"
        )
        mean_sql = "(max(fixed_total) + sum(n_neutral * set_value)) / max(n_posts)"
        tag_scores = aggregate_by(
            set_scores, ["hashtag", "n_shards"], f"{mean_sql} AS positivity"
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            tag_scores = materialize(tag_scores)
    return tag_scores
