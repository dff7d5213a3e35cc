"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

No step enumerates all pairs in a bucket, so duplicate groups can be arbitrarily large:

1. Documents with identical shingle sets are collapsed into the one with the smallest id.
2. The members of each LSH bucket are compared with a single leader, which connects nearly all groups.
3. Where a bucket still spans several groups, an exact filter finds the few remaining candidate pairs.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
    when,
)

from postlens.llm.batches import ID_COLUMNS, map_rows
from postlens.llm.components import connected_components, with_component_id
from postlens.llm.jaccard import verify_candidate_pairs, find_cross_component_candidates
from postlens.llm.minhash import SKETCH_SCHEMA, MinHashSettings, sketch
from postlens.operators.joins import MAX_BROADCAST_ROWS, Lookup
from postlens.scratch import materialize

# DuckDB reference query for the default settings. It compares every pair of documents that share a shingle.
DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each row.

    A text that is null or has no words has no shingles and matches nothing. A row with a null id matches
    nothing and is kept. Duplicate rows produce duplicate results. An id with several texts is compared
    using the lexicographically greatest one.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = _with_canonical_id(
        materialize(
            map_rows(
                docs,
                ["text"],
                partial(sketch, settings=settings),
                SKETCH_SCHEMA,
                ID_COLUMNS,
            )
        )
    )
    members = _get_bucket_members(
        sketches.filter("n_shingles > 0 AND doc_id = first_copy")
    )
    texts = materialize(_get_member_texts(docs, members))

    non_leaders = members.filter("doc_id != leader")
    size_cols = ("n_shingles", "leader_shingles")
    size_filtered = non_leaders.filter(
        100 * least(*size_cols) >= settings.percent * greatest(*size_cols)
    )
    leader_pairs = size_filtered.selectExpr(
        "leader AS a", "doc_id AS b", "n_shingles + leader_shingles AS work"
    )
    components = connected_components(
        verify_candidate_pairs(leader_pairs, texts, settings)
    )

    candidate_docs = _find_cross_component_docs(
        with_component_id(non_leaders, components, "doc_id")
    ).join(texts, "doc_id")
    extra_edges = verify_candidate_pairs(
        find_cross_component_candidates(candidate_docs, settings), texts, settings
    )
    components = connected_components(
        components.table.toDF("a", "b").unionByName(extra_edges)
    )

    labelled = with_component_id(
        sketches.select("doc_id", "n_shingles", "first_copy"), components, "first_copy"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Repeated rows are deduplicated."""
    duplicate_ids = (
        near_duplicate_groups(docs, settings).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).dropDuplicates(["doc_id", "text"])


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add ``first_copy``, the smallest id among documents with the same shingle set."""
    by_set_key = sketches.filter("n_shingles > 0").groupBy("set_key")
    duplicate_sets = (
        by_set_key.agg(F.min("doc_id").alias("first_copy"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = Lookup.computed(duplicate_sets).join(sketches, ["set_key"], "left")
    return joined.withColumn(
        "first_copy", when(col("doc_id").isNotNull(), least("first_copy", "doc_id"))
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of every bucket with at least two documents, each with its bucket's ``leader``.

    The leader is the member with the largest total size of shared buckets across all bands, as it is the
    most likely to be similar to the others.
    """
    exploded = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    collisions = Lookup.computed(
        exploded.groupBy("bucket").count().filter("count > 1")
    ).join(exploded, ["bucket"])
    members = materialize(
        collisions.withColumn(
            "company", F.sum("count").over(Window.partitionBy("doc_id"))
        ).drop("count")
    )
    top_members = members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id", "n_shingles")).alias("best")
    )
    leaders = top_members.selectExpr(
        "bucket", "best.doc_id AS leader", "best.n_shingles AS leader_shingles"
    )
    return Lookup.computed(leaders).join(members, ["bucket"])


def _get_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one text per member. If there are few member ids, broadcast them to avoid shuffling the other texts."""
    id_lookup = Lookup.computed(members.select("doc_id").distinct())
    member_ids = (
        broadcast(id_lookup.table)
        if id_lookup.n_rows <= MAX_BROADCAST_ROWS
        else id_lookup.table
    )
    return (
        docs.join(member_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )


def _find_cross_component_docs(members: DataFrame) -> DataFrame:
    """Return the documents that share a bucket with a document from another component."""
    spans_components = F.min("component_id") != F.max("component_id")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(spans_components.alias("divided"))
        .filter("divided")
        .select("bucket")
    )
    return (
        Lookup.computed(mixed_buckets)
        .join(members, ["bucket"])
        .select("doc_id", "component_id")
        .distinct()
    )
