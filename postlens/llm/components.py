"""Connected components over an edge list of document ids."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, least, lit, struct, xxhash64

from postlens.operators.joins import Lookup

MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges_df: DataFrame, max_task_links: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> Lookup:
    """Map each ``doc_id`` in columns ``a`` and ``b`` to a ``component_id``, the smallest id in its component.

    Each round contracts every node into its minimum-hash neighbor, which shrinks both path and star graphs
    by a constant factor. Once at most ``max_task_links`` edges remain, union-find runs in a single task.
    """
    edges = Lookup.computed(edges_df.select("a", "b"))
    if edges.n_rows <= max_task_links:
        return Lookup.computed(
            edges.table.coalesce(1).mapInArrow(
                _union_find, "doc_id bigint, component_id bigint"
            )
        )

    min_endpoint = least(
        *(
            struct(xxhash64(col, lit(seed)).alias("hash"), F.col(col).alias("id"))
            for col in "ab"
        )
    )
    endpoints_df = edges.table.select(
        explode(array("a", "b")).alias("doc_id"), min_endpoint.alias("first")
    )
    parents = Lookup.computed(
        endpoints_df.groupBy("doc_id").agg(F.min("first")["id"].alias("component_id"))
    )
    contracted_df = with_component_id(
        with_component_id(edges.table, parents, "a", "a"), parents, "b", "b"
    )
    components = connected_components(
        contracted_df.filter("a != b").distinct(), max_task_links, seed + 1
    )

    labeled_df = with_component_id(
        parents.table.toDF("doc_id", "label"), components, "label", "label"
    )
    min_ids = Lookup.computed(
        labeled_df.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    return Lookup.computed(
        min_ids.join(labeled_df, ["label"]).select("doc_id", "component_id")
    )


def with_component_id(
    df: DataFrame, components: Lookup, id_col: str, component_col: str = "component_id"
) -> DataFrame:
    """Set ``component_col`` to the component of each row's ``id_col``. An id with no edges is its own component."""
    joined_df = components.renamed(id_col, "_component").join(df, [id_col], "left")
    return joined_df.withColumn(component_col, coalesce("_component", id_col)).drop(
        "_component"
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    nodes = list(parents)
    columns = [pa.array(nodes, pa.int64()), pa.array(map(find_root, nodes), pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "component_id"])
