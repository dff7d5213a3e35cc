"""Skew-tolerant helpers for aggregating and exploding rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import explode_outer, expr, lit, max_by, struct


def aggregate_by(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: Column | str
) -> DataFrame:
    """Run ``groupBy(...).agg(...)``, accepting aggregates as columns or SQL expressions."""
    return df.groupBy(*keys).agg(
        *[expr(agg) if isinstance(agg, str) else agg for agg in aggregates]
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Column | str, *aggregates: Column | str
) -> DataFrame:
    """Return the latest record per key according to ``order``, along with any additional aggregates.

    Using an aggregation deduplicates each key map-side, before the shuffle. An additional aggregate
    with the same name as an existing column replaces that column.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = aggregate_by(
        df, keys, max_by(struct(*value_cols), order).alias("_latest"), *aggregates
    )
    agg_cols = grouped.columns[len(keys) + 1 :]
    columns = [
        name if name in agg_cols else f"_latest.`{name}`"
        for name in dict.fromkeys([*value_cols, *agg_cols])
    ]
    return grouped.select(*keys, *columns)


def explode_non_null(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    array_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Return one row for each non-null element of an array.

    With a plain ``explode``, the optimizer can infer a non-empty filter that evaluates the array a
    second time, doubling the cost of text processing. ``explode_outer`` avoids this.
    """
    return df.select(*keep_cols, explode_outer(array_col).alias(output_col)).filter(
        f"`{output_col}` IS NOT NULL"
    )


def with_running_aggregates(
    df: DataFrame,
    within: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    totals: Mapping[str, Callable[[str], Column]],
    include_current: bool = True,
) -> DataFrame:
    """Replace columns with their running ``sum``, ``min`` or ``max`` without shuffling a whole group to one task.

    ``bucket`` splits each group into consecutive ranges of ``order``, for example by minute. Each bucket
    is a separate window partition, seeded with one extra row holding the aggregate of all preceding
    buckets. ``df`` is read twice, so pass a stored or materialized table.
    """
    bucketed = df.withColumns({"_bucket": bucket, "_is_own": lit(True)})
    prior_buckets_window = (
        Window.partitionBy(*within)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        aggregate_by(
            bucketed,
            [*within, "_bucket"],
            *[agg_fn(name).alias(name) for name, agg_fn in totals.items()],
        )
        .withColumns(
            {
                name: agg_fn(name).over(prior_buckets_window)
                for name, agg_fn in totals.items()
            }
        )
        .dropna("all", subset=list(totals))
        .withColumn("_is_own", lit(False))
    )
    running_window = (
        Window.partitionBy(*within, "_bucket")
        .orderBy("_is_own", *order)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in totals.items()}
        )
        .filter("_is_own")
        .drop("_bucket", "_is_own")
    )
