"""Exact ranks and row numbers for groups of any size. Every sort order passed in must break all ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct

from postlens.operators.grouping import aggregate_by
from postlens.operators.joins import Lookup, join_group_value
from postlens.operators.layout import range_partition_and_sort
from postlens.scratch import materialize

SortOrder = Sequence[Column | str]

# Maximum group size to rank in a single task, checked with a count beforehand.
MAX_WINDOW_ROWS = 100_000


def top_k(
    df: DataFrame, within: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Up to the window group limit threshold, Spark keeps only ``k`` rows per group in each task *before* the
    shuffle, so the window never receives a whole group. A larger ``k`` falls back to ``add_row_numbers``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    return (_top_k_by_window if k <= threshold else _top_k_by_range_sort)(
        df, within, order, k, rank_col
    )


def add_row_numbers(
    df: DataFrame,
    order: SortOrder,
    within: Sequence[str] = (),
    number_col: str = "row_number",
    start: int = 1,
    slice_col: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group, or across the whole table.

    Range partitioning balances the partitions regardless of group size. The sorted rows are materialized
    so that a task retry cannot change their positions. Output order is not guaranteed; set ``slice_col``
    to keep each row's partition ID, which ``range_partition_and_sort`` can use to restore the order.
    """
    positioned = range_partition_and_sort(df, *within, *order).selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _position",
    )
    numbered = apply_partition_offsets(
        materialize(positioned), "_position", ["_slice"], within, start
    )
    numbered = numbered.withColumnRenamed("_position", number_col)
    return (
        numbered.withColumnRenamed("_slice", slice_col)
        if slice_col
        else numbered.drop("_slice")
    )


def apply_partition_offsets(
    df: DataFrame,
    position_col: str,
    partition_cols: Sequence[str],
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Offset positions that are consecutive within each partition so they are consecutive across each group.

    The only window runs over one row per partition. ``df`` is read twice, so pass a materialized table.
    """
    keys = [*within, *partition_cols]
    partition_stats = aggregate_by(
        df, keys, f"min(`{position_col}`) AS _first", "count(*) AS _size"
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*within).orderBy(*partition_cols)
    )
    offset = cumulative_size + expr(f"{start} - _size - _first")
    offsets = partition_stats.select(
        struct(*keys).alias("_key"), offset.alias("_shift")
    )
    joined = Lookup.computed(offsets).join(
        df.withColumn("_key", struct(*keys)), ["_key"]
    )
    return joined.withColumn(position_col, expr(f"`{position_col}` + _shift")).drop(
        "_key", "_shift"
    )


def top_k_with_pruning(
    df: DataFrame,
    within: Sequence[str],
    order: SortOrder,
    level: Column,
    k: int,
    rank_col: str,
) -> DataFrame:
    """Compute ``top_k`` for a large ``k``, pruning rows that cannot qualify before sorting.

    ``level`` is a coarse, non-null value that is non-increasing along ``order``, such as the minute when
    sorting newest first. A histogram finds the cutoff level at which each group reaches ``k`` rows, and only
    rows at or above it are ranked. ``df`` is read several times, so pass a materialized table.
    """
    if df.groupBy(*within).count().filter(f"count > {MAX_WINDOW_ROWS}").isEmpty():
        return _top_k_by_window(df, within, order, k, rank_col)
    with_level = df.withColumn("_level", level)
    histogram = aggregate_by(with_level, [*within, "_level"], "count(*) AS n")
    n_prior = F.sum("n").over(
        Window.partitionBy(*within).orderBy(desc("_level"))
    ) - col("n")
    cutoffs = aggregate_by(
        histogram.withColumn("ahead", n_prior).filter(f"ahead < {k}"),
        within,
        "min(_level) AS _floor",
    )
    candidates = (
        join_group_value(with_level, cutoffs, within)
        .filter("_level >= _floor")
        .select(*df.columns)
    )
    return _top_k_by_range_sort(candidates, within, order, k, rank_col)


def _top_k_by_window(
    df: DataFrame, within: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
    return ranked.filter(f"`{rank_col}` <= {k}")


def _top_k_by_range_sort(
    df: DataFrame, within: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    ranked = add_row_numbers(df, order, within, rank_col).filter(f"`{rank_col}` <= {k}")
    return ranked.withColumn(rank_col, col(rank_col).cast("int"))
