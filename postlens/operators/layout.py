"""Helpers for distributing rows evenly across partitions."""

from pyspark.sql import Column, DataFrame

# By default, Spark does not create file splits smaller than this.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def repartition_if_small(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition a stored table for text processing if it is too small to use every core.

    Larger tables are returned unchanged, so this never shuffles much data.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(table._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if size_bytes >= num_cores * SMALLEST_SPLIT_BYTES:
        return table
    return table.repartition(num_cores, *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing this number explicitly stops adaptive query execution from coalescing partitions by byte size,
    which matters when the cost depends on row counts or on the resulting output files.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_partition_and_sort(
    df: DataFrame, *order: Column | str, slice_col: str | None = None
) -> DataFrame:
    """Range-partition and sort rows. A unique last sort column keeps partitions balanced regardless of skew.

    When ordered by a table's partition columns, a low-volume day yields one file and a high-volume day many.

    Spark evaluates ``df`` an extra time to sample the range boundaries. To skip that pass, set ``slice_col``
    to a column of partition IDs from an earlier sort with the same order and number of partitions.
    """
    n_parts = get_shuffle_partitions(df)
    partitioned = (
        df.repartitionById(n_parts, slice_col)
        if slice_col
        else df.repartitionByRange(n_parts, *order)
    )
    return partitioned.sortWithinPartitions(*order)
