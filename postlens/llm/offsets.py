"""Running totals in a deterministic pseudo-random order, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from postlens.operators.joins import Lookup
from postlens.operators.layout import get_shuffle_partitions

BUCKETS_PER_PARTITION = 4


def with_offsets(
    df: DataFrame, group_cols: Sequence[str], id_col: str, size_col: str, seed: int = 0
) -> DataFrame:
    """Add ``offset``: the total size of the preceding rows in the group, ordered by hashed id.

    The leading bits of the hash split each group into even buckets, so no task processes a whole group.
    The order does not depend on the number of buckets. The ``group_cols`` columns must not contain nulls.
    """
    bucket_bits = (BUCKETS_PER_PARTITION * get_shuffle_partitions(df)).bit_length()
    bucket_keys = [*group_cols, "_slice"]
    bucketed = df.withColumn("_hash", xxhash64(id_col, lit(seed)))
    bucketed = bucketed.withColumn("_slice", shiftright("_hash", 64 - bucket_bits))

    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum(size_col).alias("_total"))
    start_offset = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - col("_total")
    bucket_offsets = Lookup.computed(
        bucket_totals.select(*bucket_keys, start_offset.alias("_start"))
    )

    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("_hash", id_col, size_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("_start") + F.sum(size_col).over(running_window) - col(size_col)
    return (
        bucket_offsets.join(bucketed, bucket_keys)
        .withColumn("offset", offset)
        .drop("_hash", "_slice", "_start")
    )
