"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from postlens.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT_BUCKET = 50_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with roughly one row per key, for joining to arbitrarily skewed data.

    The table is broadcast if its measured size is within the broadcast limits. Otherwise the join is salted.
    """

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def stored(cls, table: DataFrame) -> "Lookup":
        """Create a lookup from a table that is cheap to re-read, measuring its size."""
        return cls(table, *table.select(*_size(table)).collect()[0])

    @classmethod
    def computed(cls, df: DataFrame) -> "Lookup":
        """Create a lookup by materializing a DataFrame and measuring its size in a single pass."""
        observation = Observation()
        materialized = materialize(df.observe(observation, *_size(df)))
        return cls(materialized, **observation.get)

    def renamed(self, *names: str) -> "Lookup":
        """Return a copy with renamed columns, so the table can be joined more than once."""
        return replace(self, table=self.table.toDF(*names))

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Add the lookup columns to ``df`` using an ``inner`` or ``left`` join."""
        if self.n_rows <= MAX_BROADCAST_ROWS and self.n_bytes <= MAX_BROADCAST_BYTES:
            return df.join(broadcast(self.table), list(keys), how)
        # Salt by partition ID so that a hot key keeps its existing distribution. Each lookup row is
        # replicated only for the salts that actually occur with its key.
        salted = materialize(df.withColumn("_salt", spark_partition_id()))
        salted_lookup = (
            salted.select(*keys, "_salt").distinct().join(self.table, list(keys))
        )
        return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_group_value(
    df: DataFrame, values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each group's single value from ``values`` to its rows. With no keys, all rows form one group."""
    if not keys:
        return df.withColumn(values.columns[0], values.scalar())
    return Lookup.computed(values).join(df, keys)


def _size(df: DataFrame) -> list[Column]:
    row_bytes = " + ".join(_estimated_size_sql(name, kind) for name, kind in df.dtypes)
    return [
        expr("count(*) AS n_rows"),
        expr(f"coalesce(sum({row_bytes}), 0) AS n_bytes"),
    ]


def _estimated_size_sql(name: str, kind: str) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if kind.startswith(("string", "binary", "array", "map", "struct")):
        return f"16 + coalesce(octet_length(string(`{name}`)), 0)"
    return "8"


def salt_bucket_count(
    row_count_col: str, rows_per_shard: int = ROWS_PER_SALT_BUCKET
) -> Column:
    """Return the number of salt buckets for a key given its row count. Only hot keys get more than one."""
    return expr(f"int(greatest(ceil(`{row_count_col}` / {rows_per_shard}), 1))")


def assign_salt(hash_col: str, bucket_count_col: str) -> Column:
    """Return the salt for a row on the many side of a join by hashing a column that varies within its key."""
    return expr(f"int(pmod(xxhash64(`{hash_col}`), `{bucket_count_col}`))")


def explode_salts(bucket_count_col: str) -> Column:
    """Replicate a row on the one side of a join for each salt bucket of its key."""
    return expr(f"explode(sequence(0, `{bucket_count_col}` - 1))")
