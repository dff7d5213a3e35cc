"""Element-wise dictionary lookups on word array columns."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, get, lit, pmod, transform
from pyspark.sql.types import ArrayType, MapType, StringType

from postlens.operators.grouping import aggregate_by
from postlens.operators.joins import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, Lookup
from postlens.scratch import materialize

MAX_INLINE_ENTRIES = MAX_BROADCAST_ROWS
MAX_INLINE_BYTES = MAX_BROADCAST_BYTES
ENTRIES_PER_SLOT = 4


class Dictionary:
    """A word-to-value lookup table. Duplicate entries for a word must have the same value.

    A table within the broadcast limits is inlined in the query plan as a literal, so lookups need no shuffle.
    Larger tables fall back to a join. Both strategies return the same result.
    """

    def __init__(
        self,
        table: DataFrame,
        word_col: str,
        value: Column | str,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        self._entries = table.select(word_col, value).toDF("word", "value")
        self._value_type = self._entries.schema["value"].dataType
        self._slots = self._inline(max_inline_entries)

    @classmethod
    def of_words(cls, table: DataFrame, word_col: str = "word") -> "Dictionary":
        """Build a membership dictionary from a word list, such as stop words."""
        return cls(table, word_col, lit(True))

    def look_up(self, df: DataFrame, words_col: str, values_col: str) -> DataFrame:
        """Add an array column with the value of each word in ``words_col``, or null for missing words."""
        if self._slots is None:
            return self._join(df, words_col, values_col)
        buckets, n_buckets = self._slots
        values = transform(
            words_col, lambda word: get(buckets, pmod(F.hash(word), n_buckets))[word]
        )
        return df.withColumn(values_col, values)

    def _inline(self, max_entries: int) -> tuple[Column, int] | None:
        """Build a literal array of hash buckets, since Spark map lookups are linear scans. Return None if too large."""
        entries = (
            self._entries.selectExpr("hash(word)", "word", "value")
            .limit(max_entries + 1)
            .toArrow()
        )
        if entries.num_rows > max_entries or entries.nbytes > MAX_INLINE_BYTES:
            return None
        buckets = [{} for _ in range(entries.num_rows // ENTRIES_PER_SLOT + 1)]
        for word_hash, word, value in zip(*entries.to_pydict().values()):
            buckets[word_hash % len(buckets)][word] = value
        schema = ArrayType(MapType(StringType(), self._value_type))
        return from_json(lit(json.dumps(buckets)), schema.simpleString()), len(buckets)

    def _join(self, df: DataFrame, words_col: str, values_col: str) -> DataFrame:
        """Look up words with a join, deduplicating the word arrays first so that repeated texts are resolved once."""
        hashed = materialize(
            df.selectExpr("*", f"unhex(sha2(to_json(`{words_col}`), 256)) AS _list")
        )
        distinct_arrays = hashed.select("_list", words_col).distinct()
        words = distinct_arrays.selectExpr(
            "_list", f"posexplode(`{words_col}`) AS (position, word)"
        )
        value_arrays = aggregate_by(
            Lookup.computed(self._entries.distinct()).join(words, ["word"], "left"),
            ["_list"],
            "sort_array(collect_list(struct(position, value))).value AS _values",
        )
        joined = Lookup.computed(value_arrays).join(hashed, ["_list"], "left")
        values = expr(f"IF(array_size(`{words_col}`) = 0, array(), _values)")
        return joined.withColumn(values_col, values).drop("_list", "_values")
