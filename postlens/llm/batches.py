"""Utilities for applying Python functions to a DataFrame in size-bounded Arrow batches, without a shuffle."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ID_COLUMNS = ("doc_id",)
MAX_SLICE_BYTES = 1 << 20

Kernel = Callable[..., Sequence]


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots and backticks are safe."""
    return col("`" + name.replace("`", "``") + "`")


def get_passthrough_columns(
    keep: Sequence[str], added_cols: Sequence[str]
) -> list[str]:
    """Return the names in ``keep`` that do not collide with ``added_cols``, ignoring case."""
    reserved_names = {name.lower() for name in added_cols}
    return [name for name in keep if name.lower() not in reserved_names]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    while not get_passthrough_columns([name], df.columns):
        name += "_"
    return name


def slice_batches(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the given columns hold at most ``MAX_SLICE_BYTES`` plus one row per slice."""
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for values in map(batch.column, columns):
            length_func = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            row_sizes += length_func(values).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // MAX_SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    kernel: Kernel,
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Map rows one-to-one with ``kernel``, returning the ``keep`` columns followed by the ``schema`` columns.

    ``kernel`` receives one Arrow array per input column and returns one sequence of values per ``schema`` column.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = get_passthrough_columns(keep, added_schema.names)
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *added_schema]
    )
    output_cols = output_schema.names
    arrow_types = to_arrow_schema(added_schema).types
    # Alias the columns because mapInArrow does not support names that contain a dot.
    aliases = {
        name: f"_{index}" for index, name in enumerate([*passthrough_cols, *input_cols])
    }
    passthrough_aliases = [aliases[name] for name in passthrough_cols]
    input_aliases = [aliases[name] for name in input_cols]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_aliases):
            outputs = kernel(*map(batch.column, input_aliases))
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(outputs, arrow_types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, passthrough_aliases), *arrays], output_cols
            )

    return df.select(
        *(column(name).alias(alias) for name, alias in aliases.items())
    ).mapInArrow(process_batches, output_schema)


def make_text_kernel(func: Callable[..., tuple]) -> Kernel:
    """Build a kernel that applies ``func`` to each row's string values, treating nulls as empty strings."""

    def kernel(*columns: pa.Array) -> list[tuple]:
        return list(
            zip(*map(func, *(values.fill_null("").to_pylist() for values in columns)))
        )

    return kernel


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size to the executors, along with its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    A plain broadcast pickles classes by reference, which would require executors to import them.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
