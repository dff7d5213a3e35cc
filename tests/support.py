"""Helpers for building small test tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.sources.tables import SCHEMAS, table_path

at = datetime.fromisoformat


def arrow_schema(table: str) -> pa.Schema:
    ddl = SCHEMAS[table].replace("timestamp_ntz", "timestamp")
    ddl = ddl.replace("array<struct<", "struct(").replace(">>", ")[]").replace(":", "")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE t ({ddl})")
        return conn.sql("SELECT * FROM t").to_arrow_table().schema


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = arrow_schema(table)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(tables_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to ``tables_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(
            Path(table_path(str(tables_dir), table)),
            table,
            rows_by_table.get(table, []),
        )
    return str(tables_dir)


def stored_post(
    row_id,
    text,
    *,
    channel="public",
    subject="ada",
    post=None,
    author=1,
    created_at="2024-03-01",
    counts=(0, 0),
):
    """Build a ``stored_posts`` row."""
    return (
        row_id,
        channel,
        subject,
        f"id_{row_id if post is None else post}",
        author,
        at(created_at),
        text,
        *counts,
    )


def make_df(spark, rows, schema: str):
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


@contextmanager
def stopped_at(owner, method: str):
    """Patch ``method`` on ``owner`` to raise ``InterruptedError`` and assert that the block raises it."""
    with patch.object(owner, method, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


def explain_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def collect_in_file_order(df) -> list[dict]:
    """Read the DataFrame's input Parquet files in path order and return their rows as stored."""
    return [
        row
        for file in sorted(df.inputFiles())
        for row in pq.ParquetFile(urlparse(file).path).read().to_pylist()
    ]


def query_duckdb(tables_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``tables_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(table_path(tables_dir, table))
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(query).to_arrow_table()


def sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table, sorted by non-float columns so rounding cannot affect order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_indices = [
        index
        for index, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_results_equal(actual, expected) -> None:
    """Assert that two results have the same columns, types and rows, ignoring row order and float rounding."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} differ from {expected_columns}"
    for row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_is_close, row, expected_row)
        ), f"{str(row)[:600]} differs from {str(expected_row)[:600]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
