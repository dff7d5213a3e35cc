"""Readers for the corpus's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from postlens.llm.training import in_fold
from postlens.operators.layout import repartition_if_small
from postlens.sources.tables import table_path


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``pages`` table: ``page_id, url, html``."""
    return repartition_if_small(
        spark.read.parquet(table_path(tables_dir, "pages")), "page_id"
    )


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return repartition_if_small(
        spark.read.parquet(table_path(tables_dir, "documents")), "doc_id"
    )


def read_training_labels(
    spark: SparkSession, tables_dir: str, held_out: tuple[int, int]
) -> DataFrame:
    """Read the ``labels`` table, excluding the held-out fold."""
    return spark.read.parquet(table_path(tables_dir, "labels")).filter(
        ~in_fold(*held_out)
    )
