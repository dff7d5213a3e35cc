"""Ingestion jobs for CSV exports and JSON statuses in the landing zone."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from postlens.feeds import POST_FIELDS
from postlens.operators.layout import range_partition_and_sort, repartition_if_small
from postlens.operators.ranking import add_row_numbers
from postlens.operators.sentiment import select_sentiment_columns
from postlens.plans.inputs import JobInputs
from postlens.runtime import parallel_map, require_equal_counts
from postlens.scratch import resolve_output_folder, materialize
from postlens.sources.landed import read_csv_records, read_json_lines
from postlens.sources.published import Table, publish
from postlens.sources.records import parse_exports, parse_statuses
from postlens.sources.tables import read_table

log = logging.getLogger(__name__)


def read_csv_exports(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Ingest CSV exports of posts and quarantine invalid records. Return one row per record, with its status.

    Records are read from the ``files`` folder if given, otherwise from ``landed_records``. Accepted posts are
    written to the ``posts`` table; rejected records go unchanged to ``quarantine`` with their file name and reason.
    """
    parsed = parse_exports(_load_csv_records(spark, tables, files))
    return _write_accepted_and_rejected(
        parsed, resolve_output_folder(spark, output, "read_csv_exports")
    )


def read_json_statuses(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Ingest raw JSON timeline records and quarantine invalid ones. Return one row per record, with its status.

    See ``read_csv_exports`` for the input and output locations.
    """
    records = (
        read_json_lines(spark, files)
        if files
        else _load_landed_records(spark, tables, ".jsonl")
    )
    return _write_accepted_and_rejected(
        parse_statuses(records),
        resolve_output_folder(spark, output, "read_json_statuses"),
    )


def score_csv_exports(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Score the sentiment of accepted CSV export records and restore the row order within each file.

    ``row_order`` follows the numeric row index. Scores are never joined back on that index, so
    duplicate index values cannot misalign the results.
    """
    inputs = JobInputs(spark, tables)
    output = resolve_output_folder(spark, output, "score_csv_exports")
    parsed = materialize(
        parse_exports(_load_csv_records(spark, tables, files)).drop("body")
    )
    n_input, n_rejected, n_accepted, n_null_text = parsed.selectExpr(
        "count(*)",
        "count_if(status = 'rejected')",
        "count_if(status = 'ok')",
        "count_if(status = 'ok' AND full_text IS NULL)",
    ).collect()[0]

    accepted = parsed.filter("status = 'ok'").select(
        "record_id", "file_name", "row_index", *POST_FIELDS
    )
    numbered = add_row_numbers(
        accepted, ["row_index", "record_id"], ["file_name"], "row_order"
    )
    analysed = inputs.analyse(
        range_partition_and_sort(numbered, "file_name", "row_order")
    )
    scores = select_sentiment_columns(
        analysed, "record_id", "file_name", "row_order"
    ).orderBy("file_name", "row_order")
    table = Table(spark, f"{output}/scores")
    with table.replacing(scores) as draft:
        n_output = draft.read().count()
        log.info(
            "%d records in, %d rejected, %d without text, %d rows out",
            n_input,
            n_rejected,
            n_null_text,
            n_output,
        )
        require_equal_counts("scored exports", n_accepted, n_output)
    return table.read()


def _load_csv_records(spark: SparkSession, tables: str, files: str | None) -> DataFrame:
    return (
        read_csv_records(spark, files)
        if files
        else _load_landed_records(spark, tables, ".csv")
    )


def _load_landed_records(spark: SparkSession, tables: str, extension: str) -> DataFrame:
    records = repartition_if_small(
        read_table(spark, tables, "landed_records"), "record_id"
    )
    return records.filter(col("file_name").endswith(extension))


def _write_accepted_and_rejected(parsed: DataFrame, output: str) -> DataFrame:
    """Write the accepted posts and the rejected records, materializing first so that parsing runs only once."""
    validated = materialize(
        parsed.withColumn("body", expr("IF(status = 'rejected', body, NULL)"))
    )
    outputs = {
        "posts": validated.filter("status = 'ok'").drop("body", "reason", "status"),
        "quarantine": validated.filter("status = 'rejected'").select(
            "record_id", "file_name", "body", "reason"
        ),
    }
    parallel_map(
        parsed.sparkSession,
        lambda name: publish(outputs[name], f"{output}/{name}"),
        outputs,
    )
    return validated.drop("file_name", "body", "reason")
