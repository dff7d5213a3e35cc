"""Read landing zone files as raw records: ``record_id`` in file order, ``file_name`` and the unparsed ``body``.

Files are read line by line, so even a single large file can be split across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, struct, when

from postlens.files import HadoopFileSystem
from postlens.operators.grouping import with_running_aggregates, aggregate_by
from postlens.operators.ranking import apply_partition_offsets
from postlens.scratch import materialize

# RFC 4180 field patterns. Possessive quantifiers never backtrack, which avoids deep recursion on long text.
QUOTED_TEXT = '(?:[^"]++|"")*+'
CSV_FIELD = rf'(?:"{QUOTED_TEXT}"|[^",\r\n]*+)'


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.jsonl`` files as one record per line."""
    return _strip_trailing_cr(_read_lines(spark, folder, "*.jsonl"))


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.csv`` files as records, allowing quoted fields to span multiple lines.

    A multiline record runs from a line with an unclosed quote to the next line with an unescaped quote,
    but only if that line closes the field and ends the record. A record truncated inside a quoted field
    therefore does not corrupt subsequent records.
    """
    body = col("body")
    opens_quote = body.rlike(rf'\A(?:{CSV_FIELD},)*+"{QUOTED_TEXT}\z')
    closes_quote = body.rlike(rf'\A{QUOTED_TEXT}"(?:,{CSV_FIELD})++\r?\z')
    has_unescaped_quote = ~body.rlike(rf"\A{QUOTED_TEXT}\z")
    quote_state = when(
        has_unescaped_quote, struct("record_id", opens_quote.alias("opens"))
    )
    lines = with_running_aggregates(
        _read_lines(spark, folder, "*.csv").withColumn("quote", quote_state),
        within=["file_name"],
        bucket=expr("record_id DIV 100000"),
        order=["record_id"],
        totals={"quote": F.max},
        include_current=False,
    )
    is_continuation = col("quote.opens") & (closes_quote | ~has_unescaped_quote)
    start_id = when(is_continuation, col("quote.record_id")).when(
        opens_quote, col("record_id")
    )
    lines = materialize(
        lines.withColumns(
            {"start": start_id, "closes": is_continuation & closes_quote}
        ).drop("quote")
    )

    closed_records = lines.filter("closes").selectExpr("start", "start AS first_line")
    fragments = lines.filter("start IS NOT NULL").join(closed_records, "start", "left")
    reassembled = aggregate_by(
        fragments,
        [expr("coalesce(first_line, record_id) AS record_id"), "file_name"],
        r"array_join(sort_array(collect_list(struct(record_id, body))).body, '\n') AS body",
    )
    return _strip_trailing_cr(
        lines.filter("start IS NULL")
        .select(*reassembled.columns)
        .unionByName(reassembled)
    )


def _read_lines(spark: SparkSession, folder: str, glob_pattern: str) -> DataFrame:
    # file_name is relative to the folder, but Spark reports the full path as a percent-encoded URI.
    path_expr = (
        "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"
    )
    lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    ).selectExpr(
        "monotonically_increasing_id() AS record_id",
        f"regexp_replace({path_expr}, '^(/[^/]+){{{HadoopFileSystem(spark, folder).depth()}}}/', '') AS file_name",
        "_metadata.file_block_start AS block",
        "value AS body",
    )
    return apply_partition_offsets(
        materialize(lines), "record_id", ["file_name", "block"]
    ).drop("block")


def _strip_trailing_cr(records: DataFrame) -> DataFrame:
    return records.withColumn("body", regexp_replace("body", r"\r\z", ""))
