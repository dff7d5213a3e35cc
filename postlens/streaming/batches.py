"""Helpers for writing micro-batches to tables with exactly-once semantics.

Late rows must never be dropped, so a watermark could never evict per-post state. That state is stored
in partitioned tables instead, and each batch reads and rewrites only the affected partitions.
Each table records its last processed batch ID in the same commit as the data.
"""

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from postlens.files import HadoopFileSystem
from postlens.scratch import materialize, temporary_stages
from postlens.sources.published import VersionedArtifact, Table

# Post IDs increase over time. IDs that differ only in this many low bits span about three days.
ID_RANGE_BITS = 50
REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MAX_APPENDS = 500


def read_landed_stream(
    spark: SparkSession, path: str, schema: str, arrival_col: str, staging_dir: str
) -> DataFrame:
    """Read a Parquet table as a stream of several micro-batches.

    A folder is streamed in place, so later runs pick up newly landed files. A file stream cannot split
    a single file, so that file is copied to ``staging_dir`` as several files ordered by ``arrival_col``.
    If the source file changes between runs, its new rows are appended to the copy.
    """
    source_fs = HadoopFileSystem(spark, path)
    if not source_fs.is_folder():
        path = _prepare_replay_folder(
            spark.read.schema(schema).parquet(path),
            source_fs.stamp(),
            arrival_col,
            VersionedArtifact(spark, staging_dir),
        )
    files_per_batch = min(
        max(round(HadoopFileSystem(spark, path).count() / REPLAY_BATCHES), 1),
        MAX_FILES_PER_BATCH,
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _prepare_replay_folder(
    source_df: DataFrame,
    fingerprint: list[int],
    arrival_col: str,
    replay_artifact: VersionedArtifact,
) -> str:
    if not replay_artifact.exists:
        with replay_artifact.draft(stamp=fingerprint) as folder:
            _write_in_arrival_order(source_df, arrival_col, folder)
    elif replay_artifact.notes["stamp"] != fingerprint:
        staged_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
            replay_artifact.folder
        )
        _write_in_arrival_order(
            materialize(source_df.exceptAll(staged_df)),
            arrival_col,
            replay_artifact.folder,
        )
        replay_artifact.annotate(stamp=fingerprint)
    return replay_artifact.folder


def _write_in_arrival_order(df: DataFrame, arrival_col: str, folder: str) -> None:
    spark = df.sparkSession
    fs = HadoopFileSystem(spark, folder)
    now = int(time.time())
    existing_files = set(fs.names())
    partitioned_df = df.repartitionByRange(
        REPLAY_BATCHES * spark.sparkContext.defaultParallelism, arrival_col
    )
    partitioned_df.write.parquet(folder, "append")
    # File streams process the oldest files first, so set modification times to match arrival order.
    for age_seconds, file_name in enumerate(
        sorted(set(fs.names()) - existing_files, reverse=True)
    ):
        fs.set_modified(file_name, (now - age_seconds) * 1000)


def run_available_now(
    stream_df: DataFrame, root: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` on each micro-batch available since the last checkpoint, then stop."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    writer.foreachBatch(process_batch_with_cleanup).trigger(
        availableNow=True
    ).start().awaitTermination()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table already contains the batch, e.g. after a failure before checkpointing."""
    return table.notes.get("batch_id", -1) >= batch_id


def merge_batch(
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
    partitions: list[str] | None = None,
) -> None:
    """Upsert a batch: apply ``merge_fn`` to existing and new rows, overwriting ``partitions`` (default: those in the batch)."""
    if is_batch_committed(table, batch_id):
        return
    if table.exists:
        partitions = table.parts_of(updates_df) if partitions is None else partitions
        updates_df = table.read(partitions).unionByName(updates_df)
    table.replace(
        table.in_few_files(merge_fn(updates_df)), partitions, batch_id=batch_id
    )


def append_batch(
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Apply ``merge_fn`` to a batch and append the result to a merge-on-read table.

    Readers must apply ``merge_fn`` to all rows. This suits keys whose updates cannot be clustered by
    partitioning. The table is compacted once it has doubled in size or holds ``MAX_APPENDS`` appends,
    so the amortized write cost is proportional to the batch size.
    """
    if is_batch_committed(table, batch_id):
        return
    row_counts = table.notes.get("sizes", [])
    should_compact = len(row_counts) > 1 and (
        len(row_counts) > MAX_APPENDS or sum(row_counts[1:]) >= row_counts[0]
    )
    merged_df = merge_fn(
        table.read().unionByName(updates_df) if should_compact else updates_df
    )
    with table.replacing(merged_df, None if should_compact else []) as pending_commit:
        pending_commit.notes.update(
            batch_id=batch_id,
            sizes=[
                *([] if should_compact else row_counts),
                pending_commit.read().count(),
            ],
        )


def unseen(seen_table: Table, df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``seen_table``, which must have the same columns."""
    distinct_df = df.distinct()
    return (
        distinct_df.join(
            seen_table.read(seen_table.parts_of(df)), df.columns, "left_anti"
        )
        if seen_table.exists
        else distinct_df
    )


def id_range(post_id: Column | str) -> Column:
    """Derive a partition key from the post ID, colocating all fetches of a post and roughly clustering by time."""
    return shiftright(post_id, ID_RANGE_BITS).alias("id_range")
