"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from postlens.files import HadoopFileSystem
from postlens.runtime import is_local_mode

log = logging.getLogger(__name__)

_temporary_stages: ContextVar[list[tuple[HadoopFileSystem, str]]] = ContextVar(
    "temporary_stages"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. Only local mode falls back to a temp folder if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a unique path under the shared folder."""
    folder = output or f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage between iterations. Cheaper than ``materialize``, but downstream reads cannot prune columns."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back, so that it is computed only once.

    This truncates lineage in a way that survives executor loss, enables column pruning downstream,
    and gives the planner accurate size statistics. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    root = get_shared_folder(spark)
    name = f"staged-{uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{root}/{name}")
    fs = HadoopFileSystem(spark, root)
    fs.remove_at_exit(name)
    _temporary_stages.get([]).append((fs, name))
    materialized = spark.read.schema(df.schema).parquet(f"{root}/{name}")
    # Spark reads empty-string partition values back as null, so restore them. Input partition values must not be null.
    return materialized.fillna("", list(partition_by)) if partition_by else materialized


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the files that this thread materializes inside the block as soon as the block exits."""
    staged_dirs: list[tuple[HadoopFileSystem, str]] = []
    token = _temporary_stages.set(staged_dirs)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for fs, name in staged_dirs:
            fs.remove_early(name)
