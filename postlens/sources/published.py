"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so a job that fails
midway loses both. Here every write goes to a new folder and becomes visible only when a small
numbered commit file under ``_commits`` references it. Earlier folders are never modified or deleted,
so concurrent readers are unaffected; ``superseded()`` lists those that a retention policy may expire.

Data folders live under ``_versions``, which Spark, Hive and Arrow ignore, so reading an output path
directly cannot mix versions. External readers can locate the current data from the latest file under
``_commits``: its JSON field ``folders`` lists the data folders, relative to the output root.

Each instance reads the snapshot that was current when it was opened, plus its own writes. An output
supports one writer at a time: an instance with a stale snapshot fails on its next write.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from postlens.files import HadoopFileSystem
from postlens.sources import csv_files
from postlens.sources.tables import empty_dataframe

COMMITS_DIR = "_commits"
VERSIONS_DIR = "_versions"
UNPARTITIONED = ""

WRITE_OPTIONS = {"parquet": {}, "csv": csv_files.WRITE_OPTIONS}
READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_OPTIONS}

PartitionFolders = dict[str, list[str]]


class _CommitLog:
    """Commit log for one output. Each commit maps partitions to their data folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = f"{self.root}/{VERSIONS_DIR}"
        self._files = HadoopFileSystem(spark, self.root)
        commits = self._files.names(COMMITS_DIR)
        self._state: dict[str, Any] = {"version": 0, "parts": {}, "notes": {}}
        if commits:
            self._state = json.loads(self._files.read(f"{COMMITS_DIR}/{commits[-1]}"))

    @property
    def exists(self) -> bool:
        """Whether the output has at least one commit."""
        return self._state["version"] > 0

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed atomically with the data, such as a batch ID."""
        return self._state["notes"]

    def superseded(self) -> list[str]:
        """List folders from earlier or aborted writes that the current snapshot does not reference."""
        active_dirs = {
            folder.split("/")[0]
            for folders in self._state["parts"].values()
            for folder in folders
        }
        next_prefix = self._write_prefix()
        return [
            f"{self._versions}/{name}"
            for name in self._files.names(VERSIONS_DIR)
            if name.startswith("write=")
            and name < next_prefix
            and name not in active_dirs
        ]

    def _write_prefix(self) -> str:
        return f"write=v{self._state['version'] + 1:08d}"

    def _new_write(self) -> str:
        return f"{self._write_prefix()}-{uuid4().hex[:8]}"

    def _require_published(self) -> None:
        if not self.exists:
            raise FileNotFoundError(f"nothing is published at {self.root}")

    def _commit(
        self, parts: PartitionFolders, notes: dict[str, Any], **extra_fields: Any
    ) -> None:
        version = self._state["version"] + 1
        folders = sorted(
            f"{VERSIONS_DIR}/{folder}"
            for part_folders in parts.values()
            for folder in part_folders
        )
        state = {
            "version": version,
            "folders": folders,
            "parts": parts,
            "notes": {**self.notes, **notes},
            **extra_fields,
        }
        temp_path = f"{COMMITS_DIR}/.{uuid4().hex}"
        self._files.write(temp_path, json.dumps(state).encode())
        self._files.rename(temp_path, f"{COMMITS_DIR}/{version:08d}.json")
        self._state = state


class VersionedArtifact(_CommitLog):
    """A folder of arbitrary files, such as a report or a saved model, that is replaced atomically."""

    @contextmanager
    def draft(self, **notes: Any) -> Iterator[str]:
        """Yield a staging folder and commit it as the current version if the block succeeds."""
        version_dir = self._new_write()
        yield f"{self._versions}/{version_dir}"
        self._commit({UNPARTITIONED: [version_dir]}, notes)

    def annotate(self, **notes: Any) -> None:
        """Update the commit metadata without changing the data."""
        self._require_published()
        self._commit(self._state["parts"], notes)

    @property
    def name(self) -> str:
        """The unique ID of the current version, such as ``v00000003-5f1c09ab``."""
        self._require_published()
        return self._state["parts"][UNPARTITIONED][0].removeprefix("write=")

    @property
    def folder(self) -> str:
        """The path of the current version's folder."""
        return f"{self._versions}/write={self.name}"


@dataclass(frozen=True)
class PendingCommit:
    """Staged rows that are not yet visible to readers, and the metadata to commit with them."""

    read: Callable[[], DataFrame]
    notes: dict[str, Any]


class _Layout(NamedTuple):
    partition_by: list[str]
    file_format: str


class Table(_CommitLog):
    """A versioned Parquet or CSV table that supports reads, appends and partition overwrites.

    A *part* is a top-level partition: the rows that share a value of the first partition column, which
    must be a date or a number. Writes do not shuffle; use ``layout.range_partition_and_sort`` to limit
    the number of files. ``partition_by`` and ``file_format`` default to those of the stored table and
    can only be changed by a full overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] | None = None,
        file_format: str | None = None,
    ):
        super().__init__(spark, root)
        stored_layout = self._stored_layout
        self._partition_by = (
            stored_layout.partition_by if partition_by is None else list(partition_by)
        )
        self._layout = _Layout(
            self._partition_by, file_format or stored_layout.file_format
        )
        if self._layout.file_format not in WRITE_OPTIONS:
            raise ValueError(f"file_format must be one of {', '.join(WRITE_OPTIONS)}")

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct top-level partition values in ``df``."""
        if not self._partition_by:
            return [UNPARTITIONED]
        partition_values_df = df.select(
            col(self._partition_by[0]).cast("string")
        ).distinct()
        return sorted(value for (value,) in partition_values_df.collect())

    def in_few_files(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition is written as one file and a large one as several."""
        return df.hint("rebalance", *self._partition_by) if self._partition_by else df

    @property
    def parts(self) -> list[str]:
        """The top-level partitions that contain rows."""
        return sorted(self._state["parts"])

    @property
    def part_versions(self) -> dict[str, str]:
        """A version ID for each partition, which changes on every append to it or overwrite of it."""
        return {
            part: folders[-1].split("/")[0]
            for part, folders in self._state["parts"].items()
        }

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. If ``parts`` is given, other partitions are pruned before file listing."""
        self._require_published()
        current_parts = self._state["parts"]
        folders = [
            folder
            for part in (current_parts if parts is None else parts)
            for folder in current_parts.get(part, [])
        ]
        return self._load(
            folders, StructType.fromJson(self._state["schema"]), self._stored_layout
        )

    def append(self, df: DataFrame, **notes: Any) -> "Table":
        """Append rows without modifying existing files."""
        self._publish(df, self._state["parts"], self._write(df), notes)
        return self

    def replace(
        self, df: DataFrame, parts: Sequence[str] | None = None, **notes: Any
    ) -> "Table":
        """Overwrite the given partitions, or the whole table by default. Rows for other partitions are appended."""
        with self.replacing(df, parts) as pending_commit:
            pending_commit.notes.update(notes)
        return self

    @contextmanager
    def replacing(
        self, df: DataFrame, parts: Sequence[str] | None = None
    ) -> Iterator[PendingCommit]:
        """Like ``replace``, but yield the staged rows for validation. An error in the block aborts the commit."""
        new_folders = self._write(df)
        pending_commit = PendingCommit(
            read=lambda: self._load(
                list(new_folders.values()), df.schema, self._layout
            ),
            notes={},
        )
        yield pending_commit
        current_parts = self._state["parts"]
        retained_parts = (
            {}
            if parts is None
            else {
                part: current_parts[part] for part in current_parts if part not in parts
            }
        )
        self._publish(df, retained_parts, new_folders, pending_commit.notes)

    @property
    def _stored_layout(self) -> _Layout:
        return _Layout(
            self._state.get("partition_by", []),
            self._state.get("file_format", "parquet"),
        )

    def _publish(
        self,
        df: DataFrame,
        retained_parts: PartitionFolders,
        new_folders: dict[str, str],
        notes: dict[str, Any],
    ) -> None:
        if retained_parts and self._layout != self._stored_layout:
            raise ValueError(
                f"{self.root} has another layout, so it can only be replaced as a whole"
            )
        parts = retained_parts | {
            part: [*retained_parts.get(part, []), folder]
            for part, folder in new_folders.items()
        }
        self._commit(
            parts, notes, schema=df.schema.jsonValue(), **self._layout._asdict()
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        version_dir, (partition_by, file_format) = self._new_write(), self._layout
        df.write.partitionBy(*partition_by).save(
            f"{self._versions}/{version_dir}", file_format, **WRITE_OPTIONS[file_format]
        )
        if not partition_by:
            return {UNPARTITIONED: version_dir}
        return {
            name.partition("=")[2]: f"{version_dir}/{name}"
            for name in self._files.names(f"{VERSIONS_DIR}/{version_dir}")
        }

    def _load(
        self, folders: list[str], schema: StructType, layout: _Layout
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self._versions}/{folder}" for folder in folders]
        options = READ_OPTIONS[layout.file_format]
        df = self.spark.read.load(
            paths, layout.file_format, schema, basePath=self._versions, **options
        )
        df = df.select(*schema.names)
        # Partition values are never null, but Spark reads empty strings back as null.
        return df.fillna("", layout.partition_by[1:]) if layout.partition_by[1:] else df


def publish(df: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at ``root`` and return a DataFrame that reads the committed data."""
    return Table(df.sparkSession, root).replace(df).read()
