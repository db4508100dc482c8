"""Versioned Parquet tables with atomic writes. Each table supports one writer at a time.

Overwriting Parquet in place deletes the old files first, so a failure loses the table. Here every
write goes to a new version folder and is committed once Spark writes its ``_SUCCESS`` marker.
Streams use the batch ID as the version, which is how a replayed batch is detected.
"""

import math
import uuid
from collections.abc import Callable, Collection, Mapping
from posixpath import basename, dirname

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from quoteloom.sources import files
from quoteloom.sources.layout import PartitionSpec

# Reduces rows to a table's grain. It is also applied to its own output, so it must be associative.
CombineFn = Callable[[DataFrame], DataFrame]

# Superseded files are retained for this many further writes, so that in-flight queries can finish.
_KEPT_FOR_READERS = 20

# A compaction merges this many writes of the same level into one. Without a combine function to
# reduce the rows, compaction stops once a folder holds the maximum number of batches.
_FOLDED_AT_ONCE = 8
_MAX_COMPACTION_BATCHES = 512

_VERSION_GLOB = "v[0-9]*-*"


def list_committed_writes(spark: SparkSession, path: str) -> list[str]:
    """Return the folders of a table's committed writes, oldest first."""
    return [
        dirname(marker)
        for marker in files.glob_paths(spark, f"{path}/{_VERSION_GLOB}/_SUCCESS")
    ]


def _parse_version(folder: str) -> int:
    return int(basename(folder)[1:].partition("-")[0])


def _get_latest_partition_folders(
    spark: SparkSession, path: str, writes: list[str]
) -> dict[str | None, str]:
    """Map each partition to its latest folder in ``writes``. The key is None if unpartitioned."""
    committed = set(writes)
    partition_folders = files.glob_paths(spark, f"{path}/{_VERSION_GLOB}/*=*")
    partitions = {
        basename(folder): folder
        for folder in partition_folders
        if dirname(folder) in committed
    }
    return partitions or ({None: writes[-1]} if writes else {})


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the ``VersionedTable`` at ``path`` without knowing its schema."""
    return spark.read.parquet(
        *_get_latest_partition_folders(
            spark, path, list_committed_writes(spark, path)
        ).values()
    )


class _VersionedTableBase:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.kept_for_readers = _KEPT_FOR_READERS
        self.write_options: Mapping[str, str] = {}
        self._own_writes: set[str] = set()

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        for folder in files.iter_glob_reversed(
            self.spark, f"{self.path}/{_VERSION_GLOB}"
        ):
            if files.exists(self.spark, f"{folder}/_SUCCESS"):
                return _parse_version(folder)
        return -1

    def exists(self) -> bool:
        return self.version() >= 0

    def is_written(self, version: int) -> bool:
        """Return whether ``version`` is committed. Only the latest version can be replayed."""
        latest_version = self.version()
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}, past {version}; "
                "a stream must keep the checkpoint that it started the table with"
            )
        return version == latest_version

    def superseded(self, writes_ago: int = 0) -> list[str]:
        """List the folders already superseded ``writes_ago`` writes ago, for a retention policy."""
        writes = list_committed_writes(self.spark, self.path)[: -writes_ago or None]
        active_folders = set(self._in_use(writes))
        return [folder for folder in writes if folder not in active_folders]

    def _in_use(self, writes: list[str]) -> list[str]:
        return writes

    def _write(
        self, writer: DataFrameWriter, version: int | None, **notes: DataFrame
    ) -> str:
        if version is None:
            version = self.version() + 1
        elif self.is_written(version):
            return list_committed_writes(self.spark, self.path)[-1]
        folder = f"{self.path}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        for name, rows in notes.items():
            rows.write.parquet(f"{folder}/_notes/{name}")
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer_with_marker.options(**self.write_options).parquet(folder, mode="append")
        self._own_writes.add(basename(folder))
        return folder

    def _read(self, folders: Collection[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _remove_own_old_writes(self) -> None:
        """Delete this run's expired versions to limit storage. Other runs' writes are kept."""
        if len(self._own_writes) <= self.kept_for_readers:
            return
        for folder in self.superseded(self.kept_for_readers):
            if basename(folder) in self._own_writes:
                files.remove_folder(self.spark, folder)
                self._own_writes.remove(basename(folder))


class AppendOnlyTable(_VersionedTableBase):
    """An append-only table. Existing rows are never rewritten."""

    def append(
        self, rows: DataFrame, version: int | None = None, **notes: DataFrame
    ) -> str:
        """Append ``rows`` as the next version, or as ``version`` unless it is already committed.
        Return the folder. ``notes`` are sidecar DataFrames, committed atomically with ``rows``.
        """
        return self._write(rows.write, version, **notes)

    def read(self) -> DataFrame:
        return self._read(list_committed_writes(self.spark, self.path))

    def read_last(self) -> DataFrame:
        return self._read(list_committed_writes(self.spark, self.path)[-1:])

    def notes(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the sidecar dataset ``name`` from every committed write that has it."""
        committed = set(list_committed_writes(self.spark, self.path))
        sidecar_folders = files.glob_paths(
            self.spark, f"{self.path}/{_VERSION_GLOB}/_notes/{name}"
        )
        folders = (
            folder
            for folder in sidecar_folders
            if dirname(dirname(folder)) in committed
        )
        return self.spark.read.schema(schema).parquet(*folders)


class CompactedTable(_VersionedTableBase):
    """A merge-on-read table: each batch appends only its own rows, however many keys they update.

    Compaction is tiered: every eighth write merges the previous seven, every 64th the previous 63,
    and so on. Older rows are rewritten less often, and readers have few folders to ``combine``.
    Versions must be consecutive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: CombineFn | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._combine = combine or (lambda rows: rows)
        self._most_batches = math.inf if combine else _MAX_COMPACTION_BATCHES

    def _first_folded(self, version: int) -> int:
        num_batches = 1
        while (
            num_batches < self._most_batches
            and (version + 1) % (num_batches * _FOLDED_AT_ONCE) == 0
        ):
            num_batches *= _FOLDED_AT_ONCE
        return version + 1 - num_batches

    def _in_use(self, writes: list[str]) -> list[str]:
        active_folders, compacted_from = [], math.inf
        for folder in reversed(writes):
            if _parse_version(folder) < compacted_from:
                active_folders.append(folder)
                compacted_from = self._first_folded(_parse_version(folder))
        return active_folders

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` as the next version, or as ``version`` unless it is already committed."""
        version = self.version() + 1 if version is None else version
        if (start_version := self._first_folded(version)) < version:
            active_folders = self._in_use(list_committed_writes(self.spark, self.path))
            rows = rows.unionByName(
                self._read(
                    [f for f in active_folders if _parse_version(f) >= start_version]
                )
            )
        self._write(self._combine(rows).write, version)
        self._remove_own_old_writes()

    def read(self) -> DataFrame:
        return self._combine(
            self._read(self._in_use(list_committed_writes(self.spark, self.path)))
        )


class VersionedTable(_VersionedTableBase):
    """A table with dynamic partition overwrite: a write replaces only the partitions it has rows
    for. Without a ``layout``, it replaces the whole table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: PartitionSpec | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.layout = layout

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the rows of ``touched_by`` map to."""
        folders = _get_latest_partition_folders(
            self.spark, self.path, list_committed_writes(self.spark, self.path)
        )
        if self.layout is None or touched_by is None:
            return self._read(folders.values())
        affected_partitions = self.layout.folders(touched_by)
        return self._read(
            [folders[name] for name in affected_partitions if name in folders]
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> str:
        """Write ``rows`` as the next version, or as ``version`` unless it is already committed.
        Return the version's folder."""
        folder = self._write(
            self.layout.writer(rows) if self.layout else rows.write, version
        )
        self._remove_own_old_writes()
        return folder

    def _in_use(self, writes: list[str]) -> list[str]:
        latest_folders = _get_latest_partition_folders(self.spark, self.path, writes)
        return [
            dirname(folder) if name else folder
            for name, folder in latest_folders.items()
        ]
