"""The warehouse: named Parquet tables in one namespace of Spark's catalog.

Rows are always written to a new folder first, and only then is the catalog pointed at the files.
Appending and replacing are therefore atomic, and neither copies any data.
"""

import re
import uuid
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from quoteloom.session import scratch_folder
from quoteloom.sources import files
from quoteloom.sources.versioned import (
    AppendOnlyTable,
    VersionedTable,
    list_committed_writes,
)

# Partition column of an append-only table, identifying the load that added each row.
LOAD = "_load"

# A ``Warehouse`` instance retains only its current and previous build of each table.
RETAINED_BUILDS = 2

# Adjacent rows share most values, so Zstandard is smaller and faster than dictionary encoding.
# The compressed rows are so small that row groups need a row count limit to keep files splittable.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "500000",
}


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"not a valid namespace or table name: {name!r}")
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Stores tables under ``location``, where a session without a metastore can rediscover them."""

    def __init__(self, spark: SparkSession, namespace: str, location: str) -> None:
        self.spark = spark
        self.namespace = _validate_identifier(namespace)
        self.location = files.qualify_path(spark, location)
        self._builds: dict[str, VersionedTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(
            spark, f"quoteloom_{uuid.uuid4().hex}", scratch_folder(spark, "warehouse")
        )

    def table(self, name: str) -> DataFrame:
        """Read a table by name, registering it from its files if it is not in the catalog."""
        if not self._is_registered(name):
            if builds := list_committed_writes(
                self.spark, self._folder(name, "builds")
            ):
                self._point_at(name, builds[-1])
            else:
                self.register_loads(name)
        return self.spark.table(self._qualified(name)).drop(LOAD)

    def register_loads(self, name: str) -> None:
        """Ensure a table's loads are in the catalog, which may be out of date after a restart."""
        if loads := list_committed_writes(self.spark, self._folder(name, "loads")):
            self.append_files(name, loads[-1])

    def export(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to Parquet as a new load of the table, and return its folder."""
        loads = AppendOnlyTable(self.spark, self._folder(name, "loads"), df.schema)
        loads.write_options = _PARQUET_OPTIONS
        if loads.exists():
            self._check_columns(name, df)
        return loads.append(df)

    def append_files(self, name: str, export_folder: str) -> None:
        """Add exported files as a partition. The first call creates the table with their schema."""
        folders = [export_folder]
        if not self._is_registered(name):
            loads_folder = self._folder(name, "loads")
            storage_clause = f"PARTITIONED BY ({LOAD} string) LOCATION {_quote_literal(loads_folder)}"
            self._create(name, export_folder, storage_clause)
            folders = list_committed_writes(self.spark, loads_folder)
        partition_clauses = " ".join(
            f"PARTITION ({LOAD} = {_quote_literal(basename(folder))}) LOCATION {_quote_literal(folder)}"
            for folder in folders
        )
        self.spark.sql(
            f"ALTER TABLE {self._qualified(name)} ADD IF NOT EXISTS {partition_clauses}"
        )

    def replace(self, name: str, df: DataFrame, load: str | None = None) -> DataFrame:
        """Rebuild a table in full and return it. Readers see the old rows until the write commits,
        and still do if it fails. ``load`` names the latest load that ``df`` was derived from.
        """
        if self._is_registered(name):
            self._check_columns(name, df)
        builds = VersionedTable(self.spark, self._folder(name, "builds"), df.schema)
        builds.kept_for_readers = RETAINED_BUILDS - 1
        builds.write_options = _PARQUET_OPTIONS
        folder = self._builds.setdefault(name, builds).replace(df)
        self._point_at(name, folder)
        if load:
            files.touch(self.spark, f"{folder}/_after-{load}")
        return self.table(name)

    def last_load(self, name: str) -> str | None:
        """Return the name of an append-only table's latest load, or None if it has no loads."""
        loads = list_committed_writes(self.spark, self._folder(name, "loads"))
        return basename(loads[-1]) if loads else None

    def is_built(self, name: str, load: str | None = None) -> bool:
        """Return whether a table is built and, if ``load`` is given, was last built as of it."""
        latest_build = list_committed_writes(self.spark, self._folder(name, "builds"))[
            -1:
        ]
        return any(
            not load or files.exists(self.spark, f"{build}/_after-{load}")
            for build in latest_build
        )

    def _folder(self, name: str, kind: str) -> str:
        return f"{self.location}/{_validate_identifier(name)}/{kind}"

    def _qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{_validate_identifier(name)}`"

    def _is_registered(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def _check_columns(self, name: str, df: DataFrame) -> None:
        if self.table(name).dtypes != df.dtypes:
            raise ValueError(
                f"the new rows do not have the columns of {self._qualified(name)}"
            )

    def _point_at(self, name: str, folder: str) -> None:
        if self._is_registered(name):
            self.spark.sql(
                f"ALTER TABLE {self._qualified(name)} SET LOCATION {_quote_literal(folder)}"
            )
        else:
            self._create(name, folder, f"LOCATION {_quote_literal(folder)}")

    def _create(self, name: str, schema_source_path: str, storage_clause: str) -> None:
        schema_ddl = self.spark.read.parquet(schema_source_path).schema.toDDL()
        location = _quote_literal(self.location)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION {location}"
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(name)} ({schema_ddl}) USING parquet {storage_clause}"
        )
