"""Archive old staging rows, retaining the dimension versions that later quotes still need."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.feeds import EXCHANGES, FEEDS, MARKETS, POLL_ORDER, Feed
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.stack import union_with_label
from quoteloom.plans.wide import filter_exchanges_with_update_time
from quoteloom.session import run_concurrently
from quoteloom.sources.tables import Staging
from quoteloom.sources.versioned import AppendOnlyTable, VersionedTable


def _split(df: DataFrame, feed: Feed, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows to archive and the rows to retain in staging."""
    should_archive = F.col("polled_at") < cutoff
    flagged_df = df
    if feed is not MARKETS:
        versions = (
            filter_exchanges_with_update_time(df) if feed is EXCHANGES else df
        ).filter(should_archive)
        latest_seq = F.max(F.struct(*POLL_ORDER))["seq"].alias("needed")
        retained_seqs = (
            versions.dropna(subset=feed.key)
            .groupBy(*feed.key)
            .agg(latest_seq)
            .select("needed")
        )
        flagged_df = df.join(
            checkpoint(retained_seqs).join_side, F.col("seq") == F.col("needed"), "left"
        )
        should_archive &= F.isnull("needed")
    return flagged_df.filter(should_archive).select(*df.columns), flagged_df.filter(
        ~should_archive
    ).select(*df.columns)


class ArchivedStagingTables:
    """The four staging tables in ``folder``, each with an archive table.

    Storage for archived rows is reclaimed immediately if this instance wrote them. Folders written
    by earlier runs are listed by ``superseded``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._staged = {}
        self._archived = {}
        for name, feed in FEEDS.items():
            path = f"{folder}/{feed.staged_table}"
            schema = feed.staged_schema
            self._staged[name] = VersionedTable(spark, f"{path}/staging", schema)
            self._staged[name].kept_for_readers = 0
            self._archived[name] = AppendOnlyTable(spark, f"{path}/archive", schema)

    def start_from(self, staging: Staging) -> None:
        """Initialize any missing tables from ``staging``."""
        missing = [name for name, table in self._staged.items() if not table.exists()]
        run_concurrently(
            self.spark,
            lambda name: self._staged[name].replace(getattr(staging, name)),
            missing,
        )

    def archive_before(self, cutoff: datetime) -> None:
        """Archive the rows polled before ``cutoff``, except the latest such version of each asset,
        rate and exchange. An interrupted run can be safely retried with any cutoff."""
        run_concurrently(self.spark, partial(self._archive, cutoff), FEEDS.values())

    def _archive(self, cutoff: datetime, feed: Feed) -> None:
        staging_table = self._staged[feed.name]
        archive_table = self._archived[feed.name]
        # Archive writes reuse their source staging version number, so a match means an interrupted run.
        if (
            archive_table.exists()
            and archive_table.version() == staging_table.version()
        ):
            staging_table.replace(
                staging_table.read().join(archive_table.read_last(), "seq", "anti")
            )
        to_archive_df, retained_df = _split(staging_table.read(), feed, cutoff)
        if not to_archive_df.isEmpty():
            archive_table.append(to_archive_df, staging_table.version())
            staging_table.replace(retained_df)

    def staging(self) -> Staging:
        return Staging(**{name: table.read() for name, table in self._staged.items()})

    def archive(self) -> Staging:
        return Staging(**{name: table.read() for name, table in self._archived.items()})

    def superseded(self) -> list[str]:
        return [
            folder for table in self._staged.values() for folder in table.superseded()
        ]

    def whereabouts(self) -> DataFrame:
        """Return the storage location (``place``) and row count (``copies``) per table and ``seq``."""

        def count_by_location(name: str) -> DataFrame:
            locations = {
                "staging": self._staged[name].read(),
                "archive": self._archived[name].read(),
            }
            grouped = union_with_label("place", locations).groupBy(
                "seq", "polled_at", "place"
            )
            return grouped.agg(F.count("*").alias("copies"))

        return union_with_label(
            "table_name",
            {feed.staged_table: count_by_location(n) for n, feed in FEEDS.items()},
        )
