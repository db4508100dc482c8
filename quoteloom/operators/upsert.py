"""Upserts that rewrite only the affected partitions of a table."""

from pyspark.sql import DataFrame

from quoteloom.operators.lineage import cached
from quoteloom.sources.versioned import CombineFn, VersionedTable


def upsert(
    table: VersionedTable, df: DataFrame, combine: CombineFn, version: int | None = None
) -> None:
    """Merge ``df`` into ``table``. Both must have the same columns.

    ``combine`` reduces rows to the table's grain. It is applied first to the new rows and then to
    their union with the existing rows, so it must be associative. A ``version`` that has already
    been written is skipped, and a failure leaves the table unchanged.
    """
    if version is not None and table.is_written(version):
        return
    if not table.exists():
        table.replace(combine(df), version)
        return
    with cached(combine(df)) as updates_df:
        existing_df = table.read(touched_by=updates_df)
        table.replace(combine(updates_df.unionByName(existing_df)), version)
