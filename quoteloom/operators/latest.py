"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import POLL_ORDER
from quoteloom.operators.grouping import aggregate


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to the ``order`` columns.

    This uses an aggregation rather than a window. Partial aggregation reduces each task's rows to
    one per key, so a skewed key shuffles no more data than a rare one.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = aggregate(
        rows, keys, F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return latest_df.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def get_latest_polled(staging_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``key`` and ``columns`` from the most recently polled row for each non-null key."""
    non_null_df = staging_df.filter(F.col(key).isNotNull()).select(
        key, *POLL_ORDER, *columns
    )
    return latest(non_null_df, [key], POLL_ORDER).select(key, *columns)
