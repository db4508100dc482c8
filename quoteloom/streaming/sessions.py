"""Sessionize each exchange's quotes into periods of activity separated by inactivity gaps."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.functions.times import MINUTE, period_index, add_seconds, utc_day
from quoteloom.operators.joins import all_not_null
from quoteloom.sources.layout import partition_by_day
from quoteloom.sources.versioned import VersionedTable
from quoteloom.streaming.sinks import StreamHandle, upsert_into

SESSION_GAP = 30 * MINUTE

_SESSION_SCHEMA = (
    "exchangeId string, session_start timestamp, session_end timestamp, quotes bigint"
)


def _merge_sessions(spans: DataFrame) -> DataFrame:
    """Aggregate spans into one row per exchange, ``period`` and ``part``."""
    return spans.groupBy("exchangeId", "period", "part").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("quotes").alias("quotes"),
    )


def merge_spans(spans: DataFrame, gap: int, period: Column) -> DataFrame:
    """Merge spans that are at most ``gap`` seconds apart within each exchange and ``period``.

    Spans that start in the same ``gap``-second bucket always merge, so they are pre-aggregated.
    The window function then processes one row per bucket, regardless of the exchange's volume.
    """
    buckets_df = _merge_sessions(
        spans.withColumns(
            {"period": period, "part": period_index("session_start", gap)}
        )
    )
    window_spec = Window.partitionBy("exchangeId", "period").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "after_silence", F.col("session_start") > add_seconds(previous_max_end, gap)
    )
    numbered_df = flagged_df.withColumn(
        "part", F.count_if("after_silence").over(window_spec)
    )
    return _merge_sessions(numbered_df).drop("period", "part")


def read_sessions(
    spark: SparkSession, folder: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Read the sessions ``exchange_sessions`` wrote to ``folder``, merging them across midnight."""
    daily_table = VersionedTable(
        spark, f"{folder}/days", _SESSION_SCHEMA, partition_by_day("session_start")
    )
    return merge_spans(daily_table.read(), gap, F.lit(0))


def exchange_sessions(
    markets: DataFrame, folder: str, every: str | None = None, gap: int = SESSION_GAP
) -> StreamHandle[DataFrame]:
    """Sessionize a stream of staged markets. A late quote can merge two existing sessions.

    Stored sessions are split at midnight, so a batch rewrites only the days it has quotes for.
    """
    quote_spans_df = markets.filter(all_not_null("exchangeId", "updated")).select(
        "exchangeId",
        F.col("updated").alias("session_start"),
        F.col("updated").alias("session_end"),
        F.lit(1).cast("bigint").alias("quotes"),
    )
    merge_within_day = partial(merge_spans, gap=gap, period=utc_day("session_start"))
    daily_stream = upsert_into(
        quote_spans_df,
        f"{folder}/days",
        merge_within_day,
        partition_by_day("session_start"),
        every,
    )
    return StreamHandle(
        daily_stream.queries, partial(read_sessions, markets.sparkSession, folder, gap)
    )
