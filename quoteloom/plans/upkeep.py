"""Compact and backfill the markets table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.feeds import MARKETS
from quoteloom.functions.times import utc_day
from quoteloom.operators.records import to_staging_rows
from quoteloom.sources.layout import partition_by_day
from quoteloom.sources.versioned import VersionedTable


def open_daily_quotes_table(
    spark: SparkSession, path: str, schema: StructType | str = MARKETS.schema
) -> VersionedTable:
    """Open a quotes table partitioned by the UTC day of ``updated``. Nulls get their own partition."""
    return VersionedTable(spark, path, schema, partition_by_day("updated"))


def deduplicate_quotes(markets: DataFrame) -> DataFrame:
    """Return one row per distinct quote, with its first and last poll times and message count."""
    distinct_messages = markets.distinct()
    return distinct_messages.groupBy(*MARKETS.columns).agg(
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.count("*").alias("messages"),
    )


def compact(markets: DataFrame, path: str) -> VersionedTable:
    """Write the deduplicated quotes to ``path``, partitioned by day."""
    compacted = deduplicate_quotes(markets)
    table = open_daily_quotes_table(markets.sparkSession, path, compacted.schema)
    table.replace(compacted)
    return table


def backfill(target: VersionedTable, messages: DataFrame, year: int) -> None:
    """Reload the quotes for ``year`` from the markets topic. The affected daily partitions are
    overwritten atomically and the others are untouched, so the backfill is idempotent.
    """
    target.replace(to_staging_rows(messages, MARKETS, year).select(*MARKETS.columns))


def summarize_by_day(quotes: DataFrame) -> DataFrame:
    """Return the quote count, distinct exchange count and latest update time for each day."""
    return quotes.groupBy(utc_day("updated").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("exchangeId").alias("exchange_count"),
        F.max("updated").alias("last_updated"),
    )
