"""Streaming job entry points. Each processes all input in a data folder into a new folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.feeds import ASSETS, EXCHANGES, MARKETS, RATES, Feed
from quoteloom.session import scratch_folder
from quoteloom.sources.jdbc import Database
from quoteloom.sources.tables import read_staging, stream_responses, stream_staged
from quoteloom.sources.topics import FileTopics
from quoteloom.streaming import (
    alerts,
    conversion,
    current,
    dedup,
    enrich,
    frequent,
    ingest,
    monitor,
    producer,
    quarantine,
    sessions,
    windows,
)
from quoteloom.streaming.sinks import checkpoint_path


def _staged(spark: SparkSession, data: str, feed: Feed) -> DataFrame:
    consumer = ingest.stage_feed(
        FileTopics(spark, data), feed, scratch_folder(spark, "staging")
    )
    return consumer.finish().select(*feed.columns)


def publish_snapshots(spark: SparkSession, data: str) -> DataFrame:
    """Publish every record of every valid poll response to its feed's topic."""
    topics = FileTopics(spark, scratch_folder(spark, "topics"))
    producer.publish_responses(
        stream_responses(spark, data), topics, checkpoint_path(topics.path)
    )
    published = topics.read("response_id bigint, element_index int")
    return published.select(
        "response_id", "element_index", "topic", F.col("value").cast("string")
    )


def monitor_topics(spark: SparkSession, data: str) -> DataFrame:
    """Consume all four topics as one stream and show their raw messages."""
    return monitor.monitor(
        FileTopics(spark, data), scratch_folder(spark, "monitor")
    ).finish()


def ingest_assets(spark: SparkSession, data: str) -> DataFrame:
    """Parse the assets topic and append the typed records to their staging table."""
    return _staged(spark, data, ASSETS)


def ingest_rates(spark: SparkSession, data: str) -> DataFrame:
    """Parse the rates topic and append the typed records to their staging table."""
    return _staged(spark, data, RATES)


def ingest_exchanges(spark: SparkSession, data: str) -> DataFrame:
    """Parse the exchanges topic and append the default year's records to their staging table."""
    return _staged(spark, data, EXCHANGES)


def ingest_markets(spark: SparkSession, data: str) -> DataFrame:
    """Parse the markets topic and append the default year's quotes to their staging table."""
    return _staged(spark, data, MARKETS)


def jdbc_append_sink(
    spark: SparkSession, data: str, database: Database | None = None
) -> DataFrame:
    """Append the parsed rates topic to a JDBC table, using an embedded database by default."""
    consumer = ingest.stage_feed_in_database(
        FileTopics(spark, data),
        RATES,
        database or Database.embedded(spark),
        checkpoint=scratch_folder(spark, "database-ingest"),
    )
    return consumer.finish().select(*RATES.columns)


def quarantine_messages(spark: SparkSession, data: str) -> DataFrame:
    """Stage valid messages and quarantine the rest, each with a rejection reason."""
    folder = scratch_folder(spark, "screened")
    rejected = quarantine.stage_or_quarantine(FileTopics(spark, data), folder).finish()
    return rejected.select("seq", "topic", "reason")


def stream_dedup_markets(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate market quotes and stage them."""
    path = scratch_folder(spark, "quotes")
    return dedup.stage_unseen_quotes(FileTopics(spark, data), path).finish()


def stream_topic_throughput(spark: SparkSession, data: str) -> DataFrame:
    """Count messages and bytes per topic and minute."""
    path = scratch_folder(spark, "throughput")
    return windows.topic_throughput(FileTopics(spark, data), path).finish()


def stream_sliding_prices(spark: SparkSession, data: str) -> DataFrame:
    """Compute each asset's price statistics over 15-minute windows, sliding by five minutes."""
    path = scratch_folder(spark, "sliding-prices")
    return windows.sliding_prices(FileTopics(spark, data), path).finish()


def stream_candles(spark: SparkSession, data: str) -> DataFrame:
    """Build five-minute candles per market, routing late quotes to a separate output."""
    markets = stream_staged(spark, data, MARKETS)
    return windows.live_candles(markets, scratch_folder(spark, "candles")).finish()


def stream_current_markets(spark: SparkSession, data: str) -> DataFrame:
    """Maintain the latest quote for each market."""
    path = scratch_folder(spark, "current-markets")
    return current.current_markets(FileTopics(spark, data), path).finish()


def stream_price_alerts(spark: SparkSession, data: str) -> DataFrame:
    """Raise an alert whenever an asset's price has moved two percent since its last alert."""
    return alerts.price_alerts(
        FileTopics(spark, data), scratch_folder(spark, "alerts")
    ).finish()


def stream_market_rate_join(spark: SparkSession, data: str) -> DataFrame:
    """Convert live quotes to USD with a rate at most ten minutes old."""
    folder = scratch_folder(spark, "conversion")
    return conversion.convert_live_quotes(FileTopics(spark, data), folder).finish()


def stream_enrich_markets(spark: SparkSession, data: str) -> DataFrame:
    """Enrich live quotes with names from the staging tables."""
    topics = FileTopics(spark, data)
    staging = read_staging(spark, data)
    return enrich.enrich_live_quotes(
        topics, staging, scratch_folder(spark, "labelled")
    ).finish()


def stream_exchange_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Sessionize each exchange's quotes with a 30-minute inactivity gap."""
    markets = stream_staged(spark, data, MARKETS)
    return sessions.exchange_sessions(
        markets, scratch_folder(spark, "sessions")
    ).finish()


def frequent_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Find the trading pairs that make up at least half a percent of the market stream."""
    markets = stream_staged(spark, data, MARKETS)
    return frequent.frequent_pairs(
        markets, scratch_folder(spark, "frequent-pairs")
    ).finish()
