"""Data quality report jobs. Each one runs against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.feeds import MARKET_KEY, MARKETS
from quoteloom.plans.flow import stage_responses
from quoteloom.plans.star import WIDE_TABLE, load, refresh
from quoteloom.quality import (
    keys,
    layers,
    marts,
    messages,
    polls,
    profile,
    quotes,
    repair,
)
from quoteloom.session import scratch_folder
from quoteloom.sources.tables import (
    read_responses,
    read_staged,
    read_staging,
    stream_responses,
)
from quoteloom.sources.topics import FileTopics
from quoteloom.sources.warehouse import Warehouse


def poll_health(spark: SparkSession, data: str) -> DataFrame:
    """Count failed, unusable and successful polls by feed and hour."""
    return polls.poll_health(read_responses(spark, data))


def endpoint_outages(spark: SparkSession, data: str) -> DataFrame:
    """List periods of consecutive failed requests for each endpoint."""
    return polls.endpoint_outages(read_responses(spark, data))


def field_quality_report(spark: SparkSession, data: str) -> DataFrame:
    """Count how often each feed field is absent, is null or fails to cast."""
    return messages.field_quality(FileTopics(spark, data).read())


def schema_drift_report(spark: SparkSession, data: str) -> DataFrame:
    """List fields sent by the provider that are not declared in the feed schemas."""
    return messages.schema_drift(FileTopics(spark, data).read())


def message_lateness(spark: SparkSession, data: str) -> DataFrame:
    """Report the out-of-order message count and maximum delay by topic and hour."""
    return messages.lateness(FileTopics(spark, data).read())


def staging_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile every staged column."""
    return profile.profile_staging(read_staging(spark, data))


def unmatched_market_keys(spark: SparkSession, data: str) -> DataFrame:
    """List the unmatched join keys that cause the wide join to drop market rows."""
    return keys.unmatched_market_keys(read_staging(spark, data))


def join_fanout_report(spark: SparkSession, data: str) -> DataFrame:
    """Compute the wide join's row count per asset without running the join."""
    return keys.join_fanout(read_staging(spark, data))


def dimension_key_conflicts(spark: SparkSession, data: str) -> DataFrame:
    """List dimension keys with conflicting attribute values."""
    return keys.dimension_key_conflicts(read_staging(spark, data))


def symbol_collisions(spark: SparkSession, data: str) -> DataFrame:
    """List tickers that map to more than one currency."""
    return keys.symbol_collisions(read_staging(spark, data))


def stale_markets(spark: SparkSession, data: str) -> DataFrame:
    """Find markets that are still listed but whose quotes have stopped updating."""
    return quotes.stale_markets(read_staged(spark, data, MARKETS))


def price_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Flag quotes that deviate widely from their asset's hourly median price."""
    return quotes.price_outliers(read_staged(spark, data, MARKETS))


def star_schema_audit(spark: SparkSession, data: str) -> DataFrame:
    """Refresh a warehouse and count the fact rows each dimension join would drop or duplicate."""
    warehouse = Warehouse.scratch(spark)
    refresh(read_staging(spark, data), warehouse, time_limit=None)
    return marts.star_schema_audit(warehouse)


def reconcile_layers(spark: SparkSession, data: str) -> DataFrame:
    """Run the pipeline from responses to the wide table and reconcile record counts by layer."""
    folder = scratch_folder(spark, "layers")
    warehouse = Warehouse.scratch(spark)
    staging = stage_responses(stream_responses(spark, data), folder)
    load(staging, warehouse)
    published = FileTopics(spark, folder).read()
    return layers.reconcile(
        read_responses(spark, data), published, staging, warehouse.table(WIDE_TABLE)
    )


def repair_market_ids(spark: SparkSession, data: str) -> DataFrame:
    """Repair malformed and missing market ids, store the result and report the rules applied."""
    repaired = repair.repair_ids(read_staging(spark, data))
    stored = Warehouse.scratch(spark).replace("repaired_markets", repaired)
    return stored.select("seq", *MARKET_KEY, *repair.RULE_COLUMNS.values()).distinct()
