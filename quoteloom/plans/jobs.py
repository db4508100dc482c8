"""Batch jobs that each run once over a data folder and write new tables in the shared folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quoteloom.feeds import ASSETS, DEFAULT_YEAR, EXCHANGES, MARKETS
from quoteloom.plans import (
    dimensions,
    flow,
    incremental,
    point_in_time,
    star,
    upkeep,
    wide,
)
from quoteloom.plans.archive import ArchivedStagingTables
from quoteloom.session import scratch_folder
from quoteloom.sources.tables import read_staged, read_staging, stream_responses
from quoteloom.sources.topics import FileTopics
from quoteloom.sources.warehouse import Warehouse

ARCHIVE_CUTOFF = datetime(2024, 12, 29, tzinfo=UTC)


def _rebuild_mart(spark: SparkSession, data: str, mart: star.Mart) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    star.load(read_staging(spark, data), warehouse)
    star.rebuild(warehouse, mart)
    return warehouse.table(mart.name)


def extract_wide(spark: SparkSession, data: str) -> DataFrame:
    """Join the four staging tables into the deduplicated wide table and show a preview."""
    return wide.extract(read_staging(spark, data))


def row_cap(
    spark: SparkSession, data: str, limit: int = wide.EXTRACT_LIMIT
) -> DataFrame:
    """Extract at most ``limit`` rows of the wide table."""
    return wide.build_wide_table(read_staging(spark, data), limit)


def load_wide(
    spark: SparkSession, data: str, table: str = star.WIDE_TABLE
) -> DataFrame:
    """Export the wide table as Parquet and append the files to a warehouse table."""
    warehouse = Warehouse.scratch(spark)
    star.load(read_staging(spark, data), warehouse, table)
    return warehouse.table(table)


def dim_assets(spark: SparkSession, data: str) -> DataFrame:
    """Load the wide table and rebuild the asset dimension from it."""
    return _rebuild_mart(spark, data, star.DIM_ASSETS)


def dim_rates(spark: SparkSession, data: str) -> DataFrame:
    """Load the wide table and rebuild the quote currency dimension from it."""
    return _rebuild_mart(spark, data, star.DIM_RATES)


def dim_exchanges(spark: SparkSession, data: str) -> DataFrame:
    """Load the wide table and rebuild the exchange dimension from it."""
    return _rebuild_mart(spark, data, star.DIM_EXCHANGES)


def fact_markets(spark: SparkSession, data: str) -> DataFrame:
    """Load the wide table and rebuild the market fact table from it."""
    return _rebuild_mart(spark, data, star.FACT_MARKETS)


def refresh_star_schema(spark: SparkSession, data: str) -> DataFrame:
    """Run the full batch refresh and count the rows and distinct keys of the five tables."""
    warehouse = Warehouse.scratch(spark)
    star.refresh(read_staging(spark, data), warehouse, time_limit=None)
    return star.row_and_key_counts(warehouse)


def responses_to_star_schema(spark: SparkSession, data: str) -> DataFrame:
    """Load poll responses through topics and staging into the star schema; return the fact table."""
    warehouse = Warehouse.scratch(spark)
    flow.catch_up(
        stream_responses(spark, data), scratch_folder(spark, "flow"), warehouse
    )
    return warehouse.table(star.FACT_MARKETS.name)


def incremental_fact_merge(spark: SparkSession, data: str) -> DataFrame:
    """Build the fact table incrementally, appending only the new rows for each poll date."""
    return incremental.load_fact_incrementally(
        read_staging(spark, data), scratch_folder(spark, "fact")
    ).read()


def asof_fact_markets(spark: SparkSession, data: str) -> DataFrame:
    """Write a fact table that joins each quote to its dimensions as of its poll time."""
    fact = point_in_time.build_point_in_time_fact(read_staging(spark, data))
    return Warehouse.scratch(spark).replace("fact_markets_as_polled", fact)


def current_exchanges(spark: SparkSession, data: str) -> DataFrame:
    """Write an exchange dimension with one row per id."""
    current = dimensions.current_exchanges(read_staged(spark, data, EXCHANGES))
    return Warehouse.scratch(spark).replace("current_exchanges", current)


def asset_history(spark: SparkSession, data: str) -> DataFrame:
    """Write an SCD Type 2 asset dimension with a validity period for each version."""
    history = dimensions.asset_history(read_staged(spark, data, ASSETS))
    return Warehouse.scratch(spark).replace("asset_history", history)


def upsert_current_assets(spark: SparkSession, data: str) -> DataFrame:
    """Initialize the current assets table from staging and upsert the assets topic into it."""
    current = dimensions.CurrentAssetsTable(
        spark, scratch_folder(spark, "current-assets")
    )
    current.merge_staged(read_staged(spark, data, ASSETS))
    current.merge_messages(FileTopics(spark, data).read())
    return current.read()


def compact_staged_markets(spark: SparkSession, data: str) -> DataFrame:
    """Rewrite the markets table partitioned by day, removing duplicates from polling and retried writes."""
    markets = read_staged(spark, data, MARKETS)
    return upkeep.compact(markets, scratch_folder(spark, "compacted")).read()


def backfill_markets_year(
    spark: SparkSession, data: str, year: int = DEFAULT_YEAR + 1, runs: int = 2
) -> DataFrame:
    """Backfill a copy of staging with a year that the consumer filtered out, and summarize each day.

    The backfill runs ``runs`` times to simulate retries; it is idempotent.
    """
    target = upkeep.open_daily_quotes_table(spark, scratch_folder(spark, "markets"))
    target.replace(read_staged(spark, data, MARKETS).select(*MARKETS.columns))
    for _ in range(runs):
        upkeep.backfill(target, FileTopics(spark, data).read(), year)
    return upkeep.summarize_by_day(target.read())


def archive_staging(
    spark: SparkSession, data: str, cutoff: datetime = ARCHIVE_CUTOFF, runs: int = 2
) -> DataFrame:
    """Archive old rows from a copy of staging and report where each row is stored.

    The job runs ``runs`` times to simulate retries; it is idempotent.
    """
    tables = ArchivedStagingTables(spark, scratch_folder(spark, "archived-staging"))
    tables.start_from(read_staging(spark, data))
    for _ in range(runs):
        tables.archive_before(cutoff)
    return tables.whereabouts()
