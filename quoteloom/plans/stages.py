"""Intermediate results of the staging-to-warehouse pipeline, for debugging unexpected rows."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.feeds import EXCHANGES
from quoteloom.plans import star, wide
from quoteloom.sources.tables import read_staged, read_staging
from quoteloom.sources.warehouse import Warehouse


def _join_markets_to_dimension(
    spark: SparkSession, data: str, dimension: str
) -> DataFrame:
    inputs = wide.project(read_staging(spark, data))
    versions = {dimension: getattr(inputs, dimension).distinct()}
    return wide.join_all(
        inputs.markets.distinct(), wide.build_fan_out_joins(inputs.markets, versions)
    )


def exchanges_with_update_time(spark: SparkSession, data: str) -> DataFrame:
    """Return the staged exchange rows that are eligible for the wide join."""
    return wide.filter_exchanges_with_update_time(read_staged(spark, data, EXCHANGES))


def socket_labels(spark: SparkSession, data: str) -> DataFrame:
    """Return each exchange row's socket flag in the warehouse's string format."""
    exchanges = wide.with_socket_label(read_staged(spark, data, EXCHANGES))
    return exchanges.select("seq", "exchangeId", "socket")


def quote_times_as_text(spark: SparkSession, data: str) -> DataFrame:
    """Return each quote's timestamp in the warehouse's string format."""
    return wide.format_quote_times(read_staging(spark, data)).markets.select(
        "seq", "updated"
    )


def markets_with_assets(spark: SparkSession, data: str) -> DataFrame:
    """Join the distinct quotes to every version of their base asset."""
    return _join_markets_to_dimension(spark, data, "assets")


def markets_with_rates(spark: SparkSession, data: str) -> DataFrame:
    """Join the distinct quotes to every version of their quote currency's rate."""
    return _join_markets_to_dimension(spark, data, "rates")


def markets_with_exchanges(spark: SparkSession, data: str) -> DataFrame:
    """Join the distinct quotes to every version of their exchange."""
    return _join_markets_to_dimension(spark, data, "exchanges")


def wide_rows(spark: SparkSession, data: str) -> DataFrame:
    """Return the distinct rows of all three joins, with columns renamed, without printing a preview."""
    return wide.build_wide_table(read_staging(spark, data))


def exported_wide_rows(spark: SparkSession, data: str) -> DataFrame:
    """Export the wide rows as Parquet and read the files back."""
    return spark.read.parquet(
        star.export(read_staging(spark, data), Warehouse.scratch(spark))
    )


def preview_wide_rows(spark: SparkSession, data: str) -> DataFrame:
    """Return the five-row preview that an extract prints."""
    return wide.preview(wide_rows(spark, data))
