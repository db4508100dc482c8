"""Readers for the Parquet tables in a data folder, each stored as ``<folder>/<name>.parquet``.

A table may be one file or a folder of files. Schemas are declared, never inferred.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quoteloom.feeds import FEEDS, Feed
from quoteloom.sources import files

RESPONSES_TABLE = "api_responses"
RESPONSE_SCHEMA = "response_id bigint, feed string, url string, polled_at timestamp, status int, body string"


class Staging(NamedTuple):
    """The staging tables, one DataFrame per feed."""

    assets: DataFrame
    rates: DataFrame
    exchanges: DataFrame
    markets: DataFrame

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Staging":
        return Staging(*map(func, self))


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet table as a stream. ``options`` are passed to Spark's file source."""
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so match a single file with a glob.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).parquet(
        table_path(folder, RESPONSES_TABLE)
    )


def stream_responses(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(folder, RESPONSES_TABLE), RESPONSE_SCHEMA, **options
    )


def read_staged(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return spark.read.schema(feed.staged_schema).parquet(
        table_path(folder, feed.staged_table)
    )


def stream_staged(
    spark: SparkSession, folder: str, feed: Feed, **options: str
) -> DataFrame:
    path = table_path(folder, feed.staged_table)
    return stream_parquet(spark, path, feed.staged_schema, **options)


def read_staging(spark: SparkSession, folder: str) -> Staging:
    return Staging(
        **{name: read_staged(spark, folder, feed) for name, feed in FEEDS.items()}
    )
