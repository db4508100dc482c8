"""Helpers for building small synthetic test inputs."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quoteloom.feeds import FEEDS, MARKETS, Feed
from quoteloom.sources.tables import RESPONSE_SCHEMA, Staging
from quoteloom.sources.topics import MESSAGE_SCHEMA

START_TIME = datetime(2024, 12, 26, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def millis(time: datetime) -> int:
    return round(time.timestamp() * 1000)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from the DDL string ``schema``, filling missing fields with null."""
    column_types = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()),
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def number_rows(
    rows: Iterable[dict], column: str = "seq", first: int = 1
) -> list[dict]:
    """Return the rows with a sequence number and ``polled_at`` timestamp added where missing."""
    return [
        {column: seq, "polled_at": START_TIME, **row}
        for seq, row in enumerate(rows, first)
    ]


def make_staged_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, feed.staged_schema, number_rows(rows))


def staging(spark: SparkSession, **rows: list[dict]) -> Staging:
    return Staging(
        **{
            name: make_staged_df(spark, feed, rows.get(name, []))
            for name, feed in FEEDS.items()
        }
    )


def make_quote(price: float = 1.0, **fields) -> dict:
    market = {"exchangeId": "x", "baseId": "a", "quoteId": "q", "updated": START_TIME}
    return {
        **market,
        "priceQuote": price,
        "priceUsd": price,
        "volumeUsd24Hr": 1.0,
        **fields,
    }


def markets(spark: SparkSession, quotes: Iterable[dict]) -> DataFrame:
    return make_staged_df(spark, MARKETS, quotes)


def make_message(topic: str, payload: dict | str | bytes | None, **columns) -> dict:
    if isinstance(payload, dict):
        payload = json.dumps(payload, default=millis)
    value = payload.encode() if isinstance(payload, str) else payload
    return {"topic": topic, "value": value, **columns}


def messages(spark: SparkSession, rows: Iterable[dict], first: int = 1) -> DataFrame:
    return frame(spark, MESSAGE_SCHEMA, number_rows(rows, first=first))


def responses(spark: SparkSession, rows: Iterable[dict], first: int = 1) -> DataFrame:
    response_rows = (
        {"feed": "rates", "url": "u", "status": 200, **row} for row in rows
    )
    return frame(
        spark, RESPONSE_SCHEMA, number_rows(response_rows, "response_id", first)
    )
