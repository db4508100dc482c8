"""Conversion between binary messages and typed rows, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import Feed
from quoteloom.functions.casts import cast_to_type
from quoteloom.functions.json_text import parse_object
from quoteloom.functions.times import is_in_year


def decode(messages: DataFrame) -> DataFrame:
    """Add ``message``, the payload decoded as UTF-8. Invalid bytes are replaced with U+FFFD."""
    return messages.withColumn(
        "message", F.make_valid_utf8(F.col("value").cast("string"))
    )


def parse_records(
    decoded_df: DataFrame, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Parse each message into ``record``: the given fields as strings, or a map of all fields.

    ``record`` is null if the message is not a JSON object. It is emitted by a single-row generator,
    which blocks predicate pushdown, so each message is parsed once however many filters follow.
    """
    record = parse_object(F.col("message"), field_names)
    return decoded_df.withColumn("record", F.explode_outer(F.array(record)))


def parse_feed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Filter messages to the feed's topic and parse each into a ``record`` of string fields."""
    return parse_records(
        decode(messages.filter(F.col("topic") == feed.name)), feed.columns
    )


def flatten(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Select ``seq``, ``polled_at`` and one string column per feed field."""
    return parsed_df.select(
        "seq", "polled_at", *(f"record.{name}" for name in feed.fields)
    )


def cast_fields(df: DataFrame, feed: Feed) -> DataFrame:
    return df.withColumns(
        {name: cast_to_type(F.col(name), dtype) for name, dtype in feed.fields.items()}
    )


def filter_by_year(df: DataFrame, feed: Feed, year: int | None) -> DataFrame:
    """Keep rows updated in a UTC year, or all rows if ``year`` is None or the feed has no time field."""
    if year is None or feed.time_field is None:
        return df
    return df.filter(is_in_year(F.col(feed.time_field), year))


def to_staging_rows(
    messages: DataFrame, feed: Feed, year: int | None = None
) -> DataFrame:
    """Convert the feed's messages to typed staging rows. Malformed messages yield all-null fields."""
    return filter_by_year(
        cast_fields(flatten(parse_feed(messages, feed), feed), feed), feed, year
    )


def encode(df: DataFrame, feed: Feed) -> DataFrame:
    """Serialise staging rows to messages that round-trip through ``to_staging_rows``."""
    fields = [
        F.unix_millis(name).alias(name) if dtype == "timestamp" else F.col(name)
        for name, dtype in feed.fields.items()
    ]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(
        "seq",
        F.lit(feed.name).alias("topic"),
        "polled_at",
        value.cast("binary").alias("value"),
    )
