"""A validating consumer that quarantines invalid messages with a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import DEFAULT_YEAR, FEEDS, Feed
from quoteloom.functions.casts import to_timestamp
from quoteloom.functions.times import is_in_year
from quoteloom.operators.joins import all_not_null
from quoteloom.operators.records import (
    cast_fields,
    decode,
    flatten,
    parse_records,
    parse_feed,
)
from quoteloom.sources.tables import table_path
from quoteloom.sources.topics import Topics
from quoteloom.streaming.sinks import StreamHandle, append_to

QUARANTINE_TABLE = "quarantine"


def _rejection_reason(feed: Feed, year: int | None) -> Column:
    """Return the first rejection reason for a parsed message of the feed, or null if valid."""
    reason = (
        F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "empty")
        .when(F.col("record").isNull(), "malformed")
        .when(~all_not_null(*(f"record.{name}" for name in feed.key)), "no_key")
    )
    if feed.time_field:
        event_time = to_timestamp(F.col("record")[feed.time_field])
        reason = reason.when(event_time.isNull(), "bad_time")
        if year is not None:
            reason = reason.when(~is_in_year(event_time, year), "wrong_year")
    return reason


def get_accepted_records(
    messages: DataFrame, feed: Feed, year: int | None
) -> DataFrame:
    valid_messages = parse_feed(messages, feed).filter(
        _rejection_reason(feed, year).isNull()
    )
    return cast_fields(flatten(valid_messages, feed), feed)


def get_rejected_messages(messages: DataFrame, year: int | None) -> DataFrame:
    """Return the invalid messages of all feeds, keeping their raw payloads for replay."""
    required_fields = {
        name for f in FEEDS.values() for name in (*f.key, f.time_field) if name
    }
    reasons = (
        F.when(F.col("topic") == feed.name, _rejection_reason(feed, year))
        for feed in FEEDS.values()
    )
    return (
        parse_records(decode(messages), sorted(required_fields))
        .select(
            "seq", "topic", "polled_at", "value", F.coalesce(*reasons).alias("reason")
        )
        .filter(F.col("reason").isNotNull())
    )


def stage_or_quarantine(
    topics: Topics,
    folder: str,
    every: str | None = None,
    year: int | None = DEFAULT_YEAR,
) -> StreamHandle[DataFrame]:
    """Append each message exactly once to its staging table or the quarantine table. Each table
    has its own query and checkpoint. The returned handle reads the quarantine table."""
    rejected = get_rejected_messages(topics.stream(FEEDS), year)
    quarantine = append_to(rejected, table_path(folder, QUARANTINE_TABLE), every)
    queries = list(quarantine.queries)
    for feed in FEEDS.values():
        accepted = get_accepted_records(topics.stream([feed.name]), feed, year)
        queries += append_to(
            accepted, table_path(folder, feed.staged_table), every
        ).queries
    return StreamHandle(queries, quarantine.read)
