"""Validated, deduplicated market ticks that the metrics are built on.

Staging contains duplicate quotes, corrections with later publish sequence numbers, and invalid
values. A tick is the most recently published valid quote for a given market and timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import MARKET_KEY
from quoteloom.functions.numbers import is_finite, is_positive
from quoteloom.functions.times import HOUR, period_start, utc_day
from quoteloom.operators.joins import all_not_null
from quoteloom.operators.latest import latest


def filter_valid_quotes(markets: DataFrame, *measures: str) -> DataFrame:
    """Keep quotes with a non-null market key and timestamp, and finite positive ``measures``."""
    quotes = markets.filter(all_not_null(*MARKET_KEY, "updated"))
    for measure in measures:
        quotes = quotes.filter(is_positive(measure))
    return quotes


def _get_latest_quotes(
    quotes: DataFrame, measures: Sequence[str], **period: Column
) -> DataFrame:
    projected = quotes.select(*MARKET_KEY, "updated", "seq", *measures).withColumns(
        period
    )
    return latest(projected, [*MARKET_KEY, *period], ["updated", "seq"]).drop("seq")


def extract_ticks(markets: DataFrame, *measures: str) -> DataFrame:
    """Deduplicate valid quotes into ticks with the market key, ``updated``, ``seq`` and ``measures``.

    Quote timestamps have one-second resolution, so a market has at most 86,400 ticks per day
    regardless of its input row count. This bounds every window partitioned by market and day.
    """
    return (
        filter_valid_quotes(markets, *measures)
        .groupBy(*MARKET_KEY, "updated")
        .agg(
            F.max("seq").alias("seq"),
            *(F.max_by(name, "seq").alias(name) for name in measures)
        )
    )


def get_latest_ticks(markets: DataFrame, *measures: str, **period: Column) -> DataFrame:
    """Return each market's latest tick per ``period``, or overall if no period is given."""
    return _get_latest_quotes(
        filter_valid_quotes(markets, *measures), measures, **period
    )


def get_hourly_closes(markets: DataFrame, *measures: str) -> DataFrame:
    """Return each market's last tick per UTC hour, so it counts once regardless of poll frequency."""
    return get_latest_ticks(
        markets, *measures, hour_start=period_start("updated", HOUR)
    ).drop("updated")


def get_daily_volumes(markets: DataFrame) -> DataFrame:
    """Return each market's last quoted 24-hour volume per UTC ``day`` as ``volume_usd``.

    The value is a snapshot of a rolling total, so it is never summed over time. Zero is valid.
    """
    volume_col = "volumeUsd24Hr"
    quotes = filter_valid_quotes(markets).filter(
        is_finite(volume_col) & (F.col(volume_col) >= 0)
    )
    latest_quotes = _get_latest_quotes(quotes, [volume_col], day=utc_day("updated"))
    return latest_quotes.select(
        "day", *MARKET_KEY, F.col(volume_col).alias("volume_usd")
    )
