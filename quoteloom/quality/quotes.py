"""Staleness and price outlier checks for market quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.analytics.ticks import extract_ticks
from quoteloom.feeds import MARKET_KEY
from quoteloom.functions.times import HOUR, period_index, whole_seconds_between
from quoteloom.operators.joins import all_not_null, join_lookup
from quoteloom.operators.median import exact_median


def stale_markets(markets: DataFrame, max_age: int = HOUR) -> DataFrame:
    """Return markets whose latest quote was missing or over ``max_age`` seconds old at last poll."""
    age = F.col("age_seconds")
    return (
        markets.filter(all_not_null(*MARKET_KEY))
        .groupBy(*MARKET_KEY)
        .agg(
            F.max("polled_at").alias("last_polled_at"),
            F.max("updated").alias("last_updated"),
        )
        .withColumn(
            "age_seconds", whole_seconds_between("last_updated", "last_polled_at")
        )
        .filter(age.isNull() | (age > max_age))
    )


def price_outliers(
    markets: DataFrame,
    min_ratio: float = 0.8,
    max_ratio: float = 1.25,
    min_ticks: int = 5,
) -> DataFrame:
    """Return ticks priced outside ``min_ratio`` to ``max_ratio`` times the asset's hourly median.

    Hours with fewer than ``min_ticks`` ticks for the asset have no reliable median and are skipped.
    """
    group_keys = ["baseId", "hour"]
    prices = extract_ticks(markets, "priceUsd").withColumn(
        "hour", period_index("updated", HOUR)
    )
    hourly_medians = exact_median(prices, group_keys, "priceUsd").filter(
        F.col("count") >= min_ticks
    )
    price_ratios = join_lookup(prices, hourly_medians, group_keys).select(
        "seq",
        *MARKET_KEY,
        "updated",
        "priceUsd",
        F.col("median").alias("median_price"),
        F.try_divide("priceUsd", "median").alias("ratio"),
    )
    return price_ratios.filter(~F.col("ratio").between(min_ratio, max_ratio))
