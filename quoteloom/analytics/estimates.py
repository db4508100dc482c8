"""Low-cost approximate statistics for the full markets table, from mergeable sketches and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import MARKET_KEY, PAIR_KEY
from quoteloom.functions.times import HOUR, period_index, whole_seconds_between
from quoteloom.operators.joins import all_not_null
from quoteloom.operators.ranking import top_per_group

# A sketch keeps the 2**14 smallest hashes. Counts are exact below that cardinality and have a
# standard error of 0.8% above it.
_SKETCH_BITS = 14

# The relative rank error of a delay quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def estimate_active_markets(markets: DataFrame, window_hours: int = 24) -> DataFrame:
    """Estimate the distinct markets in each polling hour and over the trailing ``window_hours``.

    One sketch is built per hour and merged into the hours that follow. Theta sketches depend only
    on the set of markets, so row order and duplicates do not affect the result.
    """
    hourly_sketches = (
        markets.filter(all_not_null(*MARKET_KEY))
        .groupBy(period_index("polled_at", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64(*MARKET_KEY), _SKETCH_BITS).alias("sketch"),
        )
    )
    is_current_hour = F.col("age") == 0
    return (
        hourly_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_hours - 1)))
        )
        .groupBy(
            F.timestamp_seconds((F.col("hour") + F.col("age")) * HOUR).alias(
                "hour_start"
            )
        )
        .agg(
            F.max(F.when(is_current_hour, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_current_hour, F.theta_sketch_estimate("sketch"))).alias(
                "markets_hour"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
                f"markets_{window_hours}h"
            ),
        )
        .filter(all_not_null("row_count"))
    )


def estimate_delay_quantiles(markets: DataFrame) -> DataFrame:
    """Estimate quantiles of quote age at poll time, in seconds, for each exchange."""
    delay = whole_seconds_between("updated", "polled_at")
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        markets.filter(all_not_null("exchangeId", "updated"))
        .groupBy("exchangeId")
        .agg(
            F.count("*").alias("quotes"),
            F.max(delay).alias("max_delay"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def sample_per_exchange(
    markets: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a stratified random sample of up to ``sample_size`` quotes per exchange.

    Each row is weighted by the number of quotes it represents. Rows are selected by a hash of the
    publish sequence number, so retries and row order do not change the sample.
    """
    columns = ["seq", *PAIR_KEY, "priceUsd", "updated"]
    quotes = (
        markets.filter(all_not_null("exchangeId"))
        .select("exchangeId", *columns)
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), "seq")
    sampled = top_per_group(
        quotes, ["exchangeId"], [sample_hash, "seq"], sample_size, "draw"
    )
    weight = F.col("count") / F.least("count", F.lit(sample_size))
    return sampled.join(quotes.groupBy("exchangeId").count(), "exchangeId").select(
        "exchangeId", "draw", *columns, weight.alias("weight")
    )
