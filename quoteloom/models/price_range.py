"""Next-day price range forecasts for each market."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.analytics.ticks import extract_ticks
from quoteloom.feeds import MARKET_KEY
from quoteloom.functions.numbers import log_ratio
from quoteloom.functions.times import utc_day
from quoteloom.models.regression import fit_least_squares
from quoteloom.operators.lineage import checkpoint

FORECAST_START_DATE = date(2024, 12, 30)

# Ranges are modelled as ln(range + _LOG_OFFSET), which stays finite on days with a zero range.
_LOG_OFFSET = 0.001
_RIDGE_PENALTY = 100


def _log_transform(price_range: str) -> Column:
    return F.ln(F.col(price_range) + _LOG_OFFSET)


def _build_examples(markets: DataFrame, min_ticks: int) -> DataFrame:
    """Build lagged features per market and day, requiring ``min_ticks`` that day and the day before."""
    price = F.col("priceUsd")
    quartiles = F.percentile(F.ln(price), [0.25, 0.75])
    daily_ranges = (
        extract_ticks(markets, "priceUsd")
        .groupBy(*MARKET_KEY, utc_day("updated").alias("day"))
        .agg(
            F.count("*").alias("ticks"),
            log_ratio(F.max(price), F.min(price)).alias("actual_range"),
            (quartiles[1] - quartiles[0]).alias("core_range"),
        )
        .filter(F.col("ticks") >= min_ticks)
    )
    market_window = Window.partitionBy(*MARKET_KEY).orderBy(F.unix_date("day"))
    history_window = market_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_ranges.select(
        *MARKET_KEY,
        "day",
        F.lag("actual_range").over(market_window).alias("previous_range"),
        "actual_range",
        F.lag("day").over(market_window).alias("previous_day"),
        F.lag(F.ln("ticks")).over(market_window).alias("activity"),
        F.avg(_log_transform("actual_range")).over(history_window).alias("usual_range"),
        F.avg(_log_transform("core_range")).over(history_window).alias("usual_core"),
    ).filter(F.col("previous_day") == F.date_sub("day", 1))


def forecast_ranges(
    markets: DataFrame, forecast_from: date = FORECAST_START_DATE, min_ticks: int = 5
) -> DataFrame:
    """Return ``predicted_range``, ln(high / low), per market and day from ``forecast_from`` on.

    A baseline regression on the previous day's range is trained on the earlier days. A single
    outlier quote can determine a day's range, so a ridge regression on the residuals corrects the
    baseline with more robust features: tick count, historical mean range and historical mean
    interquartile range. Without training data, the forecast falls back to the previous range.
    """
    examples = checkpoint(_build_examples(markets, min_ticks)).frame
    train_df = examples.filter(F.col("day") < forecast_from)
    target = _log_transform("actual_range")
    previous = _log_transform("previous_range")
    features = [previous, F.col("activity"), F.col("usual_range"), F.col("usual_core")]
    baseline = fit_least_squares(train_df, target, [previous])
    forecast = F.coalesce(
        baseline
        + fit_least_squares(train_df, target - baseline, features, _RIDGE_PENALTY),
        previous,
    )
    predicted = F.greatest(F.exp(forecast) - _LOG_OFFSET, F.lit(0.0)).alias(
        "predicted_range"
    )
    return examples.filter(F.col("day") >= forecast_from).select(
        *MARKET_KEY, "day", "previous_range", "actual_range", predicted
    )
