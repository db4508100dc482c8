"""Asset log returns, betas and correlations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.analytics.ticks import extract_ticks
from quoteloom.functions.times import HOUR, period_index
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.median import exact_median

PERIOD_SECONDS = 4 * HOUR
MIN_PERIODS = 8


def compute_period_returns(
    markets: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Compute the tick count and the ``log_return`` of the median price per asset and period.

    The return is null if the immediately preceding period has no price.
    """
    prices = extract_ticks(markets, "priceUsd").withColumn(
        "period", period_index("updated", period_seconds)
    )
    asset_window = Window.partitionBy("baseId").orderBy("period")
    is_consecutive = F.lag("period").over(asset_window) == F.col("period") - 1
    growth = F.col("median") / F.lag("median").over(asset_window)
    return exact_median(prices, ["baseId", "period"], "priceUsd").select(
        "baseId",
        "period",
        F.col("count").alias("ticks"),
        F.when(is_consecutive, F.ln(growth)).alias("log_return"),
    )


def _filter_most_quoted(returns: DataFrame, top_n: int) -> DataFrame:
    """Filter returns to the ``top_n`` assets by tick count."""
    tick_counts = returns.groupBy("baseId").agg(F.sum("ticks").alias("ticks"))
    top_assets = (
        tick_counts.orderBy(F.desc("ticks"), "baseId").limit(top_n).select("baseId")
    )
    return returns.join(top_assets, "baseId")


def _select_return_series(
    returns: DataFrame, asset_col: str, return_col: str
) -> DataFrame:
    non_null = returns.filter(F.col("log_return").isNotNull())
    return non_null.select(
        "period",
        F.col("baseId").alias(asset_col),
        F.col("log_return").alias(return_col),
    )


def _is_non_constant(col_name: str) -> Column:
    """Check that a column varies. Unlike variance, min and max have no floating-point error."""
    return F.min(col_name) < F.max(col_name)


def _correlation() -> Column:
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return F.when(_is_non_constant("x") & _is_non_constant("y"), pearson).alias(
        "correlation"
    )


def compute_betas(markets: DataFrame, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Compute each asset's beta and return correlation against the most quoted asset."""
    returns = checkpoint(compute_period_returns(markets)).frame
    beta = F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    return (
        _select_return_series(returns, "baseId", "y")
        .join(
            _select_return_series(_filter_most_quoted(returns, 1), "benchmark_id", "x"),
            "period",
        )
        .filter(F.col("baseId") != F.col("benchmark_id"))
        .groupBy("baseId", "benchmark_id")
        .agg(
            F.count("*").alias("periods"),
            F.when(_is_non_constant("x"), beta).alias("beta"),
            _correlation(),
        )
        .filter(F.col("periods") >= min_periods)
    )


def compute_correlation_matrix(
    markets: DataFrame, top_n: int = 100, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Compute the return correlation matrix of the most quoted assets, one row per asset pair.

    The all-pairs join is intentional, and ``top_n`` bounds the matrix size regardless of input size.
    """
    top_asset_returns = _filter_most_quoted(
        checkpoint(compute_period_returns(markets)).frame, top_n
    )
    return (
        _select_return_series(top_asset_returns, "asset_a", "x")
        .join(_select_return_series(top_asset_returns, "asset_b", "y"), "period")
        .filter(F.col("asset_a") < F.col("asset_b"))
        .groupBy("asset_a", "asset_b")
        .agg(F.count("*").alias("periods"), _correlation())
        .filter(F.col("periods") >= min_periods)
    )
