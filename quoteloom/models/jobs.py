"""Jobs that fit and apply each model on the staging tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.feeds import EXCHANGES, MARKETS
from quoteloom.models import inflated_volume, price_range, segments, trade_counts
from quoteloom.sources.tables import read_staged


def impute_trade_counts(spark: SparkSession, data: str) -> DataFrame:
    """Train on the markets that report trade counts and estimate a count for every quote."""
    return trade_counts.impute_trade_counts(read_staged(spark, data, MARKETS))


def forecast_price_range(spark: SparkSession, data: str) -> DataFrame:
    """Forecast each market's daily price range from the preceding days."""
    return price_range.forecast_ranges(read_staged(spark, data, MARKETS))


def cluster_markets(spark: SparkSession, data: str) -> DataFrame:
    """Segment the markets into six clusters by size, activity and price range."""
    return segments.segment_markets(read_staged(spark, data, MARKETS))


def suspicious_volume_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score exchanges for volume that trade counts and price moves do not explain."""
    markets = read_staged(spark, data, MARKETS)
    exchanges = read_staged(spark, data, EXCHANGES)
    return inflated_volume.score_volume_inflation(markets, exchanges)
