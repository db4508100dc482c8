"""Jobs that compute market metrics from the staging tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import (
    estimates,
    index,
    listings,
    prices,
    returns,
    series,
    volumes,
)
from quoteloom.feeds import ASSETS, EXCHANGES, MARKETS, RATES
from quoteloom.sources.tables import read_staged
from quoteloom.sources.warehouse import Warehouse


def market_cap_ranks(spark: SparkSession, data: str) -> DataFrame:
    """Recompute market cap, rank and dominance of every asset in every poll."""
    return prices.market_cap_ranks(read_staged(spark, data, ASSETS))


def quote_price_usd(spark: SparkSession, data: str) -> DataFrame:
    """Convert every quote to USD using the rate as of its poll time."""
    return prices.convert_quotes_to_usd(
        read_staged(spark, data, MARKETS), read_staged(spark, data, RATES)
    )


def asset_weighted_price(spark: SparkSession, data: str) -> DataFrame:
    """Compute each asset's hourly volume-weighted price."""
    return prices.compute_hourly_vwap(read_staged(spark, data, MARKETS))


def rolling_vwap_24h(spark: SparkSession, data: str) -> DataFrame:
    """Compute each asset's trailing 24-hour volume-weighted price at every quote time."""
    return prices.compute_rolling_vwap(read_staged(spark, data, MARKETS))


def asset_prices_in_fiat(spark: SparkSession, data: str) -> DataFrame:
    """Convert every asset's latest price to every fiat currency."""
    return prices.convert_prices_to_fiat(
        read_staged(spark, data, ASSETS), read_staged(spark, data, RATES)
    )


def top_movers(spark: SparkSession, data: str) -> DataFrame:
    """List each day's ten largest gainers and losers."""
    return prices.top_movers(read_staged(spark, data, MARKETS))


def cross_exchange_spreads(spark: SparkSession, data: str) -> DataFrame:
    """Compute each pair's hourly spread between its lowest- and highest-priced exchanges."""
    return prices.cross_exchange_spreads(read_staged(spark, data, MARKETS))


def market_volume_shares(spark: SparkSession, data: str) -> DataFrame:
    """Compute each market's daily volume share and rank on its exchange."""
    return volumes.compute_market_shares(read_staged(spark, data, MARKETS))


def exchange_volume_ranks(spark: SparkSession, data: str) -> DataFrame:
    """Compute each exchange's daily volume, share and rank."""
    return volumes.rank_exchanges_by_volume(read_staged(spark, data, MARKETS))


def venue_concentration(spark: SparkSession, data: str) -> DataFrame:
    """Measure the concentration of each asset's daily volume across exchanges."""
    return volumes.venue_concentration(read_staged(spark, data, MARKETS))


def volume_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Write the daily volume reporting table, with subtotals."""
    markets = read_staged(spark, data, MARKETS)
    rates = read_staged(spark, data, RATES)
    return Warehouse.scratch(spark).replace(
        "volume_rollup", volumes.volume_rollup(markets, rates)
    )


def market_candles(spark: SparkSession, data: str) -> DataFrame:
    """Build hourly and daily candles for every market."""
    return series.build_candles(read_staged(spark, data, MARKETS))


def filled_price_grid(spark: SparkSession, data: str) -> DataFrame:
    """Resample each market's quotes to a regular hourly series."""
    return series.forward_fill_hourly(read_staged(spark, data, MARKETS))


def price_change_24h(spark: SparkSession, data: str) -> DataFrame:
    """Compute each market's 24-hour price change at every quote time."""
    return series.compute_price_changes(read_staged(spark, data, MARKETS))


def smoothed_prices(spark: SparkSession, data: str) -> DataFrame:
    """Compute each market's exponential moving average price with a one-hour half-life."""
    return series.smoothed_prices(read_staged(spark, data, MARKETS))


def market_risk(spark: SparkSession, data: str) -> DataFrame:
    """Measure each market's daily volatility and drawdown."""
    return series.compute_daily_risk(read_staged(spark, data, MARKETS))


def asset_betas(spark: SparkSession, data: str) -> DataFrame:
    """Compute each asset's beta against the most quoted asset."""
    return returns.compute_betas(read_staged(spark, data, MARKETS))


def top_asset_correlations(spark: SparkSession, data: str) -> DataFrame:
    """Compute pairwise return correlations for the 100 most quoted assets."""
    return returns.compute_correlation_matrix(read_staged(spark, data, MARKETS))


def trading_pair_counts(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile each exchange's observed and reported trading pair counts."""
    markets = read_staged(spark, data, MARKETS)
    exchanges = read_staged(spark, data, EXCHANGES)
    return listings.reconcile_pair_counts(markets, exchanges)


def listing_changes(spark: SparkSession, data: str) -> DataFrame:
    """Detect day-over-day market listings, relistings and delistings."""
    return listings.detect_listing_changes(read_staged(spark, data, MARKETS))


def similar_exchanges(spark: SparkSession, data: str) -> DataFrame:
    """Find exchanges that list nearly the same pairs."""
    return listings.similar_exchanges(read_staged(spark, data, MARKETS))


def approx_active_markets(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct market counts per hour and over the trailing 24 hours."""
    return estimates.estimate_active_markets(read_staged(spark, data, MARKETS))


def approx_delay_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate quantiles of quote age at poll time for each exchange."""
    return estimates.estimate_delay_quantiles(read_staged(spark, data, MARKETS))


def sample_quotes_per_exchange(spark: SparkSession, data: str) -> DataFrame:
    """Take a deterministic sample of up to 100 quotes per exchange."""
    return estimates.sample_per_exchange(read_staged(spark, data, MARKETS))


def market_index(spark: SparkSession, data: str) -> DataFrame:
    """Build a daily index of the 100 largest assets, weighted by market cap."""
    return index.market_index(
        read_staged(spark, data, MARKETS), read_staged(spark, data, ASSETS)
    )
