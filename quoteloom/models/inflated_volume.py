"""Score exchanges for volume that their trade counts and price moves do not explain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.analytics.ticks import filter_valid_quotes
from quoteloom.feeds import MARKET_KEY
from quoteloom.functions.numbers import log_ratio
from quoteloom.models.regression import fit_least_squares
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.latest import get_latest_polled
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.stack import union_with_label

SUSPICIOUS_SCORE_THRESHOLD = 3.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Floor on the spread of ln(volume): legitimate exchanges vary this much even if a sample does not.
_MIN_SPREAD = 0.25


def _compute_market_stats(markets: DataFrame) -> DataFrame:
    """Compute each market's typical volume, trades and price spread, using quartiles to resist outliers."""
    trades = F.col("tradesCount24Hr")
    price_quartiles = F.percentile_approx("priceUsd", [0.25, 0.75])
    quotes = filter_valid_quotes(markets, "priceUsd", "volumeUsd24Hr")
    return (
        quotes.select(*MARKET_KEY, "updated", "priceUsd", "volumeUsd24Hr", trades)
        .distinct()
        .groupBy(*MARKET_KEY)
        .agg(
            F.percentile_approx("volumeUsd24Hr", 0.5).alias("volume"),
            F.log1p(F.percentile_approx(F.when(trades >= 0, trades), 0.5)).alias(
                "log_trades"
            ),
            F.ln(log_ratio(price_quartiles[1], price_quartiles[0]) + 0.001).alias(
                "log_moves"
            ),
        )
    )


def _with_excess_volume(markets: DataFrame, features: list[Column]) -> DataFrame:
    """Add ``excess``, the residual of ln(volume) regressed on ``features``.

    Inflated markets bias the initial fit, so the model is refitted without the markets that lie
    more than two standard deviations above it.
    """
    log_volume = F.ln("volume")
    initial_residual = log_volume - fit_least_squares(markets, log_volume, features)
    spread = max(
        markets.agg(F.stddev_pop(initial_residual)).first()[0] or 0, _MIN_SPREAD
    )
    expected_log_volume = fit_least_squares(
        markets.filter(initial_residual <= 2 * spread), log_volume, features
    )
    return markets.withColumn("excess", log_volume - expected_log_volume)


def score_volume_inflation(markets: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return one row per exchange with valid quotes, scoring how anomalous its volume is.

    ``inflation`` is the factor by which its markets' volumes typically exceed the expected ones.
    ``score`` is that excess in robust standard deviations among exchanges with the same
    ``evidence``: trade counts and price moves, or price moves alone (a much weaker signal) for
    exchanges that report no counts. ``reported_volume_usd`` is the latest self-reported volume.
    """
    market_stats = checkpoint(_compute_market_stats(markets)).frame
    with_trade_counts = market_stats.filter(F.col("log_trades").isNotNull())
    reporting_exchanges = with_trade_counts.select("exchangeId").distinct()
    price_only_residuals = _with_excess_volume(market_stats, [F.col("log_moves")])
    residuals = union_with_label(
        "evidence",
        {
            "trades_and_prices": _with_excess_volume(
                with_trade_counts, [F.col("log_trades"), F.col("log_moves")]
            ),
            "prices": join_lookup(
                price_only_residuals, reporting_exchanges, ["exchangeId"], "anti"
            ),
        },
    )
    by_exchange = residuals.groupBy("exchangeId", "evidence").agg(
        F.count("*").alias("markets"),
        F.sum("volume").alias("volume_usd"),
        F.avg("excess").alias("excess"),
    )
    quartiles = F.percentile_approx("excess", [0.25, 0.5, 0.75])
    spread = F.greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
    peer_stats = by_exchange.groupBy("evidence").agg(
        quartiles[1].alias("usual"), spread.alias("spread")
    )
    reported_volumes = get_latest_polled(exchanges, "exchangeId", "name", "volumeUsd")
    score = (F.col("excess") - F.col("usual")) / F.col("spread")
    return (
        join_lookup(by_exchange, peer_stats, ["evidence"])
        .join(reported_volumes, "exchangeId", "left")
        .select(
            "exchangeId",
            "name",
            "evidence",
            "markets",
            F.col("volumeUsd").alias("reported_volume_usd"),
            "volume_usd",
            (F.col("volume_usd") * F.exp(-F.col("excess"))).alias(
                "expected_volume_usd"
            ),
            F.exp("excess").alias("inflation"),
            score.alias("score"),
            (score >= SUSPICIOUS_SCORE_THRESHOLD).alias("suspicious"),
        )
    )
