"""Imputation of trade counts for markets that do not report them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import MARKET_KEY
from quoteloom.functions.numbers import is_positive
from quoteloom.functions.times import utc_midnight
from quoteloom.models.regression import fit_least_squares
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint

HOLDOUT_START_DATE = date(2024, 12, 30)

# Pseudo-count of zero-residual rows, which shrinks effects from small samples towards zero.
_PRIOR_ROWS = 10

# ln(1 + count) for the largest count the feed can represent.
_MAX_LOG_COUNT = 21.5


def impute_trade_counts(
    markets: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the ``predicted`` and ``reported`` trade count for each quote with a positive volume.

    ln(1 + count) is modelled as linear in ln(volume), plus an exchange effect (typical trade size
    varies by exchange) and a market effect. The model is trained only on counts polled before
    ``holdout_start`` (``split`` is train). Later counts (test) estimate the error to expect where
    the count is missing.
    """
    reported = F.col("tradesCount24Hr")
    split = (
        F.when(reported.isNull() | (reported < 0), "missing")
        .when(F.col("polled_at") < utc_midnight(holdout_start), "train")
        .otherwise("test")
    )
    quotes = checkpoint(
        markets.filter(is_positive("volumeUsd24Hr"))
        .select(
            "seq",
            *MARKET_KEY,
            "volumeUsd24Hr",
            split.alias("split"),
            reported.alias("reported")
        )
        .distinct()
    ).frame
    train_df = quotes.filter(F.col("split") == "train")
    log_count = F.log1p("reported")
    baseline = fit_least_squares(train_df, log_count, [F.ln("volumeUsd24Hr")])

    residual_aggs = F.sum(log_count - baseline).alias("excess"), F.count("*").alias(
        "rows"
    )
    market_residuals = checkpoint(
        train_df.groupBy(*MARKET_KEY).agg(*residual_aggs)
    ).frame
    exchange_effect = F.sum("excess") / (F.sum("rows") + _PRIOR_ROWS)
    exchange_effects = checkpoint(
        market_residuals.groupBy("exchangeId").agg(
            exchange_effect.alias("exchange_effect")
        )
    ).join_side
    net_residual = F.col("excess") - F.col("rows") * F.col("exchange_effect")
    market_effects = join_lookup(
        market_residuals, exchange_effects, ["exchangeId"]
    ).select(
        *MARKET_KEY,
        (net_residual / (F.col("rows") + _PRIOR_ROWS)).alias("market_effect")
    )

    scored_df = join_lookup(quotes, exchange_effects, ["exchangeId"], "left")
    scored_df = join_lookup(scored_df, market_effects, MARKET_KEY, "left")
    log_estimate = (
        baseline + F.zeroifnull("exchange_effect") + F.zeroifnull("market_effect")
    )
    predicted = F.expm1(
        F.least(F.greatest(log_estimate, F.lit(0)), F.lit(_MAX_LOG_COUNT))
    )
    return scored_df.select(
        "seq",
        "split",
        "reported",
        F.when(baseline.isNotNull(), predicted).alias("predicted"),
    )
