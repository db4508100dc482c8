"""Daily traded volume by market, exchange and quote currency type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.analytics.ticks import get_daily_volumes
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.latest import get_latest_polled
from quoteloom.operators.ranking import with_rank_and_share


def compute_market_shares(markets: DataFrame) -> DataFrame:
    """Compute each market's daily volume share and rank within its exchange."""
    volumes = get_daily_volumes(markets)
    share_col = "percent_exchange_volume"
    rank_col = "market_rank"
    ranked = with_rank_and_share(
        volumes, ["day", "exchangeId"], "volume_usd", rank_col, share_col
    )
    return ranked.select(*volumes.columns, share_col, rank_col)


def rank_exchanges_by_volume(markets: DataFrame) -> DataFrame:
    """Compute each exchange's daily volume, share of total volume and rank."""
    volumes = (
        get_daily_volumes(markets)
        .groupBy("day", "exchangeId")
        .agg(F.count("*").alias("markets"), F.sum("volume_usd").alias("volume_usd"))
    )
    share_col = "percent_total_volume"
    rank_col = "exchange_rank"
    ranked = with_rank_and_share(volumes, ["day"], "volume_usd", rank_col, share_col)
    return ranked.select(*volumes.columns, share_col, rank_col)


def venue_concentration(markets: DataFrame) -> DataFrame:
    """Measure the concentration of each asset's daily volume across exchanges.

    ``effective_exchanges`` is the inverse Herfindahl index: the number of equal-sized exchanges
    that would give the same concentration. Exchanges with no volume are excluded.
    """
    volume = F.col("volume_usd")
    exchange_volumes = (
        get_daily_volumes(markets)
        .filter(volume > 0)
        .groupBy("day", "baseId", "exchangeId")
        .agg(F.sum(volume).alias("volume_usd"))
    )
    return exchange_volumes.groupBy("day", "baseId").agg(
        F.count("*").alias("exchanges"),
        F.sum(volume).alias("volume_usd"),
        (100 * F.max(volume) / F.sum(volume)).alias("largest_share_percent"),
        F.try_divide(F.sum(volume) ** 2, F.sum(volume**2)).alias("effective_exchanges"),
    )


def volume_rollup(markets: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate daily volume by exchange and quote currency type, with both subtotals and a total."""
    quote_types = get_latest_polled(rates, "id", "type").toDF("quoteId", "quote_type")
    volumes = join_lookup(get_daily_volumes(markets), quote_types, ["quoteId"], "left")
    # Must be ordered by grouping_id, which sets a bit for each column left out of the grouping set.
    grouping_sets = {
        "detail": ["day", "exchangeId", "quote_type"],
        "exchange": ["day", "exchangeId"],
        "quote_type": ["day", "quote_type"],
        "total": ["day"],
    }
    return (
        volumes.fillna({"quote_type": "unknown"})
        .groupingSets(list(grouping_sets.values()), *grouping_sets["detail"])
        .agg(
            F.get(F.lit(list(grouping_sets)), F.grouping_id().cast("int")).alias(
                "level"
            ),
            F.count("*").alias("markets"),
            F.count_distinct("baseId").alias("assets"),
            F.sum("volume_usd").alias("volume_usd"),
        )
        .select(
            "day",
            "level",
            "exchangeId",
            "quote_type",
            "markets",
            "assets",
            "volume_usd",
        )
    )
