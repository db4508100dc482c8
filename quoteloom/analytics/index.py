"""Daily market index weighted by market cap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.analytics.prices import compute_daily_closes
from quoteloom.feeds import POLL_ORDER
from quoteloom.functions.numbers import is_positive
from quoteloom.functions.times import utc_day
from quoteloom.operators.joins import all_not_null, join_lookup
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.ranking import top_per_group


def _get_index_candidates(closes: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each asset's opening ``cap`` and ``growth`` factor for the day after each close."""
    supplies = (
        assets.filter(all_not_null("id") & is_positive("supply"))
        .groupBy(
            F.col("id").alias("baseId"),
            F.date_add(utc_day("polled_at"), 1).alias("day"),
        )
        .agg(F.max_by("supply", F.struct(*POLL_ORDER)).alias("supply"))
    )
    opens = closes.select("baseId", F.date_add("day", 1), "close").toDF(
        "baseId", "day", "open"
    )
    join_keys = ["baseId", "day"]
    asset_days = opens.join(closes, join_keys, "left").join(supplies, join_keys, "full")
    supply = F.last("supply", ignorenulls=True).over(
        Window.partitionBy("baseId").orderBy("day")
    )
    growth = F.coalesce(F.col("close") / F.col("open"), F.lit(1.0)).alias("growth")
    candidates = asset_days.select(
        "day", "baseId", (F.col("open") * supply).alias("cap"), growth
    )
    return candidates.filter(F.col("cap").isNotNull())


def market_index(
    markets: DataFrame, assets: DataFrame, top_n: int = 100, base_level: float = 1000.0
) -> DataFrame:
    """Return daily constituents with their ``weight``, ``growth`` and the closing ``index_level``.

    Constituents are the ``top_n`` assets by market cap as of the start of the day: the previous
    day's close times the latest polled supply. A constituent with no close is treated as unchanged.
    """
    closes = compute_daily_closes(markets).select(
        "baseId", "day", F.col("median").alias("close")
    )
    closes = checkpoint(closes).frame
    cap_order = [F.desc("cap"), "baseId"]
    top_assets = top_per_group(
        _get_index_candidates(closes, assets), ["day"], cap_order, top_n, "place"
    )
    weight = F.try_divide("cap", F.sum("cap").over(Window.partitionBy("day"))).alias(
        "weight"
    )
    trading_day_assets = top_assets.join(closes.select("day").distinct(), "day", "semi")
    constituents = checkpoint(
        trading_day_assets.select("day", "baseId", weight, "growth")
    ).frame

    # There is only one row per day, so the unpartitioned window stays small at any scale.
    factors = constituents.groupBy("day").agg(
        F.sum(F.col("weight") * F.col("growth")).alias("factor")
    )
    level = base_level * F.product("factor").over(Window.orderBy("day"))
    return join_lookup(
        constituents, factors.select("day", level.alias("index_level")), ["day"]
    )
