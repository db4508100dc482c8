"""Asset price metrics: cross-market aggregates, currency conversions, rankings and spreads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.analytics.ticks import get_hourly_closes, get_latest_ticks, extract_ticks
from quoteloom.feeds import PAIR_KEY, POLL_ORDER
from quoteloom.functions.numbers import clamp, is_positive, percent_change
from quoteloom.functions.times import DAY, MICROS_PER_SECOND, period_index, utc_day
from quoteloom.operators.asof import join_asof
from quoteloom.operators.grouping import aggregate
from quoteloom.operators.joins import all_not_null
from quoteloom.operators.latest import get_latest_polled, latest
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.median import exact_median
from quoteloom.operators.ranking import top_per_group, with_rank_and_share


def _sum_price_volume() -> Column:
    return F.sum(F.col("priceUsd") * F.col("volumeUsd24Hr"))


def convert_quotes_to_usd(markets: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert quotes to USD at the rate as of poll time, alongside the provider's reported price."""
    quotes = markets.filter(is_positive("priceQuote"))
    quotes = quotes.select(*POLL_ORDER, "quoteId", "priceQuote", "priceUsd")
    rate_history = rates.filter(is_positive("rateUsd")).select(
        "id",
        *POLL_ORDER,
        F.col("rateUsd").alias("rate_usd"),
        F.col("polled_at").alias("rate_polled_at"),
    )
    return join_asof(quotes, {"quoteId": rate_history}, "left").select(
        "seq",
        "quoteId",
        "priceQuote",
        "rate_usd",
        "rate_polled_at",
        (F.col("priceQuote") * F.col("rate_usd")).alias("price_usd"),
        F.col("priceUsd").alias("reported_usd"),
    )


def compute_hourly_vwap(markets: DataFrame) -> DataFrame:
    """Compute each asset's hourly volume-weighted average price (VWAP) in USD across its markets."""
    vwap = _sum_price_volume() / F.sum("volumeUsd24Hr")
    return (
        get_hourly_closes(markets, "priceUsd", "volumeUsd24Hr")
        .groupBy("baseId", "hour_start")
        .agg(
            F.count("*").alias("markets"),
            F.sum("volumeUsd24Hr").alias("volume_usd"),
            clamp(vwap, F.min("priceUsd"), F.max("priceUsd")).alias("price_usd"),
        )
    )


def compute_rolling_vwap(markets: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Compute each asset's VWAP over the trailing ``window_seconds`` at every quote time.

    Time is split into window-sized blocks, so each window is a prefix of the current block plus a
    suffix of the previous one. Both are running sums, so the cost is linear (a sliding frame is
    quadratic) and no subtraction is needed. A window partition holds at most two blocks of an asset.
    """
    tick_totals = (
        extract_ticks(markets, "priceUsd", "volumeUsd24Hr")
        .groupBy("baseId", "updated")
        .agg(
            F.count("*").alias("ticks"),
            _sum_price_volume().alias("turnover"),
            F.sum("volumeUsd24Hr").alias("volume"),
        )
        .withColumn("handed_on", F.explode(F.lit([False, True])))
        .withColumn(
            "block",
            period_index("updated", window_seconds) + F.col("handed_on").cast("int"),
        )
        .withColumn(
            "offset",
            F.pmod(F.unix_micros("updated"), window_seconds * MICROS_PER_SECOND),
        )
    )
    block_window = Window.partitionBy("baseId", "block")
    is_carryover = F.col("handed_on")

    def rolling_sum(name: str) -> Column:
        prefix_sum = F.sum(F.when(~is_carryover, F.col(name))).over(
            block_window.orderBy("offset")
        )
        suffix_sum = F.sum(F.when(is_carryover, F.col(name))).over(
            block_window.orderBy(F.desc("offset"))
        )
        return prefix_sum + F.coalesce(suffix_sum, F.lit(0))

    sums = tick_totals.withColumns(
        {name: rolling_sum(name) for name in ("ticks", "turnover", "volume")}
    )
    vwap = F.col("turnover") / F.col("volume")
    return sums.filter(~is_carryover).select(
        "baseId", "updated", "ticks", vwap.alias("vwap")
    )


def market_cap_ranks(assets: DataFrame) -> DataFrame:
    """Compute each asset's market cap, rank and dominance per poll from its supply and price."""
    valid_assets = assets.filter(
        all_not_null("id") & is_positive("supply") & is_positive("priceUsd")
    )
    cap = (F.col("supply") * F.col("priceUsd")).alias("market_cap_usd")
    caps = latest(
        valid_assets.select(*POLL_ORDER, "id", cap, "rank"),
        ["polled_at", "id"],
        ["seq"],
    )
    ranked = with_rank_and_share(
        caps,
        ["polled_at"],
        "market_cap_usd",
        rank="cap_rank",
        share="dominance_percent",
    )
    return ranked.withColumn("reported_rank", F.col("rank")).drop("seq", "rank")


def convert_prices_to_fiat(assets: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert every asset's latest price to every fiat currency with an intentional cross join.
    The currency table is broadcast if its measured size is small, as it is for real-world data.
    """
    fiat_rates = rates.filter((F.col("type") == "fiat") & is_positive("rateUsd"))
    latest_rates = checkpoint(
        get_latest_polled(fiat_rates, "id", "currencySymbol", "rateUsd")
    ).join_side
    prices = get_latest_polled(assets.filter(is_positive("priceUsd")), "id", "priceUsd")
    currencies = latest_rates.toDF("fiat_id", "currency_symbol", "rate")
    pairs = prices.toDF("asset_id", "usd").crossJoin(currencies)
    return pairs.withColumn("price", F.col("usd") / F.col("rate")).drop("usd", "rate")


def compute_daily_closes(markets: DataFrame) -> DataFrame:
    """Compute the ``count`` and ``median`` of market closing prices per asset and ``day``."""
    market_closes = get_latest_ticks(markets, "priceUsd", day=utc_day("updated"))
    return exact_median(market_closes, ["baseId", "day"], "priceUsd")


def top_movers(markets: DataFrame, top_n: int = 10) -> DataFrame:
    """Find each day's top gainers and losers, using each asset's median close across markets."""
    closes = compute_daily_closes(markets)
    asset_window = Window.partitionBy("baseId").orderBy("day")
    has_previous_day = F.lag("day").over(asset_window) == F.date_sub("day", 1)
    change = F.col("change_percent")
    movers = (
        closes.withColumnRenamed("median", "close_price")
        .withColumn(
            "previous_close",
            F.when(has_previous_day, F.lag("close_price").over(asset_window)),
        )
        .withColumn("change_percent", percent_change("previous_close", "close_price"))
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
    )
    top_movers = top_per_group(
        movers, ["day", "side"], [F.abs(change).desc(), "baseId"], top_n, "place"
    )
    return top_movers.select(
        "day", "side", "place", "baseId", "close_price", "previous_close", change
    )


def cross_exchange_spreads(markets: DataFrame) -> DataFrame:
    """Return the lowest- and highest-priced exchanges and their spread for each pair and hour."""
    price = F.col("priceQuote")
    price_ranges = aggregate(
        get_hourly_closes(markets, "priceQuote"),
        [*PAIR_KEY, "hour_start"],
        F.count("*").alias("exchanges"),
        F.min_by("exchangeId", F.struct(price, "exchangeId")).alias("low_exchange"),
        F.min(price).alias("low_price"),
        F.min_by("exchangeId", F.struct(-price, "exchangeId")).alias("high_exchange"),
        F.max(price).alias("high_price"),
    )
    spread = percent_change("low_price", "high_price")
    return price_ranges.filter(F.col("exchanges") > 1).withColumn(
        "spread_percent", spread
    )
