"""Per-market time series. Window partitions over ticks cover at most one market and one day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.analytics.ticks import get_latest_ticks, extract_ticks
from quoteloom.feeds import MARKET_KEY
from quoteloom.functions.numbers import clamp, percent_change
from quoteloom.functions.times import (
    DAY,
    HOUR,
    period_index,
    period_start,
    seconds_between,
    add_seconds,
    utc_day,
)
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.ordered import with_window_columns, previous_non_null

# After this many half-lives, a price's weight underflows to zero in double precision.
_UNDERFLOW_HALF_LIVES = 1075


def _resample_candles(
    candles: DataFrame, period: str, period_seconds: int
) -> DataFrame:
    start = period_start("period_start", period_seconds).alias("period_start")
    return candles.groupBy(*MARKET_KEY, F.lit(period).alias("period"), start).agg(
        F.min_by("open_price", "period_start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "period_start").alias("close_price"),
        F.sum("ticks").alias("ticks"),
    )


def build_candles(markets: DataFrame) -> DataFrame:
    """Build hourly and daily OHLC candles in USD. Daily candles are rolled up from hourly ones."""
    tick_candles = extract_ticks(markets, "priceUsd").select(
        *MARKET_KEY,
        F.col("updated").alias("period_start"),
        *(
            F.col("priceUsd").alias(f"{name}_price")
            for name in ("open", "high", "low", "close")
        ),
        F.lit(1).alias("ticks"),
    )
    hourly = _resample_candles(tick_candles, "hour", HOUR)
    return hourly.unionByName(_resample_candles(hourly, "day", DAY))


def forward_fill_hourly(markets: DataFrame, max_age: int = DAY) -> DataFrame:
    """Resample each market's price to an hourly grid between its first and last tick,
    forward-filling for up to ``max_age`` seconds.

    Only the latest tick at or before an hour boundary can supply a price, so ticks are
    pre-aggregated to one row per market and hour before the window is applied.
    """
    hour = F.col("hour")
    is_on_the_hour = F.col("updated") == period_start("updated", HOUR)
    first_fill_hour = period_index("updated", HOUR) + (~is_on_the_hour).cast("int")
    next_tick_hour = F.lead(hour).over(Window.partitionBy(*MARKET_KEY).orderBy(hour))
    last_fill_hour = F.least(
        F.coalesce(next_tick_hour - 1, period_index("updated", HOUR)),
        period_index(add_seconds("updated", max_age), HOUR),
    )
    return (
        get_latest_ticks(markets, "priceUsd", hour=first_fill_hour)
        .withColumn("last_served", last_fill_hour)
        .filter(hour <= F.col("last_served"))
        .withColumn("hour", F.explode(F.sequence(hour, "last_served")))
        .select(
            *MARKET_KEY,
            F.timestamp_seconds(hour * HOUR).alias("grid_time"),
            "priceUsd",
            "updated",
        )
    )


def compute_price_changes(markets: DataFrame, lookback_seconds: int = DAY) -> DataFrame:
    """Compute each tick's percent change from its market's price as of ``lookback_seconds`` earlier.

    This is an as-of self-join implemented with a window. Each tick is exploded into a price row at
    its own timestamp and a lookup row at the lookback timestamp. The lookup row sorts just after
    any price row with the same timestamp and takes the latest preceding price.
    """
    is_lookup = F.col("asking")
    event_time = F.when(is_lookup, add_seconds("updated", -lookback_seconds)).otherwise(
        F.col("updated")
    )
    timeline = (
        extract_ticks(markets, "priceUsd")
        .withColumn("asking", F.explode(F.lit([False, True])))
        .withColumn("place", 2 * F.unix_micros(event_time) + is_lookup.cast("int"))
    )
    with_earlier_prices = with_window_columns(
        timeline,
        keys=MARKET_KEY,
        order=["place"],
        block=period_index(event_time, DAY),
        earlier_updated=previous_non_null(F.when(~is_lookup, F.col("updated"))),
        earlier_price=previous_non_null(F.when(~is_lookup, F.col("priceUsd"))),
    )
    change = percent_change("earlier_price", "priceUsd").alias("change_percent")
    return with_earlier_prices.filter(is_lookup).select(
        *MARKET_KEY, "updated", "priceUsd", "earlier_updated", "earlier_price", change
    )


def smoothed_prices(markets: DataFrame, half_life: int = HOUR) -> DataFrame:
    """Compute a time-decayed exponential moving average (EMA) of each market's tick prices.

    The recurrence unrolls into a sum: each tick contributes its price times one minus the decay
    factor since the previous tick, and that contribution then decays. Within a block of 24
    half-lives, this is a running sum of contributions decayed to the end of the block. Carryover
    from earlier blocks is computed from one summary row per block.
    """
    block_seconds = 24 * half_life

    def decay(start: Column | str, end: Column | str) -> Column:
        return F.pow(0.5, seconds_between(start, end) / half_life)

    def contribution(prev_time: Column, time_col: str, price_col: str) -> Column:
        return (
            (1 - F.coalesce(decay(prev_time, time_col), F.lit(0)))
            * F.col(price_col)
            * decay(time_col, "end")
        )

    block_window = Window.partitionBy(*MARKET_KEY, "end").orderBy("updated")
    prev_time = F.lag("updated").over(block_window)
    ticks = (
        extract_ticks(markets, "priceUsd")
        .withColumn(
            "end", add_seconds(period_start("updated", block_seconds), block_seconds)
        )
        .withColumn(
            "added",
            F.when(
                prev_time.isNotNull(), contribution(prev_time, "updated", "priceUsd")
            ),
        )
        .fillna({"added": 0.0})
    )

    market_window = Window.partitionBy(*MARKET_KEY).orderBy(F.unix_seconds("end"))
    prior_blocks = market_window.rowsBetween(Window.unboundedPreceding, -1)
    decay_window = market_window.rangeBetween(-_UNDERFLOW_HALF_LIVES * half_life, -1)
    carryover = F.aggregate(
        F.collect_list(F.struct("end", "total")).over(decay_window),
        F.lit(0.0),
        lambda acc, block: acc + block["total"] * decay(block["end"], "end"),
    )
    initial_states = (
        ticks.groupBy(*MARKET_KEY, "end")
        .agg(
            F.min("updated").alias("first"),
            F.min_by("priceUsd", "updated").alias("first_price"),
            F.max("updated").alias("last"),
            F.sum("added").alias("added"),
            F.min("priceUsd").alias("low"),
            F.max("priceUsd").alias("high"),
        )
        .withColumns(
            {
                "low": F.min("low").over(prior_blocks),
                "high": F.max("high").over(prior_blocks),
            }
        )
        .withColumn(
            "first_added",
            contribution(F.lag("last").over(market_window), "first", "first_price"),
        )
        .withColumn("total", F.col("first_added") + F.col("added"))
        .select(
            *MARKET_KEY,
            "end",
            "low",
            "high",
            (carryover + F.col("first_added")).alias("opening"),
        )
    )

    running_aggs = {
        "added": F.sum("added"),
        "least": F.min("priceUsd"),
        "most": F.max("priceUsd"),
    }
    running_stats = ticks.withColumns(
        {name: agg.over(block_window) for name, agg in running_aggs.items()}
    )
    ema = (F.col("opening") + F.col("added")) / decay("updated", "end")
    ema = clamp(ema, F.least("low", "least"), F.greatest("high", "most"))
    return join_lookup(running_stats, initial_states, [*MARKET_KEY, "end"]).select(
        *MARKET_KEY, "updated", "priceUsd", ema.alias("smoothed")
    )


def compute_daily_risk(markets: DataFrame) -> DataFrame:
    """Compute each market's realised volatility and maximum drawdown per UTC day."""
    price = F.col("priceUsd")
    day_window = Window.partitionBy(*MARKET_KEY, "day").orderBy("updated")
    peak = F.max(price).over(day_window)
    return (
        extract_ticks(markets, "priceUsd")
        .withColumn("day", utc_day("updated"))
        .withColumn("step", F.ln(price / F.lag(price).over(day_window)))
        .withColumn("drawdown", (peak - price) / peak)
        .groupBy(*MARKET_KEY, "day")
        .agg(
            F.count("*").alias("ticks"),
            F.sqrt(F.sum(F.col("step") * F.col("step"))).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(F.col("ticks") > 1)
    )
