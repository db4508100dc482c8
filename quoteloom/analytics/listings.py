"""Trading pair listings by exchange and their changes over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.feeds import MARKET_KEY, PAIR_KEY
from quoteloom.functions.times import utc_day
from quoteloom.operators.joins import all_not_null
from quoteloom.operators.latest import get_latest_polled
from quoteloom.operators.similarity import find_similar_sets


def reconcile_pair_counts(markets: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Compare each exchange's observed trading pair count with its latest reported count."""
    observed = (
        markets.filter(all_not_null("exchangeId"))
        .groupBy("exchangeId")
        .agg(F.count_distinct(*PAIR_KEY).alias("observed_pairs"))
    )
    reported = get_latest_polled(exchanges, "exchangeId", "tradingPairs")
    return (
        observed.join(
            reported.toDF("exchangeId", "reported_pairs"), "exchangeId", "full"
        )
        .fillna({"observed_pairs": 0})
        .withColumn("difference", F.col("reported_pairs") - F.col("observed_pairs"))
    )


def _build_poll_calendar(market_days: DataFrame) -> DataFrame:
    """Return one row per polled day, with the previous and next polled days."""
    days = market_days.agg(F.sort_array(F.collect_set("day")).alias("days"))
    return days.select("days", F.posexplode("days").alias("place", "day")).select(
        "day",
        F.get("days", F.col("place") - 1).alias("day_before"),
        F.get("days", F.col("place") + 1).alias("day_after"),
    )


def detect_listing_changes(markets: DataFrame) -> DataFrame:
    """Detect markets that were listed, relisted or delisted between consecutive polled days."""
    listings = markets.filter(all_not_null(*MARKET_KEY))
    market_days = listings.select(*MARKET_KEY, utc_day("polled_at").alias("day"))
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("day")
    listing_history = (
        market_days.distinct()
        .withColumn("seen_before", F.lag("day").over(market_window))
        .withColumn("seen_after", F.lead("day").over(market_window))
        .join(_build_poll_calendar(market_days), "day")
    )

    def is_absent(direction: str) -> Column:
        adjacent_day = F.col(f"day_{direction}")
        return adjacent_day.isNotNull() & ~adjacent_day.eqNullSafe(
            F.col(f"seen_{direction}")
        )

    def build_event(day_col: str, previous_day_col: str, event: Column) -> Column:
        return F.struct(
            F.col(day_col).alias("day"),
            F.col(previous_day_col).alias("previous_day"),
            event.alias("event"),
        )

    listing_type = F.when(F.col("seen_before").isNull(), "new").otherwise("returned")
    changes = F.array(
        build_event("day", "day_before", F.when(is_absent("before"), listing_type)),
        build_event("day_after", "day", F.when(is_absent("after"), "gone")),
    )
    events = listing_history.select(*MARKET_KEY, F.inline(changes)).filter(
        all_not_null("event")
    )
    return events.select("day", *MARKET_KEY, "previous_day", "event")


def similar_exchanges(
    markets: DataFrame, threshold: float = 0.7, min_pairs: int = 10
) -> DataFrame:
    """Find exchanges with near-identical listings, such as rebrands, with no false negatives."""
    listings = markets.filter(all_not_null(*MARKET_KEY))
    return find_similar_sets(
        listings, "exchangeId", PAIR_KEY, threshold, min_pairs
    ).withColumnsRenamed(
        {
            "set_a": "exchange_a",
            "set_b": "exchange_b",
            "size_a": "pairs_a",
            "size_b": "pairs_b",
        }
    )
