"""Streaming time-window aggregations, partitioned by the hour of the window start.

Each job maps input rows to partial aggregates and defines how to merge them per window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import ASSETS, MARKET_KEY
from quoteloom.functions.numbers import is_positive
from quoteloom.functions.times import MINUTE, period_start, add_seconds
from quoteloom.operators.grouping import aggregate
from quoteloom.operators.joins import all_not_null
from quoteloom.operators.records import to_staging_rows
from quoteloom.sources.layout import partition_by_hour
from quoteloom.sources.tables import table_path
from quoteloom.sources.topics import Topics
from quoteloom.streaming.sinks import StreamHandle, append_to, upsert_into

CANDLES_TABLE = "candles"
LATE_QUOTES_TABLE = "late_quotes"


def asset_prices(topics: Topics) -> DataFrame:
    """Return the stream of asset messages that have a non-null ID and a valid price."""
    assets_df = to_staging_rows(topics.stream([ASSETS.name]), ASSETS)
    valid_df = assets_df.filter(all_not_null("id") & is_positive("priceUsd"))
    return valid_df.select("seq", "id", "polled_at", "priceUsd")


def topic_throughput(
    topics: Topics, path: str, every: str | None = None
) -> StreamHandle[DataFrame]:
    """Count messages and bytes per topic and minute of poll time, including unknown topics."""
    payload_size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    partials_df = topics.stream().select(
        "topic",
        period_start("polled_at", MINUTE).alias("minute_start"),
        F.lit(1).cast("bigint").alias("messages"),
        payload_size.alias("total_bytes"),
        payload_size.alias("max_bytes"),
        (payload_size == 0).cast("bigint").alias("empty_messages"),
    )

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "minute_start").agg(
            F.sum("messages").alias("messages"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("max_bytes").alias("max_bytes"),
            F.sum("empty_messages").alias("empty_messages"),
        )

    return upsert_into(
        partials_df, path, combine, partition_by_hour("minute_start"), every
    )


def sliding_prices(
    topics: Topics,
    path: str,
    every: str | None = None,
    length: str = "15 minutes",
    slide: str = "5 minutes",
) -> StreamHandle[DataFrame]:
    """Compute each asset's min, max and average price over sliding windows of poll time."""
    partials_df = asset_prices(topics).select(
        "id",
        F.window("polled_at", length, slide)["start"].alias("window_start"),
        F.lit(1).cast("bigint").alias("messages"),
        *(
            F.col("priceUsd").alias(name)
            for name in ("min_price", "max_price", "avg_price")
        ),
    )

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("id", "window_start").agg(
            F.sum("messages").alias("messages"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            (F.sum(F.col("avg_price") * F.col("messages")) / F.sum("messages")).alias(
                "avg_price"
            ),
        )

    return upsert_into(
        partials_df, path, combine, partition_by_hour("window_start"), every
    )


def live_candles(
    markets: DataFrame,
    folder: str,
    every: str | None = None,
    seconds: int = 5 * MINUTE,
    late_after: int = 10 * MINUTE,
) -> StreamHandle[DataFrame]:
    """Build OHLC candles in the quote currency from a stream of staged markets.

    Quotes polled more than ``late_after`` seconds after their event time go to a separate table.
    """
    valid_df = markets.filter(
        all_not_null(*MARKET_KEY, "updated") & is_positive("priceQuote")
    )
    is_late = F.col("polled_at") > add_seconds("updated", late_after)
    price_columns = ("open_price", "high_price", "low_price", "close_price")
    partials_df = valid_df.filter(~is_late).select(
        *MARKET_KEY,
        period_start("updated", seconds).alias("window_start"),
        *(F.col("priceQuote").alias(name) for name in price_columns),
        *(F.struct("updated", "seq").alias(name) for name in ("opened", "closed")),
    )

    def combine(df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            [*MARKET_KEY, "window_start"],
            F.min_by("open_price", "opened").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "closed").alias("close_price"),
            F.min("opened").alias("opened"),
            F.max("closed").alias("closed"),
        )

    candle_stream = upsert_into(
        partials_df,
        f"{folder}/{CANDLES_TABLE}",
        combine,
        partition_by_hour("window_start"),
        every,
    )
    late_stream = append_to(
        valid_df.filter(is_late), table_path(folder, LATE_QUOTES_TABLE), every
    )
    return StreamHandle(
        [*candle_stream.queries, *late_stream.queries],
        lambda: candle_stream.read().drop("opened", "closed"),
    )
