"""Convert live quotes to USD using a recent rate from the rates stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import MARKETS, RATES
from quoteloom.functions.numbers import is_positive
from quoteloom.functions.times import HOUR, MINUTE, add_seconds
from quoteloom.operators.asof import join_asof_with_tolerance
from quoteloom.operators.joins import all_not_null
from quoteloom.operators.latest import latest
from quoteloom.operators.lineage import cached
from quoteloom.operators.records import to_staging_rows
from quoteloom.operators.upsert import upsert
from quoteloom.sources.layout import partition_by_hour
from quoteloom.sources.topics import Topics
from quoteloom.sources.versioned import VersionedTable
from quoteloom.streaming.sinks import StreamHandle, checkpoint_path, for_each_batch

_RATE_SCHEMA = "seq bigint, polled_at timestamp, id string, rateUsd double"
_CONVERTED_SCHEMA = (
    "seq bigint, polled_at timestamp, quoteId string, priceQuote double, "
    "rate_seq bigint, rate_usd double, price_usd double"
)


def _parse_valid_quotes(messages: DataFrame) -> DataFrame:
    quotes = to_staging_rows(messages, MARKETS).select(
        "seq", "polled_at", "quoteId", "priceQuote"
    )
    return quotes.filter(all_not_null("quoteId") & is_positive("priceQuote"))


def _parse_valid_rates(messages: DataFrame) -> DataFrame:
    rates = to_staging_rows(messages, RATES).select("seq", "polled_at", "id", "rateUsd")
    return rates.filter(all_not_null("id") & is_positive("rateUsd"))


def convert_to_usd(quotes: DataFrame, rates: DataFrame, max_age: int) -> DataFrame:
    """Convert each quote using the latest rate as of its poll, at most ``max_age`` seconds old."""
    rate_history = rates.withColumn("rate_seq", F.col("seq")).withColumn(
        "rate_usd", F.col("rateUsd")
    )
    quotes_with_rates = join_asof_with_tolerance(
        quotes, "quoteId", rate_history.drop("rateUsd"), max_age
    )
    return quotes_with_rates.withColumn(
        "price_usd", F.col("priceQuote") * F.col("rate_usd")
    )


def _expand_to_hours(df: DataFrame, seconds: int) -> DataFrame:
    """Explode ``polled_at`` into timestamps covering every hour up to an offset of ``seconds``."""
    offsets = [*range(0, seconds, HOUR if seconds > 0 else -HOUR), seconds]
    timestamps = F.array(*(add_seconds("polled_at", offset) for offset in offsets))
    return df.select(F.explode(timestamps).alias("polled_at"))


def convert_live_quotes(
    topics: Topics, folder: str, every: str | None = None, max_age: int = 10 * MINUTE
) -> StreamHandle[DataFrame]:
    """Maintain a table of market messages with their USD price, null if there is no recent rate.

    The matching rate may arrive arbitrarily late. A stream-stream join would either delay quotes
    or miss late rates, so quotes are written immediately and corrected later. Both tables are
    partitioned by hour, and each batch recomputes only the partitions its messages can affect.
    """
    messages = topics.stream([MARKETS.name, RATES.name])
    spark = messages.sparkSession
    partition_spec = partition_by_hour("polled_at")
    rates = VersionedTable(spark, f"{folder}/rates", _RATE_SCHEMA, partition_spec)
    converted = VersionedTable(
        spark, f"{folder}/converted", _CONVERTED_SCHEMA, partition_spec
    )
    deduplicate_rates = partial(latest, keys=("id", "polled_at"), order=("seq",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if converted.is_written(batch_id):
            return
        new_quotes = _parse_valid_quotes(batch_df)
        new_rates = _parse_valid_rates(batch_df)
        if not converted.exists():
            upsert(rates, new_rates, deduplicate_rates, batch_id)
            converted.replace(
                convert_to_usd(new_quotes, rates.read(), max_age), batch_id
            )
            return
        with cached(new_quotes), cached(new_rates):
            upsert(rates, new_rates, deduplicate_rates, batch_id)
            affected_hours = new_quotes.select("polled_at").union(
                _expand_to_hours(new_rates, max_age)
            )
            existing_quotes = converted.read(touched_by=affected_hours)
            quotes = new_quotes.unionByName(existing_quotes.select(*new_quotes.columns))
            candidate_rates = rates.read(touched_by=_expand_to_hours(quotes, -max_age))
            converted.replace(
                convert_to_usd(quotes, candidate_rates, max_age), batch_id
            )

    query = for_each_batch(messages, process_batch, checkpoint_path(folder), every)
    return StreamHandle([query], lambda: converted.read().drop("polled_at"))
