"""Maintain a live table of the latest quote for each market."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quoteloom.feeds import MARKET_KEY, MARKETS
from quoteloom.operators.joins import all_not_null
from quoteloom.operators.latest import latest
from quoteloom.operators.records import to_staging_rows
from quoteloom.sources.topics import Topics
from quoteloom.sources.versioned import CompactedTable
from quoteloom.streaming.sinks import StreamHandle, checkpoint_path, for_each_batch

_QUOTE_COLUMNS = (
    *MARKET_KEY,
    "seq",
    "updated",
    "priceQuote",
    "priceUsd",
    "volumeUsd24Hr",
)


def _table(spark: SparkSession, folder: str) -> CompactedTable:
    schema = ", ".join(
        f"{name} {MARKETS.fields.get(name, 'bigint')}" for name in _QUOTE_COLUMNS
    )
    get_latest_quotes = partial(latest, keys=MARKET_KEY, order=("updated", "seq"))
    return CompactedTable(spark, f"{folder}/changes", schema, get_latest_quotes)


def read_current_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that ``current_markets`` maintains in ``folder``, with one row per market."""
    return _table(spark, folder).read()


def current_markets(
    topics: Topics, folder: str, every: str | None = None
) -> StreamHandle[DataFrame]:
    """Upsert the markets topic by quote time, so a late message never replaces a newer quote."""
    quotes = to_staging_rows(topics.stream([MARKETS.name]), MARKETS)
    quotes = quotes.filter(all_not_null(*MARKET_KEY, "updated")).select(*_QUOTE_COLUMNS)
    table = _table(quotes.sparkSession, folder)
    return StreamHandle(
        [for_each_batch(quotes, table.append, checkpoint_path(folder), every)],
        table.read,
    )
