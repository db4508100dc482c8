"""Enrich live quotes with names from the staging tables."""

from pyspark.sql import DataFrame

from quoteloom.feeds import DEFAULT_YEAR, MARKET_KEY, MARKETS
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.latest import get_latest_polled
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.records import to_staging_rows
from quoteloom.session import run_concurrently
from quoteloom.sources.tables import Staging
from quoteloom.sources.topics import Topics
from quoteloom.streaming.sinks import StreamHandle, append_to


def enrich_live_quotes(
    topics: Topics,
    staging: Staging,
    path: str,
    every: str | None = None,
    year: int | None = DEFAULT_YEAR,
) -> StreamHandle[DataFrame]:
    """Append each quote with its asset name, quote currency type and exchange name.

    Unmatched IDs produce nulls. The lookup tables are loaded from staging once at startup, not
    per batch, and are broadcast only if their measured size is small enough.
    """
    lookups = [
        get_latest_polled(staging.assets, "id", "name").toDF("baseId", "asset_name"),
        get_latest_polled(staging.rates, "id", "type").toDF("quoteId", "quote_type"),
        get_latest_polled(staging.exchanges, "exchangeId", "name").toDF(
            "exchangeId", "exchange_name"
        ),
    ]
    quotes = to_staging_rows(topics.stream([MARKETS.name]), MARKETS, year)
    enriched = quotes.select("seq", *MARKET_KEY, "priceQuote", "updated")
    for lookup in run_concurrently(quotes.sparkSession, checkpoint, lookups):
        enriched = join_lookup(
            enriched, lookup.join_side, lookup.frame.columns[:1], "left"
        )
    return append_to(enriched, path, every)
