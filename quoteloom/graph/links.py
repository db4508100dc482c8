"""Helpers for building the edges of the currency graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.analytics.ticks import get_hourly_closes

# A book is one exchange's prices in one hour.
BOOK_KEY = ("exchangeId", "hour_start")


def filter_valid_pairs(markets: DataFrame) -> DataFrame:
    """Keep rows whose base and quote ids are non-null and different."""
    return markets.filter(F.col("baseId") != F.col("quoteId"))


def get_book_prices(markets: DataFrame) -> DataFrame:
    """Return the closing ``priceQuote`` for each market in each book."""
    return get_hourly_closes(filter_valid_pairs(markets), "priceQuote")


def symmetrize_edges(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return each edge in both directions as ``source`` and ``target`` columns."""
    directions = [
        F.struct(F.col(source).alias("source"), F.col(target).alias("target"))
        for source, target in ((source_col, target_col), (target_col, source_col))
    ]
    return edges.select(F.inline(F.array(*directions)))
