"""Compare direct prices with cross rates through a third currency on the same exchange."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import PAIR_KEY
from quoteloom.graph.links import BOOK_KEY, get_book_prices
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint


def _build_legs(prices: DataFrame) -> DataFrame:
    """Explode each market into one row per endpoint (``end``), with the other one as ``viaId``."""
    directions = [
        F.struct(
            F.lit(from_base).alias("from_base"),
            F.col(end).alias("end"),
            F.col(via).alias("viaId"),
        )
        for from_base, end, via in (
            (True, "baseId", "quoteId"),
            (False, "quoteId", "baseId"),
        )
    ]
    return prices.select(
        *BOOK_KEY, F.inline(F.array(*directions)), F.col("priceQuote").alias("leg")
    )


def find_triangles(markets: DataFrame) -> DataFrame:
    """Find every (base, via, quote) whose three markets are priced in the same exchange and hour.

    A self-join on the shared currency would blow up at high-degree nodes. Instead, each direct
    market generates candidates from its lower-degree endpoint, then checks the closing leg with a
    lookup join. The worst case is O(m^1.5) for a book of m markets.
    """
    prices = checkpoint(get_book_prices(markets)).frame
    direct = prices
    for side in PAIR_KEY:
        degrees = prices.groupBy(*BOOK_KEY, side).agg(
            F.count("*").alias(f"{side}_markets")
        )
        direct = join_lookup(
            direct, degrees.filter(F.col(f"{side}_markets") > 1), [*BOOK_KEY, side]
        )

    def select_by_side(if_from_base: str, if_from_quote: str) -> Column:
        return F.when(F.col("from_base"), F.col(if_from_base)).otherwise(
            F.col(if_from_quote)
        )

    direct = direct.withColumn(
        "from_base", F.col("baseId_markets") <= F.col("quoteId_markets")
    )
    direct = direct.withColumn("end", select_by_side("baseId", "quoteId"))
    candidates = join_lookup(
        direct, _build_legs(prices), [*BOOK_KEY, "from_base", "end"]
    ).withColumns(
        {
            "closing_base": select_by_side("viaId", "baseId"),
            "closing_quote": select_by_side("quoteId", "viaId"),
        }
    )
    join_keys = [*BOOK_KEY, "closing_base", "closing_quote"]
    closing_legs = prices.select(*BOOK_KEY, *PAIR_KEY, "priceQuote").toDF(
        *join_keys, "closing_leg"
    )
    cross_price = F.col("leg") * F.col("closing_leg")
    return join_lookup(candidates, closing_legs, join_keys).select(
        *BOOK_KEY,
        "baseId",
        "viaId",
        "quoteId",
        F.col("priceQuote").alias("direct_price"),
        cross_price.alias("cross_price"),
        (cross_price / F.col("priceQuote")).alias("ratio"),
    )
