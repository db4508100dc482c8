"""The wide table: every market quote joined to every stored version of its asset, rate and exchange."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.casts import boolean_label
from quoteloom.functions.times import format_utc_timestamp
from quoteloom.operators.cap import cap_rows
from quoteloom.operators.clustering import (
    distinct_by_key_range,
    enforce_partition_order,
    estimate_num_partitions,
)
from quoteloom.operators.fanout import FanOut
from quoteloom.session import run_concurrently
from quoteloom.sources.tables import Staging

# The wide table's columns, in order, mapped to their source columns in staging.
ASSET_COLUMN_MAP = {
    "asset_id": "id",
    "asset_rank": "rank",
    "asset_symbol": "symbol",
    "asset_name": "name",
    "supply": "supply",
    "marketCapUsd": "marketCapUsd",
    "volumeUsd24Hr": "volumeUsd24Hr",
    "priceUsd": "priceUsd",
    "changePercent24Hr": "changePercent24Hr",
    "vwap24Hr": "vwap24Hr",
    "explorer": "explorer",
}
RATE_COLUMN_MAP = {
    "rates_id": "id",
    "rates_symbol": "symbol",
    "rates_currency_symbol": "currencySymbol",
    "rates_type": "type",
    "rateUsd": "rateUsd",
}
EXCHANGE_COLUMN_MAP = {
    "exchange_id": "exchangeId",
    "exchange_name": "name",
    "exchange_rank": "rank",
    "socket": "socket",
    "percentTotalVolume": "percentTotalVolume",
    "volumeUsd": "volumeUsd",
    "tradingPairs": "tradingPairs",
    "exchange_url": "exchangeUrl",
}
MARKET_COLUMNS = (
    "quoteSymbol",
    "quoteId",
    "priceQuote",
    "percentExchangeVolume",
    "updated",
)
WIDE_COLUMNS = (
    *ASSET_COLUMN_MAP,
    *RATE_COLUMN_MAP,
    *EXCHANGE_COLUMN_MAP,
    *MARKET_COLUMNS,
)

# Join keys per dimension, as (market column, wide column). Assets have the widest rows, so they
# are joined last among the dimensions that need a shuffle.
JOIN_KEYS = {
    "exchanges": ("exchangeId", "exchange_id"),
    "rates": ("quoteId", "rates_id"),
    "assets": ("baseId", "asset_id"),
}

# Target number of quotes per task in the wide join.
QUOTES_PER_TASK = 250_000

# The default row limit for a capped extract, and the number of rows in its preview.
EXTRACT_LIMIT = 1_000_000
PREVIEW_ROWS = 5


def alias_columns(columns: Mapping[str, str]) -> list[Column]:
    return [F.col(source).alias(name) for name, source in columns.items()]


def filter_exchanges_with_update_time(exchanges: DataFrame) -> DataFrame:
    """Return the exchange rows with a non-null ``updated``, the provider's last update time."""
    return exchanges.filter(F.col("updated").isNotNull())


def with_socket_label(exchanges: DataFrame) -> DataFrame:
    return exchanges.withColumn("socket", boolean_label(F.col("socket")))


def format_quote_times(staging: Staging) -> Staging:
    """Format quote timestamps as UTC strings with second precision, as the warehouse stores them."""
    return staging._replace(
        markets=staging.markets.withColumn("updated", format_utc_timestamp("updated"))
    )


def project(staging: Staging, *extra_columns: str) -> Staging:
    """Select and rename each staging table's columns for the wide table, keeping ``extra_columns``."""
    exchanges = with_socket_label(filter_exchanges_with_update_time(staging.exchanges))
    return Staging(
        assets=staging.assets.select(*alias_columns(ASSET_COLUMN_MAP), *extra_columns),
        rates=staging.rates.select(*alias_columns(RATE_COLUMN_MAP), *extra_columns),
        exchanges=exchanges.select(*alias_columns(EXCHANGE_COLUMN_MAP), *extra_columns),
        markets=staging.markets.select(
            "exchangeId", "baseId", *MARKET_COLUMNS, *extra_columns
        ),
    )


def build_fan_out_joins(
    markets: DataFrame,
    versions: Mapping[str, DataFrame],
    min_partitions: int | None = None,
) -> list[FanOut]:
    """Plan the join of projected markets to the projected ``versions`` of each named dimension."""

    def plan_join(name: str) -> FanOut:
        join_key, id_column = JOIN_KEYS[name]
        return FanOut.measure(
            markets, join_key, versions[name], id_column, min_partitions
        )

    return run_concurrently(markets.sparkSession, plan_join, versions)


def join_all(markets: DataFrame, dimensions: Iterable[FanOut]) -> DataFrame:
    return reduce(lambda df, dimension: dimension.join(df), dimensions, markets)


def _partition_quotes_by_market(
    markets: DataFrame, num_partitions: int, first_join: FanOut
) -> DataFrame:
    """Deduplicate the quotes and co-locate them by market, unless a market exceeds one partition.

    Markets are distributed by hash to reduce skew from ids with many versions. If ``first_join``
    requires a shuffle anyway, its partitioning is used so that the quotes are shuffled only once.
    """
    market_key = ("baseId", "exchangeId", "quoteId")
    sort_columns = ("updated", "priceQuote")
    if not first_join.is_broadcast:
        return enforce_partition_order(
            first_join.spread(markets).distinct(), [*market_key, *sort_columns]
        )
    hashed = markets.withColumn("_market", F.xxhash64(*market_key))
    quotes = distinct_by_key_range(hashed, ["_market", *sort_columns], num_partitions)
    return enforce_partition_order(quotes.drop("_market"), [*market_key, *sort_columns])


def build_wide_table(staging: Staging, limit: int | None = None) -> DataFrame:
    """Join the staging tables on ids alone, ignoring timestamps, and return all distinct rows, or
    exactly ``limit`` if there are more.

    Every join key is a column of the wide table, so each wide row comes from exactly one version of
    each input. Deduplicating the inputs therefore gives distinct output rows, without building or
    shuffling the much larger join of all duplicates.

    Quotes are clustered by market, because a market's wide rows are similar and compress well.
    Dimensions too large to broadcast are joined first, so that rows are shuffled before they fan out.
    """
    inputs = project(staging)
    versions = {name: getattr(inputs, name).distinct() for name in JOIN_KEYS}
    num_partitions = estimate_num_partitions(inputs.markets, QUOTES_PER_TASK)
    joins = sorted(
        build_fan_out_joins(inputs.markets, versions, num_partitions),
        key=lambda join: join.is_broadcast,
    )
    wide = join_all(
        _partition_quotes_by_market(inputs.markets, num_partitions, joins[0]), joins
    ).select(*WIDE_COLUMNS)
    return wide if limit is None else cap_rows(wide, limit, spread_by=MARKET_COLUMNS)


def preview(wide: DataFrame) -> DataFrame:
    """Return a few rows for manual inspection."""
    return wide.limit(PREVIEW_ROWS)


def extract(staging: Staging, limit: int | None = None) -> DataFrame:
    """Build the wide table and print a preview of it."""
    wide = build_wide_table(staging, limit)
    preview(wide).show()
    return wide
