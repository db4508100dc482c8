"""Join key checks: unmatched keys, join fan-out, attribute conflicts and symbol collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import MARKET_KEY
from quoteloom.operators.joins import all_not_null, join_lookup
from quoteloom.operators.stack import union_with_label, union_all
from quoteloom.plans.dimensions import ASSET_ATTRIBUTES
from quoteloom.plans.wide import project, filter_exchanges_with_update_time
from quoteloom.sources.tables import Staging

# For each dimension: its foreign key in the markets table, and its attribute columns.
_MARKET_JOIN_KEYS = {"asset": "baseId", "rate": "quoteId", "exchange": "exchangeId"}
_DIMENSION_ATTRIBUTES = {
    "asset": ASSET_ATTRIBUTES,
    "rate": ("symbol", "currencySymbol", "type"),
    "exchange": ("name", "rank", "socket", "exchangeUrl"),
}


def _dimension_rows(staging: Staging) -> dict[str, DataFrame]:
    """Return the joinable staged rows of each dimension, with the key column named ``id``."""
    dimension_dfs = {
        "asset": staging.assets,
        "rate": staging.rates,
        "exchange": filter_exchanges_with_update_time(
            staging.exchanges
        ).withColumnRenamed("exchangeId", "id"),
    }
    return {
        dimension: df.filter(all_not_null("id"))
        for dimension, df in dimension_dfs.items()
    }


def unmatched_market_keys(staging: Staging) -> DataFrame:
    """The ids that markets use and their dimension lacks, with the rows that the join loses."""
    key_structs = [
        F.struct(F.lit(dimension).alias("dimension"), F.col(join_key).alias("id"))
        for dimension, join_key in _MARKET_JOIN_KEYS.items()
    ]
    referenced_keys = (
        staging.markets.select("polled_at", F.inline(F.array(*key_structs)))
        .groupBy("dimension", "id")
        .agg(
            F.count("*").alias("market_rows"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
    )
    dimension_keys = {
        dimension: df.select("id") for dimension, df in _dimension_rows(staging).items()
    }
    return referenced_keys.join(
        union_with_label("dimension", dimension_keys).distinct(),
        ["dimension", "id"],
        "anti",
    )


def join_fanout(staging: Staging) -> DataFrame:
    """Compute the wide join's row count per asset, before and after deduplication.

    The totals are products of per-key counts, so the join itself is never materialized.
    """

    def count_by_key(df: DataFrame, keys: list[Column | str], alias: str) -> DataFrame:
        row_counts = df.groupBy(*df.columns).count()
        counts = F.struct(F.sum("count").alias("rows"), F.count("*").alias("versions"))
        return row_counts.groupBy(*keys).agg(counts.alias(alias))

    inputs = project(staging)
    key_counts = count_by_key(
        inputs.markets.filter(all_not_null(*MARKET_KEY)), list(MARKET_KEY), "market"
    )
    for dimension, df, key in (
        ("asset", inputs.assets, "asset_id"),
        ("rate", inputs.rates, "rates_id"),
        ("exchange", inputs.exchanges, "exchange_id"),
    ):
        join_key = _MARKET_JOIN_KEYS[dimension]
        key_counts = join_lookup(
            key_counts,
            count_by_key(df, [F.col(key).alias(join_key)], dimension),
            [join_key],
        )

    def count_joined_rows(count_field: str) -> Column:
        market, asset, rate, exchange = (
            F.col(side)[count_field] for side in ("market", *_MARKET_JOIN_KEYS)
        )
        return F.sum(market * asset * rate * exchange)

    return key_counts.groupBy("baseId").agg(
        F.sum("market.rows").alias("market_rows"),
        count_joined_rows("rows").alias("joined_rows"),
        count_joined_rows("versions").alias("wide_rows"),
    )


def _find_key_conflicts(df: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    def has_conflict(name: str) -> Column:
        # Wrap the column in a struct so that null is compared like any other value.
        return F.min(F.struct(name)) != F.max(F.struct(name))

    conflicting_columns = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in attributes)
    )
    return (
        df.select("id", *attributes)
        .distinct()
        .groupBy("id")
        .agg(F.count("*").alias("descriptions"), conflicting_columns.alias("differing"))
        .filter(F.col("descriptions") > 1)
    )


def dimension_key_conflicts(staging: Staging) -> DataFrame:
    """Return dimension keys with conflicting attributes, which duplicate fact rows in a join."""
    dimensions = _dimension_rows(staging).items()
    return union_with_label(
        "dimension",
        {d: _find_key_conflicts(df, _DIMENSION_ATTRIBUTES[d]) for d, df in dimensions},
    )


def symbol_collisions(staging: Staging) -> DataFrame:
    """Return tickers that map to multiple currencies, ignoring case and surrounding spaces."""
    symbol_structs = [
        F.struct(F.col(f"{side}Symbol").alias("symbol"), F.col(f"{side}Id").alias("id"))
        for side in ("base", "quote")
    ]
    symbol_id_pairs = union_all(
        [
            staging.assets.select("symbol", "id"),
            staging.rates.select("symbol", "id"),
            staging.markets.select(F.inline(F.array(*symbol_structs))),
        ]
    )
    return (
        symbol_id_pairs.select(F.upper(F.trim("symbol")).alias("ticker"), "id")
        .filter(all_not_null("id") & (F.col("ticker") != ""))
        .distinct()
        .groupBy("ticker")
        .agg(
            F.count("*").alias("id_count"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .filter(F.col("id_count") > 1)
    )
