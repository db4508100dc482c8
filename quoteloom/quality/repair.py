"""Repair of unmatched ids that would cause the wide join to drop market quotes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint
from quoteloom.sources.tables import Staging

RULE_COLUMNS = {
    "exchangeId": "exchange_rule",
    "baseId": "base_rule",
    "quoteId": "quote_rule",
}


def _normalize_text(text: Column | str) -> Column:
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def _build_id_lookups(reference_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return known ids and a lookup from each unambiguous normalized id or symbol to its id."""
    reference_df = reference_df.filter(F.col("id").isNotNull()).distinct()
    by_id = reference_df.select(
        F.lit("folded").alias("rule"), _normalize_text("id").alias("clue"), "id"
    )
    by_symbol = reference_df.select(
        F.lit("symbol"), _normalize_text("symbol").alias("clue"), "id"
    )
    candidates = by_id.union(by_symbol.filter(F.col("clue") != "")).groupBy(
        "rule", "clue"
    )
    unique_matches = candidates.agg(
        F.when(F.min("id") == F.max("id"), F.min("id")).alias("sole")
    ).dropna()
    return (
        checkpoint(reference_df.select("id").distinct()).join_side,
        checkpoint(unique_matches).join_side,
    )


def _resolve_id_column(
    markets: DataFrame,
    id_column: str,
    symbol: Column,
    lookups: tuple[DataFrame, DataFrame],
) -> DataFrame:
    known_ids, unique_matches = lookups
    raw_id = F.col(id_column)
    is_exact = F.col("id").isNotNull()
    lookup_keys = {
        "rule": F.when(raw_id.isNull(), "symbol").otherwise("folded"),
        "clue": _normalize_text(F.coalesce(raw_id, symbol)),
    }
    keyed_df = markets.join(known_ids, raw_id == F.col("id"), "left").withColumns(
        lookup_keys
    )
    rule = (
        F.when(is_exact, "exact")
        .when(F.isnull("sole"), "unresolved")
        .otherwise(F.col("rule"))
    )
    resolved_columns = {
        id_column: F.coalesce("id", "sole", raw_id),
        RULE_COLUMNS[id_column]: rule,
    }
    joined_df = join_lookup(keyed_df, unique_matches, list(lookup_keys), "left")
    return joined_df.withColumns(resolved_columns).drop("id", "sole", *lookup_keys)


def repair_ids(staging: Staging) -> DataFrame:
    """Resolve each market's exchange, base and quote ids, and record the rule applied to each.

    An id found verbatim in another feed is ``exact``. Otherwise it is replaced by the unique known
    id that matches it, ignoring surrounding spaces and ASCII case (``folded``). A null currency id
    is filled from a unique match on the row's ``symbol``. Anything else stays ``unresolved``.
    """
    null_symbol = F.lit(None).cast("string")
    exchange_lookups = _build_id_lookups(
        staging.exchanges.select("exchangeId", null_symbol).toDF("id", "symbol")
    )
    currencies = staging.assets.select("id", "symbol").union(
        staging.rates.select("id", "symbol")
    )
    currency_lookups = _build_id_lookups(currencies)
    markets = _resolve_id_column(
        staging.markets, "exchangeId", null_symbol, exchange_lookups
    )
    markets = _resolve_id_column(
        markets, "baseId", F.col("baseSymbol"), currency_lookups
    )
    return _resolve_id_column(
        markets, "quoteId", F.col("quoteSymbol"), currency_lookups
    )
