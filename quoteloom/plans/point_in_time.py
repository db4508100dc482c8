"""A point-in-time fact table that avoids the wide table's fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import POLL_ORDER
from quoteloom.functions.times import format_utc_timestamp
from quoteloom.operators.asof import join_asof
from quoteloom.plans.star import FACT_MARKETS
from quoteloom.plans.wide import project, alias_columns
from quoteloom.sources.tables import Staging


def _select_dimension_history(dimension_df: DataFrame, id_column: str) -> DataFrame:
    fact_columns = [
        name for name in dimension_df.columns if name in FACT_MARKETS.columns.values()
    ]
    return dimension_df.select(F.col(id_column).alias("id"), *POLL_ORDER, *fact_columns)


def build_point_in_time_fact(staging: Staging) -> DataFrame:
    """Build one fact row per quote, with the latest asset, rate and exchange polled at or before it.

    Quotes without an as-of match in all three dimensions are dropped.
    """
    inputs = project(staging, *POLL_ORDER)
    histories = {
        "exchangeId": _select_dimension_history(inputs.exchanges, "exchange_id"),
        "quoteId": _select_dimension_history(inputs.rates, "rates_id"),
        "baseId": _select_dimension_history(inputs.assets, "asset_id"),
    }
    joined = join_asof(inputs.markets.drop("quoteSymbol"), histories)
    fact = joined.select("seq", *alias_columns(FACT_MARKETS.columns))
    return fact.withColumn("updated", format_utc_timestamp("updated"))
