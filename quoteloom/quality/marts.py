"""Integrity checks for a published star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.stack import union_with_label
from quoteloom.plans.star import (
    DIM_ASSETS,
    DIM_EXCHANGES,
    DIM_RATES,
    FACT_MARKETS,
    Mart,
)
from quoteloom.sources.warehouse import Warehouse

_FACT_FOREIGN_KEYS = {
    DIM_ASSETS: "base_id",
    DIM_RATES: "quote_id",
    DIM_EXCHANGES: "exchange_id",
}


def star_schema_audit(warehouse: Warehouse) -> DataFrame:
    """Audit the join between the stored fact table and each dimension.

    ``orphan_rows`` are dropped by the join and indicate a stale dimension. If ``joined_rows``
    exceeds ``fact_rows``, duplicate dimension keys (``ambiguous_ids``) inflate dashboard totals.
    """
    fact_df = warehouse.table(FACT_MARKETS.name)

    def audit_dimension(dimension: Mart, foreign_key: str) -> DataFrame:
        fact_counts = fact_df.groupBy(foreign_key).count().toDF("id", "rows")
        dim_counts = warehouse.table(dimension.name).groupBy(*dimension.key).count()
        fact_rows = F.col("rows")
        dim_rows = F.zeroifnull("descriptions")
        totals = fact_counts.join(
            dim_counts.toDF("id", "descriptions"), "id", "left"
        ).agg(
            F.sum(fact_rows).alias("fact_rows"),
            F.sum(F.when(dim_rows == 0, fact_rows)).alias("orphan_rows"),
            F.count_if(dim_rows > 1).alias("ambiguous_ids"),
            F.sum(fact_rows * dim_rows).alias("joined_rows"),
        )
        return totals.fillna(0)

    return union_with_label(
        "dimension",
        {d.name: audit_dimension(d, key) for d, key in _FACT_FOREIGN_KEYS.items()},
    )
