"""The star schema: three dimensions and a fact table, rebuilt from the warehouse's wide table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.clustering import distinct_by_key_hash, estimate_num_partitions
from quoteloom.operators.stack import create_small_dataframe, union_with_label
from quoteloom.plans.wide import (
    preview,
    alias_columns,
    build_wide_table,
    format_quote_times,
)
from quoteloom.session import configured, run_concurrently, run_with_timeout
from quoteloom.sources.tables import Staging
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WIDE_TABLE = "wide"
WIDE_KEY = ("exchange_id", "asset_id", "quoteId")

# Maximum attempts per mart during a refresh, and the timeout for each attempt.
MAX_MART_ATTEMPTS = 2
MART_TIMEOUT_SECONDS = 300

# Wide rows deduplicated per task; this many need about 150 MB of memory.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True, eq=False)
class Mart:
    """A deduplicated projection of the wide table. ``key`` is the business key; it is not unique,
    because a change in any other attribute, such as rank, produces another row.

    A mart with nearly as many rows as the wide table is clustered by its ``grouped_by`` columns for
    deduplication. For the others, partial aggregation removes almost all rows before the shuffle.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    grouped_by: tuple[str, ...] = ()

    def build(self, wide: DataFrame) -> DataFrame:
        projected_df = wide.select(*alias_columns(self.columns))
        if not self.grouped_by:
            return projected_df.distinct()
        return distinct_by_key_hash(projected_df, self.grouped_by, ROWS_PER_TASK)

    def settings(self, wide: DataFrame) -> dict[str, str]:
        """Return Spark settings that keep a clustered build within memory by sizing input splits
        by row count rather than by their small size on disk."""
        if not self.grouped_by:
            return {}
        return {
            "spark.sql.files.minPartitionNum": str(
                estimate_num_partitions(wide, ROWS_PER_TASK)
            ),
            # The open cost is a lower bound on split size, and the default 4 MB can hold millions of rows.
            "spark.sql.files.openCostInBytes": "1",
        }


# Each mart's columns, in order, mapped to their source columns in the wide table.
DIM_ASSETS = Mart(
    name="dim_assets",
    key=("id",),
    columns={
        "id": "asset_id",
        "name": "asset_name",
        "rank": "asset_rank",
        "symbol": "asset_symbol",
        "explorer": "explorer",
    },
)
DIM_RATES = Mart(
    name="dim_rates",
    key=("id",),
    columns={
        "id": "rates_id",
        "symbol": "rates_symbol",
        "currency_Symbol": "rates_currency_symbol",
        "type": "rates_type",
    },
)
DIM_EXCHANGES = Mart(
    name="dim_exchanges",
    key=("exchange_id",),
    columns={
        "exchange_id": "exchange_id",
        "name": "exchange_name",
        "rank": "exchange_rank",
        "socket": "socket",
        "exchange_url": "exchange_url",
    },
)
FACT_MARKETS = Mart(
    name="fact_markets",
    key=("exchange_id", "base_id", "quote_id"),
    columns={
        "exchange_id": "exchange_id",
        "base_id": "asset_id",
        "quote_id": "quoteId",
        "supply": "supply",
        "market_cap_usd": "marketCapUsd",
        "price_quote": "priceQuote",
        "price_usd": "priceUsd",
        "rates_usd": "rateUsd",
        "volume_usd": "volumeUsd24Hr",
        "change_percent": "changePercent24Hr",
        "vwap": "vwap24Hr",
        "percent_exchange_volume": "percentExchangeVolume",
        "percent_total_volume": "percentTotalVolume",
        "trading_pairs": "tradingPairs",
        "updated": "updated",
    },
    grouped_by=("base_id", "exchange_id", "quote_id"),
)

DIMENSIONS = (DIM_ASSETS, DIM_RATES, DIM_EXCHANGES)
MARTS = (*DIMENSIONS, FACT_MARKETS)


def export(
    staging: Staging,
    warehouse: Warehouse,
    table: str = WIDE_TABLE,
    limit: int | None = None,
) -> str:
    """Write the wide rows as Parquet, with timestamps as strings, and return the output path."""
    return warehouse.export(table, build_wide_table(format_quote_times(staging), limit))


def load(
    staging: Staging,
    warehouse: Warehouse,
    table: str = WIDE_TABLE,
    limit: int | None = None,
) -> None:
    """Export the wide rows, append the files to a warehouse table and print a preview of them.

    The table and its namespace are created if missing. A failed load raises and appends nothing.
    """
    log.info("loading %s.%s", warehouse.namespace, table)
    export_path = export(staging, warehouse, table, limit)
    warehouse.append_files(table, export_path)
    preview(
        warehouse.spark.read.schema(warehouse.table(table).schema).parquet(export_path)
    ).show()


def rebuild(warehouse: Warehouse, mart: Mart, source: str = WIDE_TABLE) -> None:
    """Rebuild a mart from the stored wide table. On failure, the previous version stays readable."""
    log.info("rebuilding %s.%s", warehouse.namespace, mart.name)
    wide = warehouse.table(source)
    with configured(warehouse.spark, mart.settings(wide)):
        warehouse.replace(mart.name, mart.build(wide), warehouse.last_load(source))


class StepResult(NamedTuple):
    """The refresh result for one table: ``built``, ``failed``, ``blocked`` by an upstream failure,
    or ``kept`` because an earlier run already built it."""

    table_name: str
    attempts: int
    outcome: str


class RefreshFailed(RuntimeError):
    def __init__(self, steps: list[StepResult]) -> None:
        failed = (step.table_name for step in steps if step.outcome == "failed")
        super().__init__(f"could not build {', '.join(failed)}; the log has the causes")
        self.steps = steps


def rebuild_with_retry(
    warehouse: Warehouse,
    mart: Mart,
    source: str = WIDE_TABLE,
    time_limit: float | None = MART_TIMEOUT_SECONDS,
) -> StepResult:
    """Rebuild a mart, retrying once if it fails or times out after ``time_limit`` seconds."""
    for attempt in range(1, MAX_MART_ATTEMPTS + 1):
        try:
            run_with_timeout(
                warehouse.spark, time_limit, lambda: rebuild(warehouse, mart, source)
            )
            return StepResult(mart.name, attempt, "built")
        except Exception as error:
            log.warning("attempt %d at %s failed: %s", attempt, mart.name, error)
    return StepResult(mart.name, MAX_MART_ATTEMPTS, "failed")


def refresh(
    staging: Staging,
    warehouse: Warehouse,
    limit: int | None = None,
    time_limit: float | None = MART_TIMEOUT_SECONDS,
    resume: bool = True,
) -> list[StepResult]:
    """Load the wide table and rebuild every mart. Raises ``RefreshFailed`` if a mart cannot be built.

    The dimensions are built first and independently. The fact table is built only after all three
    succeed, to preserve referential integrity. With ``resume``, a refresh whose load has not reached
    the fact table is continued instead: nothing is loaded, and completed marts are skipped.
    """
    last_load = warehouse.last_load(WIDE_TABLE)
    if resume and last_load and not warehouse.is_built(FACT_MARKETS.name, last_load):
        warehouse.register_loads(WIDE_TABLE)
        steps = [StepResult(WIDE_TABLE, 0, "kept")]
    else:
        load(staging, warehouse, limit=limit)
        last_load, steps = warehouse.last_load(WIDE_TABLE), [
            StepResult(WIDE_TABLE, 1, "built")
        ]

    def build_mart(mart: Mart) -> StepResult:
        if warehouse.is_built(mart.name, last_load):
            return StepResult(mart.name, 0, "kept")
        if any(step.outcome == "failed" for step in steps):
            return StepResult(mart.name, 0, "blocked")
        return rebuild_with_retry(warehouse, mart, WIDE_TABLE, time_limit)

    steps += run_concurrently(warehouse.spark, build_mart, DIMENSIONS)
    steps.append(build_mart(FACT_MARKETS))
    if steps[-1].outcome != "built":
        raise RefreshFailed(steps)
    return steps


def build_run_report(warehouse: Warehouse, steps: list[StepResult]) -> DataFrame:
    """Return one row per step with its table's current ``row_count``, or null for a missing mart."""

    def count_rows(name: str) -> int | None:
        return (
            warehouse.table(name).count()
            if name == WIDE_TABLE or warehouse.is_built(name)
            else None
        )

    schema = "table_name string, attempts int, outcome string, row_count bigint"
    return create_small_dataframe(
        warehouse.spark,
        [(*step, count_rows(step.table_name)) for step in steps],
        schema,
    )


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for the five stored tables."""
    names = (WIDE_TABLE, *(mart.name for mart in MARTS))
    counts = {
        name: warehouse.table(name).agg(F.count("*").alias("row_count"))
        for name in names
    }
    return union_with_label("table_name", counts)


def row_and_key_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``row_counts`` plus ``key_count``, the number of distinct business keys in each table."""

    def compute_counts(name: str, key: tuple[str, ...]) -> DataFrame:
        key_count = F.count_distinct(*key).alias("key_count")
        return warehouse.table(name).agg(F.count("*").alias("row_count"), key_count)

    keys_by_table = {WIDE_TABLE: WIDE_KEY, **{mart.name: mart.key for mart in MARTS}}
    return union_with_label(
        "table_name",
        {name: compute_counts(name, key) for name, key in keys_by_table.items()},
    )
