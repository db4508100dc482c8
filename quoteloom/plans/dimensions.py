"""Dimensions that join without fan-out: one current row per id, or non-overlapping validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.feeds import ASSETS
from quoteloom.functions.casts import boolean_label
from quoteloom.functions.times import DAY, period_index
from quoteloom.operators.latest import latest
from quoteloom.operators.ordered import (
    next_non_null,
    with_window_columns,
    previous_non_null,
    sum_preceding,
)
from quoteloom.operators.records import to_staging_rows
from quoteloom.plans.wide import filter_exchanges_with_update_time
from quoteloom.sources.versioned import CompactedTable

ASSET_ATTRIBUTES = ("name", "rank", "symbol", "explorer")


def current_exchanges(exchanges: DataFrame) -> DataFrame:
    """Return the most recently updated record for each exchange, with its first and last poll times."""
    attributes = F.struct(
        "name",
        "rank",
        boolean_label(F.col("socket")).alias("socket"),
        F.col("exchangeUrl").alias("exchange_url"),
        "updated",
    )
    return (
        filter_exchanges_with_update_time(exchanges)
        .filter(F.col("exchangeId").isNotNull())
        .groupBy(F.col("exchangeId").alias("exchange_id"))
        .agg(
            F.max_by(attributes, F.struct("updated", "seq")).alias("newest"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
        .select("exchange_id", "newest.*", "first_polled_at", "last_polled_at")
    )


def asset_history(assets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with a new version whenever an asset's attributes change."""
    attributes = F.struct(*ASSET_ATTRIBUTES).alias("description")
    snapshots = assets.filter(F.col("id").isNotNull()).select(
        "id", "polled_at", "seq", attributes
    )
    polls = latest(snapshots, ["id", "polled_at"], ["seq"]).drop("seq")

    window_args = {
        "keys": ["id"],
        "order": ["polled_at"],
        "block": period_index("polled_at", DAY),
    }
    with_previous = with_window_columns(
        polls, **window_args, before=previous_non_null(F.col("description"))
    )
    changes = with_previous.filter(
        ~F.col("description").eqNullSafe(F.col("before"))
    ).drop("before")
    versions = with_window_columns(
        changes,
        **window_args,
        earlier=sum_preceding(F.lit(1)),
        valid_to=next_non_null(F.col("polled_at")),
    )
    return versions.select(
        "id",
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version"),
        "description.*",
        F.col("polled_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


class CurrentAssetsTable:
    """A stored table holding the most recently polled version of each asset.

    Upserts are idempotent and order-independent. Ties on poll time are broken by preferring
    messages over staged rows, then by the higher ``seq``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{ASSETS.staged_schema}, is_message boolean, was_staged boolean"
        self._table = CompactedTable(spark, path, schema, _get_latest_assets)

    def merge_staged(self, assets: DataFrame) -> None:
        self._merge(assets, is_message=False)

    def merge_messages(self, messages: DataFrame) -> None:
        self._merge(to_staging_rows(messages, ASSETS), is_message=True)

    def read(self) -> DataFrame:
        """Return each asset with the outcome of merging the messages: inserted, updated or kept."""
        outcome = (
            F.when(~F.col("was_staged"), "inserted")
            .when(F.col("is_message"), "updated")
            .otherwise("kept")
        )
        return self._table.read().select(
            *ASSETS.columns, "polled_at", outcome.alias("outcome")
        )

    def _merge(self, assets: DataFrame, is_message: bool) -> None:
        source_flags = {
            "is_message": F.lit(is_message),
            "was_staged": F.lit(not is_message),
        }
        self._table.append(
            assets.filter(F.col("id").isNotNull()).withColumns(source_flags)
        )


def _get_latest_assets(assets: DataFrame) -> DataFrame:
    version = F.struct(
        *(name for name in assets.columns if name not in ("id", "was_staged"))
    )
    merged = assets.groupBy("id").agg(
        F.max_by(version, F.struct("polled_at", "is_message", "seq")).alias("winner"),
        F.bool_or("was_staged").alias("was_staged"),
    )
    return merged.select("id", "winner.*", "was_staged")
