"""Alerts for price moves beyond a threshold from an asset's anchor, the price at its last alert.

Each alert depends on the previous one, so an asset's messages must be scanned in order. Most can
be pruned: messages are split into segments (the ``stretch`` column), and a segment is skipped if
its min and max prices are both within the anchor's threshold band. Each iteration scans, for
every asset, the next segment that breaches the band.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup
from quoteloom.operators.latest import latest
from quoteloom.operators.lineage import cached, checkpoint
from quoteloom.operators.stack import union_all
from quoteloom.sources.topics import Topics
from quoteloom.sources.versioned import CompactedTable
from quoteloom.streaming.sinks import StreamHandle, checkpoint_path, for_each_batch
from quoteloom.streaming.windows import asset_prices

_ANCHOR_CHAIN_SCHEMA = (
    "seq bigint, id string, polled_at timestamp, priceUsd double, anchor_price double"
)
_ALERT_SCHEMA = f"{_ANCHOR_CHAIN_SCHEMA}, direction string"
_ANCHOR_STATE_SCHEMA = "id string, priceUsd double, batch bigint"

# Segment limit per asset, which bounds the number of iterations per batch.
_MAX_SEGMENTS = 64

RecordBatches = Iterator[pa.RecordBatch]


def _walk(batches: RecordBatches, up: float, down: float) -> RecordBatches:
    """Yield the messages that trigger an alert. On input, ``anchor_price`` is the anchor at the
    start of the segment; on output, it is the anchor that the alert replaces."""
    current_asset_id = anchor = None
    for batch in batches:
        alert_indices, previous_anchors = [], []
        columns = (
            batch[name].to_pylist() for name in ("id", "priceUsd", "anchor_price")
        )
        for index, (asset_id, price, initial_anchor) in enumerate(zip(*columns)):
            if asset_id != current_asset_id:
                current_asset_id = asset_id
                anchor = initial_anchor
            if price >= up * anchor or price <= down * anchor:
                alert_indices.append(index)
                previous_anchors.append(anchor)
                anchor = price
        alerts = batch.drop_columns("anchor_price").take(
            pa.array(alert_indices, pa.int64())
        )
        yield alerts.append_column(
            "anchor_price", pa.array(previous_anchors, pa.float64())
        )


def compute_anchor_chain(
    prices: DataFrame,
    anchors: DataFrame,
    up: float,
    down: float,
    stretch_rows: int = 200_000,
) -> DataFrame:
    """Return the ``prices`` that become anchors, starting from the stored ``anchors`` (``id``,
    ``priceUsd``). Each row includes the ``anchor_price`` that it replaces, if any."""
    asset_stats = prices.groupBy("id").agg(
        F.min_by(F.struct(*prices.columns), "seq").alias("first"),
        (F.max("seq").cast("double") - F.min("seq") + 1).alias("width"),
        F.least(F.ceil(F.count("*") / stretch_rows), F.lit(_MAX_SEGMENTS)).alias(
            "stretches"
        ),
    )
    stored_anchors = anchors.select("id", F.col("priceUsd").alias("stored"))
    assets = checkpoint(asset_stats.join(stored_anchors, "id", "left"))
    chain = [
        assets.frame.filter(F.isnull("stored")).selectExpr(
            "first.*", "stored AS anchor_price"
        )
    ]

    relative_position = (F.col("seq").cast("double") - F.col("first.seq")) / F.col(
        "width"
    )
    segmented_prices = (
        join_lookup(prices, assets.join_side, ["id"])
        .filter(F.col("stored").isNotNull() | (F.col("seq") > F.col("first.seq")))
        .select(
            F.floor(relative_position * F.col("stretches")).alias("stretch"),
            *prices.columns,
        )
    )
    min_max_aggs = F.min("priceUsd").alias("low"), F.max("priceUsd").alias("high")
    segment_stats = checkpoint(
        segmented_prices.groupBy("id", "stretch").agg(*min_max_aggs)
    ).frame

    anchor = F.col("anchor_price")
    breaches_band = (F.col("high") >= up * anchor) | (F.col("low") <= down * anchor)
    scan_state = assets.frame.select(
        "id", F.lit(-1), F.coalesce("stored", "first.priceUsd")
    )
    while True:
        candidates = segment_stats.join(
            scan_state.toDF("id", "walked", "anchor_price"), "id"
        )
        next_segments = candidates.filter(
            (F.col("stretch") > F.col("walked")) & breaches_band
        )
        next_segments = checkpoint(
            next_segments.groupBy("id", anchor).agg(F.min("stretch").alias("stretch"))
        )
        if not next_segments.rows:
            return union_all(chain)
        prices_to_scan = join_lookup(
            segmented_prices, next_segments.join_side, ["id", "stretch"]
        ).repartition("id")
        scan_result = prices_to_scan.sortWithinPartitions("id", "seq").mapInArrow(
            partial(_walk, up=up, down=down), f"stretch bigint, {_ANCHOR_CHAIN_SCHEMA}"
        )
        alerts = checkpoint(scan_result).frame
        chain.append(alerts.drop("stretch"))
        scan_state = alerts.groupBy("id").agg(
            F.max("stretch"), F.max_by("priceUsd", "seq")
        )


def price_alerts(
    topics: Topics,
    folder: str,
    every: str | None = None,
    up: float = 1.02,
    down: float = 0.98,
) -> StreamHandle[DataFrame]:
    """Append an alert for each price of at least ``up`` or at most ``down`` times its anchor.

    An asset's first price is its initial anchor, and anchors never expire. Each batch commits its
    alerts before its updated anchors, so a replayed batch starts from the same anchors.
    """
    prices = asset_prices(topics)
    get_latest_anchors = partial(latest, keys=["id"], order=["batch"])
    alerts = CompactedTable(prices.sparkSession, f"{folder}/alerts", _ALERT_SCHEMA)
    anchors = CompactedTable(
        prices.sparkSession,
        f"{folder}/anchors",
        _ANCHOR_STATE_SCHEMA,
        get_latest_anchors,
    )
    is_alert = F.col("anchor_price").isNotNull()
    direction = F.when(F.col("priceUsd") >= up * F.col("anchor_price"), "up").otherwise(
        "down"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if anchors.is_written(batch_id):
            return
        with cached(batch_df):
            chain = compute_anchor_chain(batch_df, anchors.read(), up, down)
        alerts.append(
            chain.filter(is_alert).withColumn("direction", direction), batch_id
        )
        updated_anchors = chain.groupBy("id").agg(
            F.max_by("priceUsd", "seq").alias("priceUsd")
        )
        anchors.append(
            updated_anchors.withColumn("batch", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    return StreamHandle(
        [for_each_batch(prices, process_batch, checkpoint_path(folder), every)],
        alerts.read,
    )
