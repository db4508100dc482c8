"""Find the market stream's most frequent trading pairs (heavy hitters) with a fixed-size sketch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import PAIR_KEY
from quoteloom.operators.joins import all_not_null
from quoteloom.operators.lineage import checkpoint
from quoteloom.sources.versioned import VersionedTable
from quoteloom.streaming.sinks import StreamHandle, checkpoint_path, for_each_batch

_SUMMARY_SCHEMA = (
    "baseId string, quoteId string, estimated_rows bigint, total_rows bigint"
)


def _merge_into_summary(
    summary: DataFrame, pairs: DataFrame, max_counters: int
) -> DataFrame:
    """Merge a batch of pairs into a Misra-Gries summary (Agarwal et al., "Mergeable Summaries").

    The batch is counted exactly. On overflow, the top ``max_counters`` counts are kept, minus the
    smallest of them. Across all batches, no pair is undercounted by over total / ``max_counters``.
    """
    incoming = pairs.select(
        *PAIR_KEY, F.lit(1).alias("estimated_rows"), F.lit(1).alias("new_rows")
    )
    counts = checkpoint(
        incoming.unionByName(summary, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("estimated_rows").alias("estimated_rows"),
            F.count("new_rows").alias("new_rows"),
            F.max("total_rows").alias("earlier_rows"),
        ),
        total=F.sum("new_rows") + F.coalesce(F.max("earlier_rows"), F.lit(0)),
    )
    top_pairs = counts.frame.orderBy(F.desc("estimated_rows"), *PAIR_KEY).limit(
        max_counters
    )
    decrement = (
        top_pairs.agg(F.min("estimated_rows")).first()[0]
        if counts.rows > max_counters
        else 0
    )
    return top_pairs.select(
        *PAIR_KEY,
        (F.col("estimated_rows") - decrement).alias("estimated_rows"),
        F.lit(counts.figures["total"]).cast("bigint").alias("total_rows"),
    )


def frequent_pairs(
    markets: DataFrame,
    path: str,
    every: str | None = None,
    share: float = 0.005,
    error: float = 0.0005,
) -> StreamHandle[DataFrame]:
    """Track a stream of staged markets and list every pair with at least ``share`` of its rows.

    No listed pair has less than ``share - error``, and no estimate is off by more than ``error``.
    """
    pairs = markets.filter(all_not_null(*PAIR_KEY)).select(*PAIR_KEY)
    summary = VersionedTable(markets.sparkSession, path, _SUMMARY_SCHEMA)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        if not summary.is_written(batch_id):
            summary.replace(
                _merge_into_summary(summary.read(), batch_df, math.ceil(1 / error)),
                batch_id,
            )

    is_frequent = F.col("estimated_rows") >= (share - error) * F.col("total_rows")
    query = for_each_batch(pairs, update_summary, checkpoint_path(path), every)
    return StreamHandle([query], lambda: summary.read().filter(is_frequent))
