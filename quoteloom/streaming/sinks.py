"""Streaming table sinks and helpers for starting and awaiting queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quoteloom.operators.upsert import upsert
from quoteloom.sources.layout import PartitionSpec
from quoteloom.sources.versioned import CombineFn, VersionedTable

Output = TypeVar("Output")

_STATUS_CHECK_SECONDS = 5


@dataclass(frozen=True)
class StreamHandle(Generic[Output]):
    """Active streaming queries and a ``read`` callable that returns their output so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], Output]

    def finish(self) -> Output:
        await_queries(*self.queries)
        return self.read()


def await_queries(
    *queries: StreamingQuery, report: Callable[[Row], None] | None = None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise.

    ``report`` is called with each batch's observed metrics as batches complete.
    """
    last_batch_ids = dict.fromkeys(queries, -1)
    try:
        while last_batch_ids:
            for query in list(last_batch_ids):
                terminated = query.awaitTermination(_STATUS_CHECK_SECONDS)
                if report:
                    last_batch_ids[query] = _report_batches(
                        query, last_batch_ids[query], report
                    )
                if terminated:
                    del last_batch_ids[query]
    finally:
        for query in last_batch_ids:
            query.stop()


def _report_batches(
    query: StreamingQuery, last_batch_id: int, report: Callable[[Row], None]
) -> int:
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.observedMetrics:
            last_batch_id = progress.batchId
            for metrics in progress.observedMetrics.values():
                report(metrics)
    return last_batch_id


def checkpoint_path(table_path: str) -> str:
    """Return a checkpoint path inside the table's folder, since the two are only valid together."""
    return f"{table_path}/_checkpoint"


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each batch. After a crash, the last is replayed with the same ID."""
    return start(df.writeStream.foreachBatch(process_batch), checkpoint, every)


def append_to(
    df: DataFrame, path: str, every: str | None = None
) -> StreamHandle[DataFrame]:
    """Append a stream to a Parquet table with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", path)
    query = start(writer, checkpoint_path(path), every)
    return StreamHandle(
        [query], lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def upsert_into(
    df: DataFrame,
    path: str,
    combine: CombineFn,
    partition_spec: PartitionSpec,
    every: str | None = None,
) -> StreamHandle[DataFrame]:
    """Upsert each batch into a table exactly once, merging rows with ``combine``.

    These jobs accept arbitrarily late rows, so a watermark could never evict from a state store.
    The table holds the state instead: a batch reads and rewrites only the affected partitions,
    and executors keep no state between batches.
    """
    table = VersionedTable(df.sparkSession, path, df.schema, partition_spec)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(table, batch_df, combine, version=batch_id)

    return StreamHandle(
        [for_each_batch(df, upsert_batch, checkpoint_path(path), every)], table.read
    )
