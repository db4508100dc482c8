"""Monitor the raw messages on the feed topics."""

from pyspark.sql import DataFrame

from quoteloom.feeds import FEEDS
from quoteloom.operators.records import decode
from quoteloom.sources.topics import Topics
from quoteloom.sources.versioned import CompactedTable
from quoteloom.streaming.sinks import (
    StreamHandle,
    append_to,
    checkpoint_path,
    for_each_batch,
)

MONITOR_INTERVAL = "1 minute"


def monitor(
    topics: Topics, path: str, every: str | None = None
) -> StreamHandle[DataFrame]:
    """Consume all four topics, print each batch's first rows and store every message at ``path``.

    Spark's console sink would collect the whole batch just to print twenty rows.
    """
    messages = decode(topics.stream(FEEDS)).select("message")
    message_table = CompactedTable(messages.sparkSession, path, messages.schema)

    def show_and_append(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.show(truncate=100)
        message_table.append(batch_df, batch_id)

    query = for_each_batch(messages, show_and_append, checkpoint_path(path), every)
    return StreamHandle([query], message_table.read)


def tail(
    topics: Topics, path: str, every: str | None = None
) -> StreamHandle[DataFrame]:
    """Store the messages that arrive after the first start. Restarts resume from the checkpoint."""
    messages = decode(topics.stream_from_latest(FEEDS, checkpoint_path(path)))
    return append_to(messages.select("seq", "topic", "message"), path, every)
