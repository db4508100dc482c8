"""The producer: poll the endpoints, and publish every record of every response."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.envelopes import (
    parse_envelopes,
    outcome_counts,
    explode_records,
)
from quoteloom.sources.endpoints import fetch
from quoteloom.sources.tables import RESPONSES_TABLE, table_path
from quoteloom.sources.topics import Topics
from quoteloom.streaming.sinks import StreamHandle, append_to, start, await_queries

log = logging.getLogger(__name__)

POLL_INTERVAL = "60 seconds"


def poll_endpoints(
    spark: SparkSession,
    endpoints: Sequence[tuple[str, str]],
    folder: str,
    every: str | None = None,
) -> StreamHandle[DataFrame]:
    """Fetch every ``(feed, url)`` once per trigger and append the responses to a data folder.

    The rate source numbers requests, one batch per poll, so response IDs continue after a restart.
    """
    indexed_endpoints = [
        (index, feed, url) for index, (feed, url) in enumerate(endpoints)
    ]
    endpoints_df = spark.createDataFrame(
        indexed_endpoints, "place bigint, feed string, url string"
    )
    counter = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=len(indexed_endpoints)
    )
    requests = counter.join(
        endpoints_df, F.col("value") % len(indexed_endpoints) == F.col("place")
    ).select(
        F.col("value").alias("response_id"),
        "feed",
        "url",
        F.current_timestamp().alias("polled_at"),
    )
    return append_to(fetch(requests), table_path(folder, RESPONSES_TABLE), every)


def _log_skipped_responses(polls: Row) -> None:
    log.info("published %d records from %d responses", polls.records, polls.delivered)
    if polls.bad_url:
        log_args = polls.failed, polls.unreadable, polls.empty, polls.bad_url
        log.warning(
            "skipped %d failed, %d unreadable and %d empty responses, e.g. %s",
            *log_args
        )


def publish_responses(
    responses: DataFrame, topics: Topics, checkpoint: str, every: str | None = None
) -> None:
    """Publish one unkeyed message per record in a stream of responses, including duplicates.

    Failed, unreadable and empty responses are skipped without failing the stream, and each batch
    logs their counts. Blocks until the stream terminates.
    """
    bad_url = F.max(F.when(F.col("outcome") != "delivered", F.col("url"))).alias(
        "bad_url"
    )
    envelopes = parse_envelopes(responses).observe("polls", *outcome_counts(), bad_url)
    await_queries(
        start(topics.publisher(explode_records(envelopes)), checkpoint, every),
        report=_log_skipped_responses,
    )
