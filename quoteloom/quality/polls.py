"""Health and outage reports for the provider's endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.times import HOUR, period_index, period_start
from quoteloom.operators.envelopes import (
    parse_envelopes,
    outcome_counts,
    request_failed,
)
from quoteloom.operators.ordered import next_non_null, with_window_columns


def poll_health(responses: DataFrame) -> DataFrame:
    """Count failed, unusable and successful polls by feed and hour."""
    hour = period_start("polled_at", HOUR).alias("hour_start")
    return parse_envelopes(responses).groupBy("feed", hour).agg(*outcome_counts())


def endpoint_outages(responses: DataFrame) -> DataFrame:
    """Return each run of consecutive failed requests to an endpoint, with its recovery time.

    Failures are grouped into outages by the next successful request.
    """
    order_columns = ["polled_at", "response_id"]
    requests = with_window_columns(
        responses.select("url", *order_columns, request_failed().alias("failed")),
        keys=["url"],
        order=order_columns,
        block=period_index("polled_at", HOUR),
        recovery=next_non_null(F.when(~F.col("failed"), F.struct(*order_columns))),
    )
    return (
        requests.filter("failed")
        .groupBy("url", "recovery")
        .agg(
            F.min_by("response_id", F.struct(*order_columns)).alias(
                "first_response_id"
            ),
            F.min("polled_at").alias("started_at"),
            F.max("polled_at").alias("last_failed_at"),
            F.count("*").alias("failed_polls"),
        )
        .withColumn("recovered_at", F.col("recovery.polled_at"))
        .drop("recovery")
    )
