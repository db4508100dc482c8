"""The end-to-end pipeline in one application: responses, topics, staging, wide table and marts."""

from pyspark.sql import DataFrame

from quoteloom.feeds import DEFAULT_YEAR
from quoteloom.plans.star import refresh
from quoteloom.sources.tables import Staging
from quoteloom.sources.topics import FileTopics
from quoteloom.sources.warehouse import Warehouse
from quoteloom.streaming.ingest import stage_feeds
from quoteloom.streaming.producer import publish_responses
from quoteloom.streaming.sinks import checkpoint_path


def stage_responses(
    responses: DataFrame, folder: str, year: int | None = DEFAULT_YEAR
) -> Staging:
    """Publish a stream's new responses and load them into the staging tables in ``folder``."""
    topics = FileTopics(responses.sparkSession, folder)
    publish_responses(responses, topics, checkpoint_path(topics.path))
    return stage_feeds(topics, folder, year=year).finish()


def catch_up(
    responses: DataFrame,
    folder: str,
    warehouse: Warehouse,
    year: int | None = DEFAULT_YEAR,
) -> None:
    """Stage the responses that have arrived since the last call and refresh the marts.

    ``folder`` holds the topics and the staging tables with their checkpoints, so a call interrupted
    at any point resumes without losing or duplicating rows.
    """
    refresh(
        stage_responses(responses, folder, year),
        warehouse,
        time_limit=None,
        resume=False,
    )
