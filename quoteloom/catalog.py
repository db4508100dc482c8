"""Registry of jobs that can be run by name on a data folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import jobs as analytics
from quoteloom.graph import jobs as graph
from quoteloom.models import jobs as models
from quoteloom.plans import jobs as batch
from quoteloom.plans import stages as batch_stages
from quoteloom.quality import jobs as quality
from quoteloom.streaming import jobs as streams
from quoteloom.streaming import stages as stream_stages

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        batch,
        streams,
        quality,
        analytics,
        graph,
        models,
        stream_stages,
        batch_stages,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def get_job_description(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
