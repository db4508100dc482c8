"""Spark session utilities and the shared directory for checkpoints and scratch data."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Quotes fan out into many wide rows, so even small shuffle partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streams and loops reuse query plans; a large enough codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the INT96 default, these timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. Results do not depend on any of the settings."""
    builder = SparkSession.builder.appName("quoteloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings within a ``with`` block. Streams started inside it keep the overrides."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark's ContextCleaner removes unreferenced shuffle files.
    The cleaner only detects them after a GC, which it otherwise requests every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quoteloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/quoteloom/{label}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run a Spark action on each item concurrently, since running serially would leave cores idle.

    Waits for all actions, then returns the results in order or raises the first failed item's error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_with_timeout(
    spark: SparkSession, seconds: float | None, action: Callable[[], object]
) -> None:
    """Run a Spark action. If it takes over ``seconds``, cancel it and raise ``TimeoutError``."""
    job_group = uuid.uuid4().hex

    def run_in_job_group() -> None:
        spark.sparkContext.setJobGroup(
            job_group, "under a time limit", interruptOnCancel=True
        )
        action()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(run_in_job_group))
        if wait([future], seconds).not_done:
            spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs(job_group)
            if future.exception():
                raise TimeoutError(
                    f"cancelled after {seconds} seconds"
                ) from future.exception()
    future.result()
