"""Materialize intermediate results so they are computed once and survive executor loss."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quoteloom.session import scratch_folder, get_checkpoint_dir
from quoteloom.sources import files

BROADCAST_BYTES = 64 << 20

_CHECKPOINT_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@dataclass(frozen=True)
class CheckpointResult:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    size: int
    figures: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if its estimated size is within the threshold."""
        return F.broadcast(self.frame) if self.is_small else self.frame


def _estimate_row_bytes(rows: DataFrame) -> Column:
    variable_width_types = ("string", "binary", "array", "map", "struct")
    byte_lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype.startswith(variable_width_types)
    )
    return sum(byte_lengths, F.lit(8 + 8 * len(rows.columns)).cast("bigint"))


def checkpoint(rows: DataFrame, **figures: Column) -> CheckpointResult:
    """Checkpoint ``rows`` to shared storage, observing the aggregate metrics in ``figures``."""
    get_checkpoint_dir(rows.sparkSession)
    observation = Observation()
    checkpointed_df = rows.observe(
        observation,
        F.count("*").alias("_rows"),
        F.sum(_estimate_row_bytes(rows)).alias("_size"),
        *(metric.alias(name) for name, metric in figures.items()),
    ).checkpoint()
    metrics = observation.get
    return CheckpointResult(
        checkpointed_df, metrics["_rows"], metrics["_size"] or 0, metrics
    )


def working_table(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    Unlike a checkpoint, this allows column pruning and gives the planner accurate size
    statistics. That matters for iterative self-joins, where size estimates square each iteration.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _CHECKPOINT_DIRS[table] = path
    return table


def drop_working_tables(*tables: DataFrame) -> None:
    """Delete the files backing tables from ``working_table``. They must not be read afterwards."""
    for table in tables:
        files.remove_folder(table.sparkSession, _CHECKPOINT_DIRS.pop(table))


def iterate_until_converged(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], label: str
) -> DataFrame:
    """Apply ``step`` until no row is flagged as ``changed``, and return the result as a working
    table. Each iteration is materialized, then the previous iteration's table is dropped.
    """
    previous_tables = []
    while True:
        observation = Observation()
        table = working_table(
            rows.observe(observation, F.count_if("changed").alias("changes")), label
        )
        drop_working_tables(*previous_tables)
        if not observation.get["changes"]:
            return table
        rows, previous_tables = step(table), [table]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions in a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
