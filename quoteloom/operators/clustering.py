"""Deduplication that clusters rows by key range or key hash to co-locate similar rows.

Rows that share most of their values compress to a few bytes each, in both shuffle and Parquet
files, but only when adjacent. A plain ``distinct`` hash-partitions on all columns, separating them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.lineage import checkpoint

_SPLITS_PER_TASK = 8


def estimate_num_partitions(df: DataFrame, rows_per_task: int) -> int:
    """Count ``df`` and return the number of partitions it needs, rounded up to a multiple of the
    core count so that the last wave of tasks leaves no cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(df.count() / (rows_per_task * cores)))


def distinct_by_key_range(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Deduplicate whole rows in one shuffle, range-partitioning evenly by ``keys``."""
    return df.repartitionByRange(num_partitions, *keys).distinct()


def distinct_by_key_hash(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Deduplicate whole rows in one shuffle, range-partitioning by the hash of ``keys``.

    A preliminary scan reads only the keys to find skewed groups that must be split across
    partitions. Input already stored in hash order is shuffled in a few large blocks.
    """
    hashed_df = df.withColumn("_group", F.xxhash64(*keys))
    num_partitions = estimate_num_partitions(df, rows_per_task)
    split_size = rows_per_task / _SPLITS_PER_TASK
    skewed_groups = (
        hashed_df.groupBy("_group").count().filter(F.col("count") > split_size)
    )
    skewed_groups = checkpoint(
        skewed_groups.select(
            "_group", F.ceil(F.col("count") / split_size).alias("_pieces")
        )
    )
    base_partition = F.floor(F.col("_group") / 2.0**64 * num_partitions)
    salt = F.when(
        F.col("_pieces").isNotNull(), F.pmod(F.xxhash64(*df.columns), "_pieces")
    )
    partition_id = (
        F.pmod(base_partition + salt.otherwise(0), F.lit(num_partitions))
        .cast("int")
        .alias("_task")
    )
    assigned_df = hashed_df.join(skewed_groups.join_side, "_group", "left").select(
        *df.columns, partition_id
    )
    return assigned_df.repartitionById(num_partitions, "_task").distinct().drop("_task")


def enforce_partition_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort each partition by ``keys``, even if the next operation is a join."""
    # Catalyst eliminates a sort that only feeds a join, so add a generator as an optimiser barrier.
    barrier = F.explode(F.array(F.lit(0)))
    return df.sortWithinPartitions(*keys).withColumn("_once", barrier).drop("_once")
