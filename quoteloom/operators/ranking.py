"""Ranks, percentage shares and top-N rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numbers import percent_of
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.ordered import with_window_columns, sum_following

_BUCKETS_PER_DOUBLING = 64


def with_rank_and_share(
    df: DataFrame, group_cols: Sequence[str], amount_col: str, rank: str, share: str
) -> DataFrame:
    """Add each row's ``rank`` and percentage ``share`` in its group by a non-negative ``amount_col``.

    The largest amount has rank 1 and ties share a rank. Rows are counted per amount before
    sorting, and the distinct amounts are sorted in buckets about 1% wide, so neither a large group
    nor a large tie ends up in one task.
    """
    # Amounts are join keys below, and recomputing a floating-point sum can give a different value.
    df = checkpoint(df).frame
    amount_counts = df.groupBy(*group_cols, amount_col).agg(F.count("*").alias("_rows"))
    totals = amount_counts.groupBy(*group_cols).agg(
        F.sum(F.col(amount_col) * F.col("_rows")).alias("_total")
    )
    ranked_df = with_window_columns(
        amount_counts,
        keys=group_cols,
        order=[amount_col],
        block=F.floor(F.log2(amount_col) * _BUCKETS_PER_DOUBLING),
        _larger=sum_following(F.col("_rows")),
    )
    rank_lookup = join_lookup(ranked_df, totals, group_cols).select(
        *group_cols,
        amount_col,
        (F.coalesce("_larger", F.lit(0)) + 1).alias(rank),
        percent_of(amount_col, "_total").alias(share),
    )
    return join_lookup(df, rank_lookup, [*group_cols, amount_col])


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a row number limit before the shuffle (up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``limit``
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
