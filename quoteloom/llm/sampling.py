"""Bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint


def bounded_sample(
    df: DataFrame, limit: int, key_col: str, stratify_col: str | None = None
) -> DataFrame:
    """Sample up to ``limit`` rows by the hash of ``key_col``, balanced across ``stratify_col``.

    Rows are counted first so that a filter can discard most of the excess during the scan.
    """
    if stratify_col is None:
        with_counts = df.withColumn("_members", F.lit(df.count()))
        tiebreakers = []
    else:
        stratum_counts = checkpoint(
            df.groupBy(stratify_col).agg(F.count("*").alias("_members"))
        )
        with_counts = join_lookup(df, stratum_counts.join_side, [stratify_col])
        tiebreakers = [stratify_col]
    # Approximate the row's rank in a random permutation of its stratum.
    approx_rank = (F.xxhash64(key_col) / 2.0**64 + 0.5) * F.col("_members")
    candidates = with_counts.filter(approx_rank < 1.2 * limit + 30)
    return candidates.orderBy(approx_rank, *tiebreakers).limit(limit).drop("_members")
