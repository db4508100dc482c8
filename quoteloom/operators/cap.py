"""An exact row limit that keeps the result distributed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 32


def cap_rows(
    df: DataFrame, limit: int, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Deterministically select exactly ``limit`` rows, or all rows if there are fewer.

    ``DataFrame.limit`` sends the whole result through one task. This instead buckets rows by the
    logarithm of a hash, giving at most about 2,000 buckets, each roughly 2% of the combined size
    of the preceding ones. Whole buckets are selected by a filter; only the last one is truncated.

    ``spread_by`` names the columns to hash, all by default. If they come from one side of a join,
    Catalyst pushes the filter down to that side and the dropped rows are never materialised.
    """
    if limit < 0:
        raise ValueError(f"the limit must not be negative: {limit}")
    row_hash = F.shiftrightunsigned(F.xxhash64(*(spread_by or df.columns)), 1).cast(
        "double"
    )
    bucket = F.floor(F.log2(row_hash + 1) * _BUCKETS_PER_DOUBLING)

    remaining = limit
    for bucket_id, size in sorted(df.groupBy(bucket).count().collect()):
        if size > remaining:
            truncated_df = (
                df.filter(bucket == bucket_id).orderBy(*df.columns).limit(remaining)
            )
            return df.filter(bucket < bucket_id).unionByName(truncated_df)
        remaining -= size
    return df
