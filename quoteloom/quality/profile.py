"""Column profiling of the staging tables, for review before a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import FEEDS, Feed
from quoteloom.functions.numbers import is_finite
from quoteloom.operators.stack import union_with_label
from quoteloom.sources.tables import Staging

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _profile_column(name: str, data_type: str) -> Column:
    value = F.col(name)
    finite_value = (
        F.when(is_finite(name), value)
        if data_type in ("int", "double")
        else F.lit(None)
    )
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("nulls"),
        F.count_if(~is_finite(name) if data_type == "double" else F.lit(False)).alias(
            "non_finite"
        ),
        F.min(finite_value.cast("double")).alias("min_value"),
        F.max(finite_value.cast("double")).alias("max_value"),
        F.hll_sketch_estimate(sketch).alias("distinct_values"),
    )


def profile_table(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Compute each column's range and null, non-finite and estimated distinct counts in one scan."""
    column_profiles = F.array(
        *(_profile_column(name, data_type) for name, data_type in feed.fields.items())
    )
    return staged_df.agg(column_profiles.alias("columns")).select(F.inline("columns"))


def profile_staging(staging: Staging) -> DataFrame:
    profiles = {
        feed.staged_table: profile_table(getattr(staging, name), feed)
        for name, feed in FEEDS.items()
    }
    return union_with_label("table_name", profiles)
