"""Joins that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this keeps NaN and is pushed down to the scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df``, usually one row of aggregates per key, to ``df`` with null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from
    a shuffle, and a lookup just aggregated by the join keys does not. Null-safe keys hash
    differently from plain ones, which forces a small extra shuffle of the lookup and enables skew
    join handling. A lookup that is small at runtime is broadcast as usual.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
