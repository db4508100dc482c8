"""An exact Jaccard self-join that prunes candidate pairs with prefix and positional filtering.

Follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection": with items sorted by
ascending frequency, two similar sets must share an item early enough to still reach the required
overlap. Frequent items, which would pair nearly all sets, therefore generate no candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.ordered import (
    with_window_columns,
    sum_following,
    sum_preceding,
)

# Items of equal frequency are hashed into this many blocks, so a large set is sorted in parallel.
_BLOCKS_PER_FREQUENCY = 64

# Candidate filters use a slightly lower threshold, so floating-point error cannot drop a valid pair.
_EPSILON = 1e-9


def _compute_item_positions(members: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    """Return each set's shared items with the set ``size`` and inclusive suffix length, ``left``."""
    frequencies = members.groupBy(*item_cols).agg(F.count("*").alias("holders"))
    frequency_block = F.col("holders") * _BLOCKS_PER_FREQUENCY + F.pmod(
        F.xxhash64(*item_cols), _BLOCKS_PER_FREQUENCY
    )
    ordered_df = with_window_columns(
        join_lookup(members, frequencies, item_cols).withColumn(
            "tier", frequency_block
        ),
        keys=["set"],
        order=["tier", *item_cols],
        block=F.col("tier"),
        before=sum_preceding(F.lit(1)),
        after=sum_following(F.lit(1)),
    ).fillna(0, ["before", "after"])
    suffix_length = F.col("after") + 1
    return ordered_df.filter(F.col("holders") > 1).select(
        "set",
        *item_cols,
        (F.col("before") + suffix_length).alias("size"),
        suffix_length.alias("left"),
    )


def find_similar_sets(
    df: DataFrame,
    set_col: str,
    item_cols: Sequence[str],
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Find pairs of sets with at least ``min_size`` items each and Jaccard similarity >= ``threshold``.

    Returns ``set_a`` < ``set_b``, ``size_a``, ``size_b``, ``shared`` and ``similarity``.
    """
    members = df.select(F.col(set_col).alias("set"), *item_cols).distinct()
    positions = checkpoint(
        _compute_item_positions(members, item_cols).filter(F.col("size") >= min_size)
    ).frame

    def select_prefix(name: str, min_suffix_ratio: float) -> DataFrame:
        prefix_df = positions.filter(F.col("left") >= min_suffix_ratio * F.col("size"))
        suffix_length = F.col("left").alias(f"{name}_left")
        return prefix_df.select(
            *item_cols, F.struct("size", "set").alias(name), suffix_length
        )

    relaxed_threshold = threshold - _EPSILON
    overlap_ratio = relaxed_threshold / (1 + relaxed_threshold)
    min_overlap = overlap_ratio * (F.col("small.size") + F.col("large.size"))
    candidates = (
        select_prefix("small", 2 * overlap_ratio)
        .join(select_prefix("large", relaxed_threshold), list(item_cols))
        .filter(
            (F.col("small") < F.col("large"))
            & (F.least("small_left", "large_left") >= min_overlap)
        )
        .select("small", "large")
        .distinct()
    )
    small_set_items = candidates.withColumn("set", F.col("small.set")).join(
        positions, "set"
    )
    overlaps = (
        small_set_items.select(
            "small", "large", *item_cols, F.col("large.set").alias("set")
        )
        .join(positions.select("set", *item_cols), ["set", *item_cols])
        .groupBy("small", "large")
        .agg(F.count("*").alias("shared"))
    )
    set_structs = [
        F.struct(f"{name}.set", f"{name}.size") for name in ("small", "large")
    ]
    set_a = F.least(*set_structs)
    set_b = F.greatest(*set_structs)
    shared = F.col("shared")
    return overlaps.select(
        set_a["set"].alias("set_a"),
        set_b["set"].alias("set_b"),
        set_a["size"].alias("size_a"),
        set_b["size"].alias("size_b"),
        shared,
        (shared / (set_a["size"] + set_b["size"] - shared)).alias("similarity"),
    ).filter(F.col("similarity") >= threshold)
