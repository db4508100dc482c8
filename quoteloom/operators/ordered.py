"""Skew-tolerant window calculations over the preceding or following rows of a key.

A plain window sorts all rows of a key in a single task. Here the ordered rows are split into
blocks, such as days. Each block is aggregated to one summary row, a window over the summaries
computes the value carried into each block, and that value is prepended to the block as a seed row.
The row-level window is then partitioned by key and block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WindowCalculation:
    """A calculation over the preceding or following rows: either the nearest non-null value, or an
    aggregate function ``fold``, which must be able to merge its own partial results."""

    value: Column
    ahead: bool = False
    fold: Callable[[str], Column] | None = None

    def summary(self, name: str, order: Sequence[str]) -> Column:
        """Return the aggregate that reduces a block to the value carried into other blocks."""
        if self.fold:
            return self.fold(name)
        # Avoid wrapping a single column in a struct, so that Spark can use hash aggregation.
        sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
        position = F.when(F.col(name).isNotNull(), sort_key)
        return F.min_by(name, position) if self.ahead else F.max_by(name, position)

    def gathered(
        self,
        name: str,
        keys: Sequence[str],
        order: Sequence[str],
        *leading_order: Column
    ) -> Column:
        """Return the window expression over ``keys``, sorted by ``leading_order``, then ``order``."""
        direction = F.desc if self.ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(
            *leading_order, *map(direction, order)
        )
        agg_expr = self.fold(name) if self.fold else F.last(name, ignorenulls=True)
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))


def previous_non_null(value: Column) -> WindowCalculation:
    """Find the nearest non-null ``value`` in the preceding rows."""
    return WindowCalculation(value)


def next_non_null(value: Column) -> WindowCalculation:
    """Find the nearest non-null ``value`` in the following rows."""
    return WindowCalculation(value, ahead=True)


def sum_preceding(value: Column) -> WindowCalculation:
    """Sum ``value`` over the preceding rows; null for the first row."""
    return WindowCalculation(value, fold=F.sum)


def sum_following(value: Column) -> WindowCalculation:
    """Sum ``value`` over the following rows; null for the last row."""
    return WindowCalculation(value, ahead=True, fold=F.sum)


def max_preceding(value: Column) -> WindowCalculation:
    """Find the maximum ``value`` in the preceding rows; null for the first row."""
    return WindowCalculation(value, fold=F.max)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **calculations: WindowCalculation
) -> DataFrame:
    """Add a column for each of ``calculations``, partitioned by ``keys`` and sorted by ``order``.

    ``order`` must be unique within a key, and ``block`` must be non-decreasing in that order. The
    choice of blocks affects how the work is partitioned, not the result.
    """
    blocked_df = rows.withColumns(
        {
            "_block": block,
            "_seed": F.lit(False),
            **{n: calc.value for n, calc in calculations.items()},
        }
    )
    summaries = blocked_df.groupBy(*keys, "_block").agg(
        *(calc.summary(name, order).alias(name) for name, calc in calculations.items())
    )
    seeds = summaries.withColumns(
        {
            name: calc.gathered(name, keys, ["_block"])
            for name, calc in calculations.items()
        }
    ).withColumn("_seed", F.lit(True))
    seeded_df = blocked_df.unionByName(seeds, allowMissingColumns=True).withColumns(
        {
            name: calc.gathered(name, [*keys, "_block"], order, F.desc("_seed"))
            for name, calc in calculations.items()
        }
    )
    return seeded_df.filter(~F.col("_seed")).drop("_block", "_seed")
