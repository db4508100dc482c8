"""Checks and ratios for doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Check finiteness with two predicates that can be pushed down. Spark sorts NaN above infinity."""
    return (F.col(col_name) > -math.inf) & (F.col(col_name) < math.inf)


def is_positive(col_name: str) -> Column:
    """Check that a value is finite and positive, as required for a valid price, rate or supply."""
    return (F.col(col_name) > 0) & (F.col(col_name) < math.inf)


def percent_of(part_col: str, total_col: str) -> Column:
    """Return ``part_col`` as a percentage of ``total_col``, or null if the total is zero."""
    return F.try_divide(100 * F.col(part_col), F.col(total_col))


def percent_change(before_col: str, after_col: str) -> Column:
    return F.try_divide(100 * (F.col(after_col) - F.col(before_col)), F.col(before_col))


def log_ratio(high: Column, low: Column) -> Column:
    """Return ln(high / low) for positive inputs. The result is finite even if the ratio overflows."""
    ratio = high / low
    return F.when(ratio < math.inf, F.ln(ratio)).otherwise(F.ln(high) - F.ln(low))


def clamp(value: Column, lower: Column, upper: Column) -> Column:
    """Clamp ``value`` to the bounds, e.g. when rounding pushes a mean outside its input range."""
    return F.least(F.greatest(value, lower), upper)
