"""Lenient casts between raw feed strings and staging types. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def to_int(text: Column) -> Column:
    """Cast to int, truncating (``-1.9`` becomes -1). Return null for exponents or 32-bit overflow."""
    integer_part = F.regexp_replace(
        text, r"^\s*([+-]?)(?=\.?\d)(\d*)\.\d*\s*$", r"$1\0$2"
    )
    return F.when(text.contains("."), integer_part).otherwise(text).try_cast("int")


def to_double(text: Column) -> Column:
    """Cast to double, accepting exponents, ``NaN``, ``Infinity`` and ``-Infinity``. Return null for
    Java type suffixes and hexadecimal literals, which a plain cast would accept."""
    is_java_literal = text.rlike(r"^[^a-zA-Z]*+(?:[eE][^a-zA-Z]*+)?+[dDfFxX]")
    return F.when(~is_java_literal, text).try_cast("double")


def to_boolean(text: Column) -> Column:
    """Cast true/t/yes/y/1 and false/f/no/n/0 to boolean, ignoring case."""
    return text.try_cast("boolean")


def to_timestamp(epoch_millis: Column) -> Column:
    """Cast epoch milliseconds to a timestamp truncated to seconds; null outside years 1 to 9999."""
    seconds = (to_double(epoch_millis) / 1000).try_cast("bigint")
    return F.when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


_CASTS = {
    "int": to_int,
    "double": to_double,
    "boolean": to_boolean,
    "timestamp": to_timestamp,
}
CASTABLE_TYPES = tuple(_CASTS)


def cast_to_type(text: Column, data_type: str) -> Column:
    """Cast ``text`` to the given staging type. Strings are never trimmed or case-folded."""
    return text if data_type == "string" else _CASTS[data_type](text)


def boolean_label(flag: Column) -> Column:
    """Format a boolean for the warehouse as ``TRUE`` or ``FALSE``, preserving nulls."""
    return F.when(flag, "TRUE").when(~flag, "FALSE")
