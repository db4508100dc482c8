"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters: the same whitespace characters that ``bytes.split`` uses.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

DOCUMENT_KEY_TYPE = "struct<rank: bigint, text_hash: bigint>"


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text().cast("binary")


def document_key() -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated.

    The key sorts by id, nulls last.
    """
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    # Stored keys are read back with nullable fields, so cast to match. Otherwise a join would add
    # an implicit cast and reshuffle texts that are already partitioned by this key.
    return F.struct(rank, F.xxhash64(text())).cast(DOCUMENT_KEY_TYPE)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return F.transform(F.array(value), func)[0]


def get_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = "_work"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any with the same name."""
    temp_col = get_temp_column_name(df)
    # The generator blocks predicate pushdown, which would evaluate the struct a second time.
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
