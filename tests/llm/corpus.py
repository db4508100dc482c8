"""Small test corpora with edge-case rows. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import to_tuples
from tests.rows import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# The operators' internal and output column names, plus one name that needs quoting.
COLLIDING_COLUMNS = (
    *(
        "_work",
        "_WORK_",
        "document",
        "spans",
        "content",
        "node",
        "row",
        "start",
        "hash",
        "count",
    ),
    *("n_removed", "score", "ids", "bag", "toxic", "dotted.name"),
)


def generate_words(
    seed: int, count: int, syllables: str = "ka lo mi ru sen tor vé 東 wu zy"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)
    )


def generate_lines(seed: int, count: int) -> str:
    return "\n".join(generate_words(1000 * seed + line, 12) for line in range(count))


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls, blanks, ties, duplicate IDs and rows, and periodic or long text."""
    article = generate_lines(1, 30)
    passage = generate_words(2, 90)
    repeated_text = generate_words(3, 100)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r\n\n"),
        (4, "One"),
        (5, "oNE two \x1c 😀"),
        (6, "12345 !!!"),
        (11, article),
        (10, article),
        (12, article.replace(" ", "  ") + "\n"),
        (13, article.replace(generate_words(1015, 12), "a changed line")),
        (-7, f"{generate_words(4, 20)} {passage}"),
        (20, f"  {passage}\t{generate_words(5, 20)}"),
        (20, f"{generate_words(6, 70)} {passage}"),
        (21, generate_lines(7, 9)),
        (21, generate_lines(7, 9)),
        (None, generate_lines(8, 9)),
        (None, f"{article}\n{generate_lines(9, 3)}"),
        (None, None),
        (22, f"{repeated_text} and {repeated_text}"),
        (23, "=" * 401),
        (24, "ha " * 300),
        (25, "ha " * 50),
        (2**62, f"{generate_words(10, 70_000)} {passage}"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(COLLIDING_COLUMNS, F.lit("x"))
    return frame(spark, schema, rows).repartition(3).withColumns(extra_columns)


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)))


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``actual`` has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(expected)
    differences = [
        f"{row!r:.300}"
        for row in (actual_counts - expected_counts) + (expected_counts - actual_counts)
    ]
    assert not differences, differences[:5]
