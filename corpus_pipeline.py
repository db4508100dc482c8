"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage consumes the full output of the previous one. All but the last preserve the input
columns, recomputing ``n_chars`` when they modify the text. Extra columns pass through regardless of
their names or null values, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.columns import WHITESPACE_CHARS
from quoteloom.llm.jobs import held_out, load_tokenizer, read_table
from quoteloom.llm.language import fit_language_model, filter_by_language_score
from quoteloom.llm.line_dedup import remove_repeated_chunks
from quoteloom.llm.packing import split_into_pieces, pack
from quoteloom.llm.simhash import drop_near_duplicates
from quoteloom.llm.substring_dedup import remove_earlier_passages
from quoteloom.llm.suffix_dedup import remove_repeated_bytes
from quoteloom.operators.lineage import drop_working_tables, working_table
from quoteloom.session import clean_up_shuffle_files


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``remove_fn`` to the text and drop the documents it reduces to only whitespace."""
    cleaned = remove_fn(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    retained = cleaned.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    updates = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return retained.select(
        [updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    )


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one of the corpus languages.

    Null and empty texts are therefore dropped. Rows with a null ``lang`` or id are scored normally,
    and duplicate rows get the same result. If no row has a ``lang``, any text with a letter is kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs.filter(~held_out())))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each chunk of lines and drop documents that become blank.

    Occurrences are ordered by ascending id, nulls last. Rows with the same id and text are left for
    the next stage to deduplicate. Null or empty texts are kept as empty strings.
    """
    return _apply_text_removal(docs, remove_repeated_chunks)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Exactly one row per cluster is kept, even with duplicate rows or tied ids. Null ids sort last,
    and all texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def deduplicate_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining duplicate substrings and drop documents that become blank.

    Every occurrence of a repeated 400-byte substring is removed regardless of id, along with any
    character split at its boundaries. A repeated 50-word span can be shorter than that, in which
    case it is kept only in the document with the smallest id. Null or empty texts are kept as empty
    strings.
    """
    without_long_duplicates = _apply_text_removal(docs, remove_repeated_bytes)
    clean_up_shuffle_files(spark)
    return _apply_text_removal(without_long_duplicates, remove_earlier_passages)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a packed sequence.

    Every row is packed regardless of id. A null or empty text becomes a single end token, and a
    long text is split into as many pieces as needed.
    """
    pieces = split_into_pieces(docs, load_tokenizer("byte_bpe_50k.json"))
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")))
    position_cols = "sequence_id", "offset"
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *position_cols, "ids"
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_strings),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, writing each result to the shared folder."""
    docs = read_table(spark, sf_dir)
    previous_tables = []
    for name, stage in STAGES:
        docs = working_table(stage(spark, docs, sf_dir), name)
        drop_working_tables(*previous_tables)
        previous_tables = [docs]
    return docs
