"""Corpus jobs that read the ``documents``, ``labels`` or ``embeddings`` tables in a data folder.

The output covers every input row, with digests in place of texts and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm import bpe, packing
from quoteloom.llm.columns import WHITESPACE_CHARS
from quoteloom.llm.embedding_dedup import find_near_duplicate_vectors
from quoteloom.llm.exact_dedup import StreamingDeduplicator
from quoteloom.llm.language import fit_language_model, identify_languages
from quoteloom.llm.line_dedup import remove_repeated_chunks
from quoteloom.llm.simhash import find_near_duplicates
from quoteloom.llm.substring_dedup import remove_earlier_passages
from quoteloom.llm.suffix_dedup import remove_repeated_bytes
from quoteloom.llm.toxicity import score_toxicity
from quoteloom.session import scratch_folder
from quoteloom.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data, name))


def load_tokenizer(name: str, folder: str | None = None) -> bpe.BytePairTokenizer:
    """Load tokenizer ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.BytePairTokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )


def held_out() -> Column:
    """Flag the third of the ids held out from model training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def simhash_components(spark: SparkSession, data: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within Hamming distance 2."""
    return find_near_duplicates(
        read_table(spark, data), shingle_words=3, max_distance=2
    )


def packed_pieces(spark: SparkSession, data: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most 2,048 tokens."""
    pieces = packing.split_into_pieces(
        read_table(spark, data), load_tokenizer("byte_bpe_50k.json")
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def exact_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Select one document from each group of texts that are identical apart from whitespace."""
    source_path = table_path(data, "documents")
    store_path = scratch_folder(spark, "exact-duplicates")
    groups = StreamingDeduplicator(spark, source_path, store_path).catch_up().groups()
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score every document for toxicity, training on the labels that are not held out."""
    labels = read_table(spark, data, "labels").filter(~held_out())
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(read_table(spark, data), labels)
    return scores.select("doc_id", held_out(), "score", predicted, "evidence")


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict every document's language, training on the documents that are not held out."""
    docs = read_table(spark, data)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def token_round_trip(spark: SparkSession, data: str) -> DataFrame:
    """Encode every document with the word-level tokenizer, and decode it again."""
    tokenizer = load_tokenizer("word_bpe_49k.json")
    return bpe.round_trip(read_table(spark, data), tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def earlier_passages(spark: SparkSession, data: str) -> DataFrame:
    """Remove passages of at least 50 words that also occur in a document with a smaller id."""
    normalized_text = F.trim(F.regexp_replace("text", f"[{WHITESPACE_CHARS}]+", " "))
    deduplicated = remove_earlier_passages(read_table(spark, data), min_words=50)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data: str) -> DataFrame:
    """Remove substrings of at least 400 bytes that occur more than once."""
    return remove_repeated_bytes(read_table(spark, data), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_components(spark: SparkSession, data: str) -> DataFrame:
    """Cluster embeddings by linking pairs with a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data, "embeddings"), threshold=0.95
    )


def repeated_line_chunks(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and return the remaining text."""
    deduplicated = remove_repeated_chunks(read_table(spark, data))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed", "removed_spans", "text"
    )
