"""Pack documents into fixed-length training sequences with little padding.

``split_into_pieces`` tokenizes and splits documents, ``pack`` assigns each piece a sequence and an
offset, and ``assemble_sequences`` builds the sequences. Token ids are stored in binary columns as
little-endian 32-bit integers, the layout that data loaders memory-map.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.llm.batches import from_byte_buffer, lengths_to_offsets, concat_ranges
from quoteloom.llm.bpe import BytePairTokenizer, tokenizable_text
from quoteloom.llm.columns import get_temp_column_name
from quoteloom.llm.packing_plan import Pattern, plan_sequences
from quoteloom.operators.lineage import working_table
from quoteloom.operators.stack import create_small_dataframe
from quoteloom.session import get_shuffle_partitions

TOKEN_ID_DTYPE = np.dtype("<u4")

_SALT_BUCKETS_PER_PARTITION = 4


def split_into_pieces(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    max_seq_len: int = 2048,
    eos_id: int = 1,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each piece.

    Each document is tokenized and ``eos_id`` is appended, so a null or empty text yields only that
    token. A document is split only if it exceeds ``max_seq_len``. Every row is treated as a
    separate document, regardless of its id.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_ids = pa.array([], pa.int64())

        def iter_texts() -> Iterator[pa.Array]:
            nonlocal doc_ids
            for batch in batches:
                doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
                yield batch["text"]

        for encoded in tokenizer.encode_batches(iter_texts()):
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy().astype(TOKEN_ID_DTYPE),
                token_counts.cumsum(),
                eos_id,
            )
            piece_counts = token_counts // max_seq_len + 1
            row_indices, starts = (
                np.repeat(np.arange(len(token_counts)), piece_counts),
                concat_ranges(0, piece_counts) * max_seq_len,
            )
            lengths = np.minimum(token_counts[row_indices] + 1 - starts, max_seq_len)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[row_indices] + 1,
                    "ids": from_byte_buffer(
                        ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )
            doc_ids = doc_ids[len(token_counts) :]

    texts = docs.select(F.col("doc_id").cast("bigint"), tokenizable_text()).toDF(
        "doc_id", "text"
    )
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema)


def _number_pieces_by_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add ``number``, each piece's index among pieces of the same length. To avoid skew, lengths are
    salted in proportion to their frequency, so each salt bucket is a fraction of a task's work.
    """
    spark = pieces.sparkSession
    total = sum(histogram.values())
    target_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(pieces)
    salt_counts = [
        (length, count * target_buckets // total + 1)
        for length, count in histogram.items()
    ]
    salt_counts = F.broadcast(
        create_small_dataframe(spark, salt_counts, "length bigint, stripes bigint")
    )
    salt = F.pmod(F.xxhash64("piece"), F.col("stripes")).alias("stripe")
    salted = pieces.join(salt_counts, "length").select("piece", "length", salt)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("stripe"))
    bucket_totals = (
        salted.groupBy("length", "stripe").count().withColumn("so_far", running_total)
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "stripe").orderBy("piece")
    )
    joined = salted.join(bucket_totals, ["length", "stripe"])
    return joined.select(
        "piece", "length", (F.col("so_far") - row_number).alias("number")
    )


def _build_slots(spark: SparkSession, plan: list[Pattern]) -> DataFrame:
    """Return one row per slot of each pattern, with the range of piece numbers assigned to it."""
    slots = []
    assigned_counts = Counter()
    num_sequences = 0
    for lengths, repeats in plan:
        for length, offset in zip(lengths, lengths_to_offsets(lengths).tolist()):
            slots.append(
                (length, assigned_counts[length], repeats, num_sequences, offset)
            )
            assigned_counts[length] += repeats
        num_sequences += repeats
    columns = "length", "first_number", "repeats", "first_sequence", "offset"
    return create_small_dataframe(
        spark, slots, ", ".join(f"{name} bigint" for name in columns)
    )


def pack(pieces: DataFrame, max_seq_len: int = 2048, max_depth: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``max_seq_len``.

    Sequence ids start at 0, and each sequence's pieces are contiguous from offset 0. Only the length
    histogram is collected to the driver, and only the plan, whose size is bounded by
    ``max_seq_len``, is broadcast.
    """
    id_col = get_temp_column_name(pieces)
    pieces = working_table(
        pieces.withColumn(id_col, F.monotonically_increasing_id()), "pieces"
    )
    lengths = pieces.select(F.col(id_col).alias("piece"), "length")
    histogram = dict(lengths.groupBy("length").count().collect())
    slots = _build_slots(
        pieces.sparkSession, plan_sequences(histogram, max_seq_len, max_depth)
    )

    repeat_index = F.col("number") - F.col("first_number")
    candidate_slots = _number_pieces_by_length(lengths, histogram).join(
        F.broadcast(slots), "length"
    )
    assignments = candidate_slots.filter(
        repeat_index.between(0, F.col("repeats") - 1)
    ).select(
        F.col("piece").alias(id_col),
        (F.col("first_sequence") + repeat_index).alias("sequence_id"),
        "offset",
    )
    return pieces.drop("sequence_id", "offset").join(assignments, id_col).drop(id_col)


def assemble_sequences(
    packed: DataFrame, max_seq_len: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``ids``, and the pieces' ``doc_ids`` and ``offsets``.
    ``ids`` is padded to ``max_seq_len`` unless the token count is already a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(max_seq_len)
        .cast("int")
    )
    padded = F.rpad(
        ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
