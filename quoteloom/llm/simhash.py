"""Near-duplicate detection with SimHash fingerprints (Charikar) and Golay-code fuzzy hashing.

Each fingerprint has three segments. Two fingerprints within Hamming distance 2 match exactly on at
least one segment, and each is at most one bit flip from their midpoint. A blocking key combines one
exact segment with the codeword indices of the other two, one of which may be a nearby codeword.
This gives at most 33 keys of about 45 bits, and near-duplicate fingerprints always share one.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quoteloom.llm.batches import rebatch_by_size
from quoteloom.llm.columns import document_key, get_temp_column_name, text_bytes
from quoteloom.llm.golay import INDEX_BITS, MOST_NEARBY, GolayDecoder
from quoteloom.llm.groups import with_component_leader
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint, drop_working_tables, working_table
from quoteloom.session import get_shuffle_partitions

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535

# The bit offset and mask of each segment.
_SEGMENTS = ((0, (1 << 22) - 1), (22, (1 << 21) - 1), (43, (1 << 21) - 1))


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint(content: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of UTF-8 bytes: the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_size(batches):
            yield pa.array(
                [_simhash(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )

    return simhash(content)


def _build_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    """Return each blocking ``key`` of each fingerprint ``node``, with the mask of bit ``flips``
    that produce the key."""
    decoder = GolayDecoder()

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            segments = [nodes >> shift & mask for shift, mask in _SEGMENTS]
            decoded = []
            for segment, (shift, mask) in zip(segments, _SEGMENTS):
                indices, flips = decoder.nearby(segment)
                decoded.append((indices, (flips & mask) << shift))
            for exact_index, segment in enumerate(segments):
                (prefix, prefix_flips), (suffix, suffix_flips) = (
                    decoded[:exact_index] + decoded[exact_index + 1 :]
                )
                prefix = (segment[:, None] << INDEX_BITS | prefix) << INDEX_BITS
                key = (
                    np.hstack((prefix | suffix[:, :1], prefix[:, :1] | suffix[:, 1:]))
                    << 2
                    | exact_index
                )
                flips = np.hstack((prefix_flips, suffix_flips[:, 1:]))
                flips[:, 0] |= suffix_flips[:, 0]
                is_valid = (flips != 0) | (np.arange(2 * MOST_NEARBY - 1) == 0)
                node = np.repeat(nodes, is_valid.sum(axis=1))
                yield pa.record_batch(
                    {"key": key[is_valid], "node": node, "flips": flips[is_valid]}
                )

    return fingerprints.mapInArrow(
        generate_keys, "key bigint, node bigint, flips bigint"
    )


def _split_skewed_buckets(keys: DataFrame, skew_threshold: int) -> DataFrame:
    """Add ``cell``, a secondary join key that splits buckets of over ``skew_threshold`` rows.

    In those buckets it is the midpoint fingerprint, which at most 65 fingerprints can share. This
    avoids an all-pairs comparison within large clusters of near duplicates.
    """
    skewed_keys = checkpoint(
        keys.groupBy("key").count().filter(F.col("count") > skew_threshold)
    )
    flips = F.array(
        *(F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(64)), F.lit(0)
    )
    flips = F.filter(flips, lambda flip: flip.bitwiseAND(F.col("flips")) == flip)
    midpoints = F.transform(flips, lambda flip: flip.bitwiseXOR(F.col("node")))
    sub_buckets = F.explode_outer(F.when(F.col("count").isNotNull(), midpoints)).alias(
        "cell"
    )
    return join_lookup(keys, skewed_keys.join_side, ["key"], "left").select(
        *keys.columns, sub_buckets
    )


def close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, skew_threshold: int = 64
) -> DataFrame:
    """Return all pairs (``one``, ``other``) of the distinct fingerprints in ``node`` within Hamming
    distance ``max_distance``. ``skew_threshold`` does not affect which pairs are found.
    """
    if not 0 <= max_distance < len(_SEGMENTS):
        raise ValueError(
            "three segments guarantee a clean one only up to a distance of 2"
        )
    keys = _split_skewed_buckets(_build_blocking_keys(fingerprints), skew_threshold)
    left = keys.toDF("key", "one", "one_flips", "cell")
    right = keys.toDF("key", "other", "other_flips", "cell")

    # A pair shares many keys. To emit it once, keep only the key for its first matching segment
    # where the smaller fingerprint flips the lower differing bit.
    diff_bits = F.col("one").bitwiseXOR(F.col("other"))
    higher_bit = diff_bits.bitwiseAND(
        F.coalesce(F.try_subtract(diff_bits, F.lit(1)), F.lit(0))
    )
    segment_matches = (
        F.shiftright(diff_bits, shift).bitwiseAND(mask) == 0
        for shift, mask in _SEGMENTS
    )
    first_match = F.coalesce(
        *(F.when(is_match, index) for index, is_match in enumerate(segment_matches))
    )
    is_close_pair = (F.col("one") < F.col("other")) & (
        F.bit_count(diff_bits) <= max_distance
    )
    is_canonical_key = (
        (F.col("key").bitwiseAND(3) == first_match)
        & (diff_bits.bitwiseXOR(higher_bit).bitwiseAND(F.col("one_flips")) != 0)
        & (higher_bit.bitwiseAND(F.col("other_flips")) == higher_bit)
    )
    # Force a sort-merge join: Spark estimates the size of the keys from the much smaller
    # fingerprint input and would otherwise broadcast them.
    candidates = join_lookup(left, right.hint("merge"), ["key", "cell"])
    return candidates.filter(is_close_pair & is_canonical_key).select("one", "other")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(
        "doc_id", document_key(), fingerprint(text_bytes(), shingle_words)
    )
    fingerprints = working_table(
        fingerprints.toDF("doc_id", "document", "node"), "fingerprints"
    )
    # Each fingerprint expands into many keys, so the small input size must not set the parallelism.
    distinct_nodes = (
        fingerprints.select("node")
        .distinct()
        .repartition(get_shuffle_partitions(docs), "node")
    )
    edges = working_table(
        close_pairs(distinct_nodes, max_distance), "close-fingerprints"
    )
    groups = with_component_leader(fingerprints, edges, F.struct("document", "doc_id"))
    drop_working_tables(edges)
    return groups


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null, empty and blank texts have fingerprint zero and are linked like any other text. Duplicate
    rows share a component.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "doc_id",
        F.format_string("%016x", "node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest id.

    Ties on id are broken by the hash of the text, then by the hash of the whole row.
    """
    key_col = get_temp_column_name(docs)
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    leaders = groups.filter(F.col("document") == F.col("leader.document")).select(
        "document"
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    rank_col = get_temp_column_name(keyed_docs)
    deduplicated = keyed_docs.withColumn(
        rank_col, F.row_number().over(dedup_window)
    ).filter(F.col(rank_col) == 1)
    return deduplicated.join(leaders.toDF(key_col), key_col, "semi").drop(
        key_col, rank_col
    )
