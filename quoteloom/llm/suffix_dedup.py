"""Remove long byte strings that occur more than once, using sharded suffix arrays.

A suffix array only finds repeats within its own shard. Texts are therefore split into overlapping
segments and sharded by anchor, which co-locates all occurrences of a string regardless of their
source document. Segments with a unique anchor are filtered out, and identical segments are
deduplicated and shuffled once with their copy count.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quoteloom.llm.anchors import Winnower
from quoteloom.llm.batches import (
    iter_batch_slices,
    explode_content,
    concat_ranges,
    to_byte_buffer,
)
from quoteloom.llm.columns import document_key, let, text_bytes
from quoteloom.llm.induced_sort import build_plcp_array, build_suffix_array
from quoteloom.llm.spans import (
    apply_spans,
    total_span_length,
    merge_spans,
    map_span_gaps,
)
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint, drop_working_tables, working_table
from quoteloom.session import clean_up_shuffle_files

_END, _SEPARATOR = 0, 1


def _find_repeats_in_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of each segment that are covered by repeated windows."""
    data, offsets = to_byte_buffer(shard["content"])
    text = np.insert(data.astype(np.uint16) + 2, offsets[1:], _SEPARATOR)
    text[-1] = _END
    starts = offsets[:-1] + np.arange(len(shard))

    suffix_array = build_suffix_array(text)
    is_repeated = build_plcp_array(text, suffix_array) >= window
    is_repeated[suffix_array[:-1][is_repeated[suffix_array[1:]]]] = True
    has_duplicates = shard["copies"].to_numpy() > 1
    is_repeated[
        concat_ranges(starts[has_duplicates], np.diff(offsets)[has_duplicates])
    ] = True
    # Exclude windows that overlap a separator, since they do not lie within a single text.
    is_repeated[
        concat_ranges(
            starts + np.diff(offsets) - window + 1, np.full(len(shard), window)
        )
    ] = False

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(starts, run_starts, "right") - 1
    return pa.record_batch(
        {
            "digest": shard["digest"].take(segment_indices),
            "skip": (run_starts - starts[segment_indices]).astype(np.int32),
            "length": (run_stops - run_starts + window - 1).astype(np.int32),
        }
    )


def _search_shards(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Find repeats in shards of about ``shard_bytes``, keeping each anchor within one shard."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(batch["content"]), shard_bytes
            ):
                rows = pa.concat_batches([*pending, batch[batch_slice]])
                anchors = rows["anchor"].to_numpy()
                if split_index := int(np.searchsorted(anchors, anchors[-1])):
                    yield _find_repeats_in_shard(rows[:split_index], window)
                pending = [rows[split_index:]]
        yield from (_find_repeats_in_shard(rows, window) for rows in pending)

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(search_partition, "digest binary, skip int, length int")


def _find_shared_anchor_locations(texts: DataFrame, winnower: Winnower) -> DataFrame:
    """Locate the segments whose anchor occurs more than once, without shuffling any text."""

    def split_into_segments(content: bytes) -> Iterator[tuple]:
        for anchor, start, stop, occurrences in winnower.segments(
            np.frombuffer(content, np.uint8)
        ):
            yield anchor, xxh3_128_digest(content[start:stop]), start, stop, occurrences

    schema = "anchor bigint, digest binary, start int, stop int, occurrences int"
    locations = working_table(
        explode_content(texts, ["document", "copies"], split_into_segments, schema),
        "segments",
    )
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum(F.col("copies") * F.col("occurrences")).alias("n")
    )
    shared = working_table(
        join_lookup(locations, anchor_counts.filter("n > 1"), ["anchor"], "semi"),
        "shared",
    )
    drop_working_tables(locations)
    return shared


def _deduplicate_segments(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return ``anchor``, ``digest``, total ``copies`` and the first occurrence's ``content`` per segment."""
    distinct_segments = locations.groupBy("anchor", "digest").agg(
        F.min(F.struct("document", "start", "stop")).alias("first"),
        F.sum("copies").alias("copies"),
    )
    segment_struct = F.struct("first.start", "first.stop", "anchor", "digest", "copies")
    segments_by_doc = distinct_segments.groupBy("first.document").agg(
        F.sort_array(F.collect_list(segment_struct))
    )
    distinct_texts = texts.select("document", "content").dropDuplicates(["document"])
    joined = distinct_texts.join(
        segments_by_doc.toDF("document", "wanted").hint("merge"), "document"
    )

    def extract_segment(content: Column, segment: Column) -> Column:
        segment_content = F.substring(
            content, segment["start"] + 1, segment["stop"] - segment["start"]
        )
        return segment.dropFields("start", "stop").withField("content", segment_content)

    # Extract the segments before exploding to avoid copying the full text for each one.
    segments = let(
        F.col("content"),
        lambda content: F.transform("wanted", partial(extract_segment, content)),
    )
    return joined.select(F.inline(segments))


def _find_repeated_spans(
    texts: DataFrame, window: int, slack: int, shard_bytes: int
) -> DataFrame:
    """Return a working table of possibly overlapping spans: ``document``, ``start`` and ``stop``.

    Anchors are ``slack`` bytes shorter than a window. If an anchor is too frequent for one shard,
    such as a phrase in many different contexts, its segments are searched recursively with longer
    anchors. At worst, recursion ends when the anchor is the window, which has one distinct segment.
    """
    locations = _find_shared_anchor_locations(texts, Winnower(window, window - slack))
    segments = working_table(
        _deduplicate_segments(texts, locations), "distinct-segments"
    )
    clean_up_shuffle_files(texts.sparkSession)
    # Segments are shorter than three windows, so this limits each anchor to a quarter of a shard.
    max_segments = max(shard_bytes // (12 * window), 1)
    skewed_anchors = checkpoint(
        segments.groupBy("anchor").count().filter(F.col("count") > max_segments)
    )
    temp_tables = [locations, segments]
    if skewed_anchors.rows and slack:
        regular_segments = join_lookup(
            segments, skewed_anchors.join_side, ["anchor"], "anti"
        )
        skewed_segments = join_lookup(
            segments, skewed_anchors.join_side, ["anchor"], "semi"
        )
        skewed_segments = skewed_segments.select(
            F.col("digest").alias("document"), "copies", "content"
        )
        temp_tables.append(
            skewed_spans := _find_repeated_spans(
                skewed_segments, window, slack // 8, shard_bytes
            )
        )
        # After merging, a segment has at most two spans to join to each of its locations.
        skewed_spans = merge_spans(skewed_spans).frame.select(
            "document", F.inline("spans")
        )
        skewed_spans = skewed_spans.select(
            "document", "start", F.col("stop") - F.col("start")
        )
        repeats = _search_shards(regular_segments, window, shard_bytes).union(
            skewed_spans
        )
    else:
        repeats = _search_shards(segments, window, shard_bytes)
    start = F.col("start") + F.col("skip")
    spans = join_lookup(locations, repeats, ["digest"]).select(
        "document", start, start + F.col("length")
    )
    spans = working_table(spans.toDF("document", "start", "stop"), "repeated-spans")
    drop_working_tables(*temp_tables)
    return spans


def _safe_utf8_slice(content: Column, position: Column, length: Column) -> Column:
    """Decode a slice of UTF-8 bytes, dropping partial characters at either end."""

    def find_char_boundary(origin: Column, direction: int) -> Column:
        candidates = [origin + direction * distance for distance in range(4)]
        is_continuation = [
            F.substring(content, pos, 1).between(b"\x80", b"\xbf") for pos in candidates
        ]
        return F.coalesce(
            *(F.when(~flag, pos) for flag, pos in zip(is_continuation, candidates)),
            origin,
        )

    start = find_char_boundary(position, 1)
    stop = find_char_boundary(position + length, -1)
    return let(start, lambda pos: F.substring(content, pos, stop - pos)).cast("string")


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at another position.

    All occurrences are removed, including overlapping ones and those in the same document, so
    duplicate rows are all emptied. Matches are computed on the original input and never cross
    document boundaries. Nothing is removed from null, empty or short texts, and a null text is
    returned as an empty string.

    Adds ``n_bytes`` (before removal), ``n_removed``, the maximal ``removed_spans`` and
    ``kept_bytes``. ``text`` is replaced with those bytes, minus any partially removed characters.

    ``shard_bytes`` limits how much data is sorted at once and does not affect the result.
    """
    texts = docs.select(document_key(), F.lit(1).cast("bigint"), text_bytes())
    texts = texts.toDF("document", "copies", "content")
    repeated_spans = _find_repeated_spans(
        texts, min_bytes, min_bytes * 4 // 5, shard_bytes
    )
    merged = merge_spans(repeated_spans)
    drop_working_tables(repeated_spans)

    def remove_spans(content: Column, spans: Column) -> Column:
        size = F.length(content)
        raw_parts = map_span_gaps(
            spans, size, lambda pos, n: F.substring(content, pos, n).cast("string")
        )
        utf8_parts = map_span_gaps(
            spans, size, lambda pos, n: _safe_utf8_slice(content, pos, n)
        )
        return F.struct(
            F.array_join(utf8_parts, "").alias("text"),
            size.cast("bigint").alias("n_bytes"),
            total_span_length(spans).alias("n_removed"),
            spans.alias("removed_spans"),
            F.array_join(raw_parts, "").cast("binary").alias("kept_bytes"),
        )

    return apply_spans(
        docs,
        merged,
        lambda spans: let(text_bytes(), lambda raw: remove_spans(raw, spans)),
    )
