"""Deduplicate blocks of lines with content-defined chunking, using only built-in Spark functions.

A rolling hash is computed over a document's line hashes, and a chunk ends at each local minimum.
A boundary therefore depends only on the few surrounding lines: inserting text above or below a
block does not move the boundaries inside it. A run of identical lines has tied hashes and no local
minimum, so segments with ties are split into minimum-length chunks, which then match as duplicates.

Blank lines do not affect boundaries or count towards a chunk's length. Each belongs to the chunk of
the preceding line, or to the first chunk if it is at the start of the document.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.columns import WHITESPACE_CHARS, document_key, let, text
from quoteloom.llm.spans import (
    apply_spans,
    total_span_length,
    remove_items_in_spans,
    merge_spans,
)
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint, drop_working_tables, working_table

# Segments with no local minimum and no ties are split at this multiple of the minimum chunk length.
_MAX_CHUNK_FACTOR = 8


def _split_lines() -> Column:
    return F.when(text() != "", F.split(text(), "\n")).otherwise(F.array())


def _non_blank_indices(lines: Column) -> Column:
    """Return the indices of the non-blank lines."""
    indices = F.transform(
        lines, lambda line, index: F.when(line.rlike(f"[^{WHITESPACE_CHARS}]"), index)
    )
    return F.array_compact(indices)


def _rolling_hashes(hashes: Column, width: int) -> Column:
    """Compute the cyclic polynomial hash of the ``width`` line hashes ending at each line."""

    def rotate_left(value: Column, bits: int) -> Column:
        rotated = F.shiftleft(value, bits).bitwiseOR(
            F.shiftrightunsigned(value, 64 - bits)
        )
        return F.coalesce(rotated, F.lit(0))

    def hash_window(line_hash: Column, index: Column) -> Column:
        prev_hashes = (
            rotate_left(F.get(hashes, index - lag), lag) for lag in range(1, width)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), prev_hashes, line_hash)

    return F.transform(hashes, hash_window)


def _chunk_spans(rolling_hashes: Column, min_lines: int) -> Column:
    """Return the line span of each chunk. Only a whole document can be under ``min_lines`` long."""
    num_lines = F.size(rolling_hashes)
    max_stride = _MAX_CHUNK_FACTOR * min_lines

    def detect_boundary(current_hash: Column, index: Column) -> Column:
        neighbours = (
            F.get(rolling_hashes, index + offset)
            for offset in range(1 - min_lines, min_lines)
            if offset
        )
        in_bounds = (index + 1).between(min_lines, num_lines - min_lines)
        return F.when(
            reduce(
                and_, (current_hash < neighbour for neighbour in neighbours), in_bounds
            ),
            index + 1,
        )

    def split_segment(start: Column, stop: Column) -> Column:
        def split_by_stride(stride: Column) -> Column:
            def build_span(span_start: Column) -> Column:
                has_next = span_start + stride + min_lines <= stop
                span_stop = F.when(has_next, span_start + stride).otherwise(stop)
                return F.struct(span_start.alias("start"), span_stop.alias("stop"))

            last_start = F.greatest(start, stop - min_lines)
            return F.transform(F.sequence(start, last_start, stride), build_span)

        has_ties = (
            F.size(F.array_distinct(F.slice(rolling_hashes, start + 1, stop - start)))
            < stop - start
        )
        return let(F.when(has_ties, min_lines).otherwise(max_stride), split_by_stride)

    def split_at_boundaries(boundaries: Column) -> Column:
        return F.flatten(
            F.zip_with(
                F.array_prepend(boundaries, 0),
                F.array_append(boundaries, num_lines),
                split_segment,
            )
        )

    return let(
        F.array_compact(F.transform(rolling_hashes, detect_boundary)),
        split_at_boundaries,
    )


def line_chunks(docs: DataFrame, min_lines: int = 2, hash_lines: int = 2) -> DataFrame:
    """Return ``document``, ``start``, ``stop``, ``content`` and its ``hash`` for every chunk.

    Chunks cover each document with at least ``min_lines`` non-blank lines, and average
    ``2 * min_lines - 1`` non-blank lines. ``content`` omits leading and trailing blank lines.
    """
    if min_lines < 2 or not 0 < hash_lines < 64:
        raise ValueError("chunks need at least two lines, and the rolling hash 1 to 63")

    def build_chunks(lines: Column, non_blank_indices: Column) -> Column:
        def extract_chunk(span: Column) -> Column:
            first = non_blank_indices[span["start"]]
            last = non_blank_indices[span["stop"] - 1]
            return F.struct(
                F.when(span["start"] > 0, first).otherwise(0).alias("start"),
                F.coalesce(F.get(non_blank_indices, span["stop"]), F.size(lines)).alias(
                    "stop"
                ),
                F.array_join(F.slice(lines, first + 1, last - first + 1), "\n").alias(
                    "content"
                ),
            )

        line_hashes = F.transform(
            non_blank_indices, lambda index: F.xxhash64(lines[index])
        )
        rolling_hashes = let(
            line_hashes, lambda hashes: _rolling_hashes(hashes, hash_lines)
        )
        spans = let(rolling_hashes, lambda hashes: _chunk_spans(hashes, min_lines))
        return F.when(
            F.size(non_blank_indices) >= min_lines, F.transform(spans, extract_chunk)
        )

    chunks_col = let(
        _split_lines(),
        lambda lines: let(
            _non_blank_indices(lines), lambda indices: build_chunks(lines, indices)
        ),
    )
    chunked_docs = docs.select(
        document_key().alias("document"), chunks_col.alias("chunks")
    )
    # Use inline_outer: with inline, Spark infers a filter that chunks every text a second time.
    chunks = chunked_docs.select("document", F.inline_outer("chunks")).filter(
        F.col("content").isNotNull()
    )
    return chunks.withColumn("hash", F.xxhash64("content"))


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, hash_lines: int = 2
) -> DataFrame:
    """Remove every chunk of lines that is byte-identical to an earlier chunk in the corpus.

    Keeps the first occurrence, ordered by document id and then position. A hash breaks ties between
    different texts with the same id, and rows with the same id and text all get the same result.
    Lines are split on line feeds. A chunk's leading and trailing blank lines are not compared, and
    are kept or removed with it. Isolated duplicate lines and all-blank texts are never removed.
    Null and empty texts have no lines and are returned as empty strings.

    Replaces ``text`` and adds ``n_lines`` (before removal), ``n_removed`` and the merged
    ``removed_spans``, all measured in lines. The rolling hash covers ``hash_lines`` lines.
    """
    chunks = line_chunks(docs, min_lines, hash_lines)
    duplicate_hashes = checkpoint(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = working_table(
        join_lookup(chunks, duplicate_hashes.join_side, ["hash"], "semi"), "line-chunks"
    )

    # Hashes only identify candidates. Compare the content as well to rule out collisions.
    dedup_keys = ["hash", "content"]
    position = F.struct("document", "start")
    originals = candidates.groupBy(*dedup_keys).agg(F.min(position).alias("original"))
    merged_spans = merge_spans(
        join_lookup(candidates, originals, dedup_keys).filter(
            position != F.col("original")
        )
    )
    drop_working_tables(candidates)

    def remove_spans(lines: Column, spans: Column) -> Column:
        return F.struct(
            F.array_join(remove_items_in_spans(lines, spans), "\n").alias("text"),
            F.size(lines).cast("bigint").alias("n_lines"),
            total_span_length(spans).alias("n_removed"),
            spans.alias("removed_spans"),
        )

    return apply_spans(
        docs,
        merged_spans,
        lambda spans: let(_split_lines(), lambda lines: remove_spans(lines, spans)),
    )
