"""Remove long word sequences that occur in an earlier document, using suffix automata.

The *reference* is the text that a later document may duplicate. It is split into shards of bounded
size, an automaton is built and broadcast for each shard, and documents are streamed through the
automata to compute their matching statistics.

Matching every document against every shard would be quadratic. Instead, each anchor gets a routing
key, ``home``, derived from the location of its first occurrence, and shards are partitioned by that
key. All occurrences of a window share a key, so each passage is matched against only one automaton.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quoteloom.llm.anchors import Winnower
from quoteloom.llm.batches import explode_content
from quoteloom.llm.columns import (
    WHITESPACE_CHARS,
    DOCUMENT_KEY_TYPE,
    document_key,
    let,
    text,
    text_bytes,
)
from quoteloom.llm.spans import (
    apply_spans,
    total_span_length,
    remove_items_in_spans,
    merge_spans,
)
from quoteloom.llm.suffix_automaton import PACKED_BYTES_PER_WORD, SuffixAutomaton
from quoteloom.operators import lineage
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint, drop_working_tables, working_table
from quoteloom.session import clean_up_shuffle_files

_ROUTING_BLOCK_WORDS = 1024
_LOCATION_KEY = ["document", "offset"]


def _merge_adjacent_segments(
    offset: int, content: bytes, segments: list[dict]
) -> Iterator[tuple]:
    """Merge a text's adjacent segments that share a routing key, and yield them as passages."""
    merged = []
    for segment in segments:
        previous = merged[-1] if merged else None
        if (
            previous
            and previous["home"] == segment["home"]
            and previous["next"] == segment["start"]
        ):
            leads = previous["leads"] or segment["leads"]
            previous.update(stop=segment["stop"], next=segment["next"], leads=leads)
        else:
            merged.append(segment)
    words = content.split()
    for passage in merged:
        passage_words = words[passage["start"] : passage["stop"]]
        flags = passage["follows"], passage["leads"]
        yield offset + passage["start"], b" ".join(passage_words), len(
            passage_words
        ), passage["home"], *flags


def _attach_segments(texts: DataFrame, segments_by_text: DataFrame) -> DataFrame:
    """Join each distinct text to its ``segments``. The join key is a single column of a fixed type,
    so the join can reuse the deduplication shuffle even when the offset is a constant.
    """
    join_key = (
        F.struct(*_LOCATION_KEY)
        .cast(f"struct<document: {DOCUMENT_KEY_TYPE}, offset: int>")
        .alias("place")
    )
    distinct_texts = texts.select(join_key, "content").dropDuplicates(["place"])
    joined = distinct_texts.join(
        segments_by_text.select(join_key, "segments").hint("merge"), "place"
    )
    return joined.select("place.*", "content", "segments")


def _find_candidate_passages(
    texts: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return a working table of the passages whose anchors also occur in other documents.

    ``follows`` is true if an earlier document may contain one of the passage's windows. ``leads``
    is true if the passage may contain the first occurrence of a window in a later document.
    """
    winnower = Winnower(window, ngram_size)

    def split_into_segments(content: bytes) -> Iterator[tuple]:
        words = content.split()
        return winnower.segments(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        )

    segments = explode_content(
        texts,
        _LOCATION_KEY,
        split_into_segments,
        "anchor bigint, start int, stop int, times int",
    )
    segments = working_table(segments.drop("times"), "word-segments")
    rank = F.col("document.rank")
    block = F.floor((F.col("offset") + F.col("start")) / _ROUTING_BLOCK_WORDS)
    anchor_stats = segments.groupBy("anchor").agg(
        F.min(F.struct(rank, block)).alias("first"), F.max(rank).alias("last")
    )
    follows = rank > F.col("first.rank")
    segment_struct = F.struct(
        "start",
        "stop",
        (F.col("stop") - window + 1).alias("next"),
        F.xxhash64("first").alias("home"),
        follows.alias("follows"),
        (~follows if ngram_size == window else rank < F.col("last")).alias("leads"),
    )
    shared = join_lookup(
        segments, anchor_stats.filter(F.col("first.rank") < F.col("last")), ["anchor"]
    )
    segments_by_text = shared.groupBy(*_LOCATION_KEY).agg(
        F.sort_array(F.collect_set(segment_struct)).alias("segments")
    )
    segments_by_text = working_table(segments_by_text, "shared-segments")
    drop_working_tables(segments)
    clean_up_shuffle_files(texts.sparkSession)

    joined = _attach_segments(texts, segments_by_text)
    schema = "offset int, content binary, words int, home bigint, follows boolean, leads boolean"
    candidates = working_table(
        explode_content(joined, ["document"], _merge_adjacent_segments, schema),
        "shared",
    )
    drop_working_tables(segments_by_text)
    clean_up_shuffle_files(texts.sparkSession)
    return candidates


def _build_reference_passages(candidates: DataFrame) -> DataFrame:
    """Deduplicate the passages flagged ``leads``, keeping the lowest document ``rank`` of each."""
    grouped = candidates.filter("leads").groupBy("home", "words", "content")
    return working_table(grouped.agg(F.min("document.rank").alias("rank")), "reference")


def _build_automata(passages: DataFrame) -> DataFrame:
    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(
            zip(shard["rank"].to_pylist(), shard["content"].to_pylist())
        )
        return pa.table({"shard": shard["shard"][:1], "automaton": [automaton.pack()]})

    shards = passages.select("shard", "rank", "content").groupBy("shard")
    return shards.applyInArrow(build_automaton, "shard bigint, automaton binary")


def _batch_passages(passages: DataFrame, batch_words: int) -> DataFrame:
    """Group each shard's passages into batches of about ``batch_words`` words, regardless of skew."""
    num_batches = F.ceil(F.sum("words") / batch_words).alias("parcels")
    batch_counts = checkpoint(passages.groupBy("shard").agg(num_batches))
    batch_id = F.pmod(F.xxhash64(*_LOCATION_KEY), F.col("parcels"))
    batches = join_lookup(passages, batch_counts.join_side, ["shard"]).groupBy(
        "shard", batch_id
    )
    return batches.agg(
        F.collect_list(F.struct(*_LOCATION_KEY, "content")).alias("stretches")
    )


def _find_matching_spans(
    reference: DataFrame, candidates: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Find the spans to remove by matching ``follows`` passages against their shard's automaton.

    The automata are broadcast if the reference size guarantees they fit the broadcast limit.
    Otherwise, a sort-merge join sends each one only to the tasks that have batches for its shard.
    """
    total_words, total_bytes = reference.agg(
        F.sum(F.col("words") + 1), F.sum(F.length("content"))
    ).first()
    shard_id = F.pmod("home", F.lit((total_words or 0) // shard_words + 1))
    automata = _build_automata(reference.withColumn("shard", shard_id))
    can_broadcast = (total_words or 0) * PACKED_BYTES_PER_WORD + (
        total_bytes or 0
    ) <= lineage.BROADCAST_BYTES
    passage_batches = _batch_passages(
        candidates.filter("follows").withColumn("shard", shard_id), 4 * shard_words
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, passages in zip(batch["automaton"], batch["stretches"]):
                automaton = SuffixAutomaton.unpack(packed.as_py())
                matches = [
                    (row, passage["offset"] + start, passage["offset"] + stop)
                    for row, passage in enumerate(passages.as_py())
                    for start, stop in automaton.matches(
                        passage["content"].split(), passage["document"]["rank"], window
                    )
                ]
                rows, starts, stops = np.array(matches, np.int32).reshape(-1, 3).T
                documents = passages.values.field("document").take(rows)
                yield pa.record_batch(
                    {"document": documents, "start": starts, "stop": stops}
                )

    joined = join_lookup(
        passage_batches,
        automata.hint("broadcast" if can_broadcast else "merge"),
        ["shard"],
    )
    schema = f"document {DOCUMENT_KEY_TYPE}, start int, stop int"
    return joined.select("automaton", "stretches").mapInArrow(match_batches, schema)


def _cut(words: Column, spans: Column) -> Column:
    """Remove the spans from the text. ``words`` include trailing whitespace to preserve layout."""
    indent = F.regexp_extract(text(), f"^[{WHITESPACE_CHARS}]*", 0)
    remaining_text = F.concat(
        indent, F.array_join(remove_items_in_spans(words, spans), "")
    )
    return F.struct(
        F.when(F.size(spans) > 0, remaining_text).otherwise(text()).alias("text"),
        F.size(words).cast("bigint").alias("n_words"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("removed_spans"),
    )


def remove_earlier_passages(
    docs: DataFrame, min_words: int = 50, shard_words: int = 50_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are computed on the original
    input and never cross document boundaries. Rows with the same id, including duplicate rows, do
    not affect each other; rows with a null id are ordered last. Nothing is removed from null, empty
    or short texts, and a null text is returned as an empty string.

    Replaces ``text`` and adds ``n_words`` (before removal), ``n_removed`` and the maximal
    ``removed_spans``, in words. ``shard_words`` sizes the automata and does not affect the result.
    """
    texts = docs.select(document_key(), F.lit(0), text_bytes()).toDF(
        *_LOCATION_KEY, "content"
    )
    candidates = _find_candidate_passages(texts, min_words, max(min_words // 5, 1))
    reference = _build_reference_passages(candidates)
    temp_tables = [candidates, reference]

    # A phrase that occurs in many different contexts skews its routing key. Re-anchoring on whole
    # windows limits each key to the few words of the one document where those windows first occur.
    key_sizes = reference.groupBy("home").agg(F.sum("words").alias("size"))
    skewed_keys = checkpoint(key_sizes.filter(F.col("size") > 2 * shard_words))
    if skewed_keys.rows:
        skewed_texts = join_lookup(
            candidates, skewed_keys.join_side, ["home"], "semi"
        ).select(*texts.columns)
        refined_candidates = _find_candidate_passages(
            skewed_texts, min_words, min_words
        )
        temp_tables += [
            refined_candidates,
            refined_reference := _build_reference_passages(refined_candidates),
        ]
        candidates = join_lookup(
            candidates, skewed_keys.join_side, ["home"], "anti"
        ).unionByName(refined_candidates)
        reference = join_lookup(
            reference, skewed_keys.join_side, ["home"], "anti"
        ).unionByName(refined_reference)

    merged = merge_spans(
        _find_matching_spans(reference, candidates, min_words, shard_words)
    )
    drop_working_tables(*temp_tables)
    words = F.regexp_extract_all(
        text(), F.lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
    )
    return apply_spans(
        docs, merged, lambda spans: let(words, lambda tokens: _cut(tokens, spans))
    )
