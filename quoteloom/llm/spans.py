"""Half-open spans ``[start, stop)`` to remove from documents, in bytes, words or lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.columns import document_key, get_temp_column_name, with_struct_fields
from quoteloom.operators.lineage import CheckpointResult, checkpoint

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_spans(found: DataFrame) -> CheckpointResult:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per ``document``.

    With starts and stops sorted separately, there is a gap wherever a stop precedes the next start.
    """
    grouped = found.groupBy("document").agg(
        F.collect_set(F.struct("start", "stop")).alias("all")
    )
    starts = F.sort_array("all.start")
    stops = F.sort_array("all.stop")
    gaps = F.zip_with(
        F.array_prepend(stops, -1),
        starts,
        lambda stop, start: F.struct(stop.alias("after"), start.alias("before")),
    )
    gaps = F.filter(gaps, lambda gap: gap.before.isNull() | (gap.after < gap.before))
    count = F.size("gaps") - 1
    spans = F.arrays_zip(
        F.slice("gaps.before", 1, count), F.slice("gaps.after", 2, count)
    )
    with_gaps = grouped.select("document", gaps.alias("gaps"))
    return checkpoint(
        with_gaps.select("document", spans.cast(_SPANS_TYPE).alias("spans"))
    )


def apply_spans(
    docs: DataFrame, merged: CheckpointResult, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each document's spans and add the resulting struct's fields to ``docs``."""
    temp_col = get_temp_column_name(docs)
    doc_spans = merged.join_side.select(F.struct("document", "spans").alias(temp_col))
    joined = docs.join(doc_spans, document_key() == F.col(temp_col).document, "left")
    return with_struct_fields(
        joined, transform(F.coalesce(F.col(temp_col).spans, F.array()))
    ).drop(temp_col)


def map_span_gaps(
    spans: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(position, length)`` to each range outside the spans. Positions are 1-based."""
    return F.zip_with(
        F.array_prepend(spans["stop"], 0),
        F.array_append(spans["start"], size),
        lambda start, stop: func(start + 1, stop - start),
    )


def remove_items_in_spans(items: Column, spans: Column) -> Column:
    """Return the ``items`` array without the elements covered by the spans."""
    return F.flatten(
        map_span_gaps(
            spans, F.size(items), lambda pos, length: F.slice(items, pos, length)
        )
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["stop"] - span["start"]
    )
