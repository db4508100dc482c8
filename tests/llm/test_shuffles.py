"""Tests for how often document text is shuffled when the corpus is too large for broadcast joins."""

from collections.abc import Iterator

import pytest

from quoteloom.llm import jobs, line_dedup, simhash, substring_dedup, suffix_dedup
from quoteloom.operators import lineage


@pytest.fixture
def docs(spark, small_data, configure, monkeypatch):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return jobs.read_table(spark, small_data)


def count_document_shuffles(df) -> list[int]:
    """Count the shuffles downstream of each document scan in the physical plan of ``df``."""

    def walk(node, shuffle_count: int) -> Iterator[int]:
        children = node.children()
        if children.isEmpty() and ",text#" in node.toString():
            yield shuffle_count
        for i in range(children.size()):
            yield from walk(
                children.apply(i), shuffle_count + (node.nodeName() == "Exchange")
            )

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan(), 0))


@pytest.mark.parametrize(
    ("module", "operator", "step"),
    [
        (substring_dedup, substring_dedup.remove_earlier_passages, "shared"),
        (suffix_dedup, suffix_dedup.remove_repeated_bytes, "distinct-segments"),
    ],
    ids=["words", "bytes"],
)
def test_text_is_shuffled_once_for_matching_and_once_for_removal(
    docs, monkeypatch, module, operator, step
):
    shuffle_counts = {}

    def record_shuffles(df, label):
        if label == step:
            shuffle_counts.setdefault(label, count_document_shuffles(df))
        return lineage.working_table(df, label)

    monkeypatch.setattr(module, "working_table", record_shuffles)
    assert count_document_shuffles(operator(docs)) == [1]
    assert shuffle_counts == {step: [1]}


@pytest.mark.parametrize(
    "operator", [simhash.drop_near_duplicates, line_dedup.remove_repeated_chunks]
)
def test_text_is_shuffled_once_to_join_dedup_results(docs, operator):
    assert count_document_shuffles(operator(docs)) == [1]
