"""Tests for suffix automata and deduplication of passages found in earlier documents."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm import jobs, substring_dedup
from quoteloom.llm.suffix_automaton import PACKED_BYTES_PER_WORD, SuffixAutomaton
from quoteloom.operators import lineage
from tests.comparison import final_plan
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    read_table_rows,
    generate_words,
)

_WORDS = st.lists(st.sampled_from("abc"), max_size=25).map("".join)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), _WORDS), min_size=1),
    _WORDS,
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(passages, query, rank):
    packed = SuffixAutomaton.of(
        (r, " ".join(passage).encode()) for r, passage in passages
    ).pack()
    assert len(packed) <= PACKED_BYTES_PER_WORD * sum(
        len(passage) + 1 for _, passage in passages
    )
    earlier_text = "|".join(passage for r, passage in passages if r < rank)
    expected = [
        max(
            length
            for length in range(stop + 1)
            if query[stop - length : stop] in earlier_text
        )
        for stop in range(1, len(query) + 1)
    ]
    automaton = SuffixAutomaton.unpack(packed)
    assert list(automaton.matching_statistics(map(str.encode, query), rank)) == expected


def reported(rows: list[tuple], window: int = 50) -> list[tuple]:
    results = plain.deduplicate_passages(rows, window)
    return [
        (i, n, n - len(kept_words), plain.sha256(" ".join(kept_words)))
        for i, n, kept_words in results
    ]


def test_job_matches_sliding_window_reference(spark, medium_data):
    expected = reported(read_table_rows(medium_data, "documents", "doc_id", "text"))
    assert_rows(jobs.earlier_passages(spark, medium_data), expected)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(jobs.earlier_passages(spark, str(tmp_path)), reported(rows))


def test_applies_exact_threshold_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, " x\ta  b\nc y\n\nc d z"), (3, "b c y"), (4, "A b c")]
    deduped_df = substring_dedup.remove_earlier_passages(
        make_documents_df(spark, rows), min_words=3
    )
    assert_rows(
        deduped_df.select("doc_id", "text", "n_removed"),
        [(1, "a b c d", 0), (2, " x\ty\n\nc d z", 3), (3, "", 3), (4, "A b c", 0)],
    )


@pytest.mark.parametrize(
    ("bound", "join"), [(1 << 26, "BroadcastHashJoin"), (-1, "SortMergeJoin")]
)
def test_finds_all_duplicates_with_skewed_keys_and_many_shards(
    spark, monkeypatch, bound, join
):
    plans = []
    original_merge_spans = substring_dedup.merge_spans

    def record_plan(spans_df):
        plans.append(final_plan(spans_df))
        return original_merge_spans(spans_df)

    monkeypatch.setattr(substring_dedup, "merge_spans", record_plan)
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", bound)
    phrase = "one phrase that all of them share"
    rows = [
        (n, f"{generate_words(n, n % 9, 'a')} {phrase} {generate_words(n % 150, 30)}")
        for n in range(300)
    ]
    deduped_df = substring_dedup.remove_earlier_passages(
        make_documents_df(spark, rows), 10, shard_words=200
    )
    assert_rows(
        deduped_df.select("doc_id", "n_words", "n_removed"),
        [r[:3] for r in reported(rows, 10)],
    )
    assert (plans[0].partition("Join")[0] + "Join").endswith(join)
