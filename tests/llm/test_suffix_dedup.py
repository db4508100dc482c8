"""Tests for suffix array construction by induced sorting and byte span deduplication."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.llm import jobs
from quoteloom.llm.anchors import Winnower
from quoteloom.llm.induced_sort import build_plcp_array, build_suffix_array
from quoteloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    read_table_rows,
    generate_words,
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 12),
    st.lists(st.integers(1, 300)),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, tail):
    symbols = [*pattern * repeats, *tail, 0]
    suffix_array = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairwise(suffix_array)
    ]
    assert build_plcp_array(np.array(symbols), suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize("gram", [1, 4, 12])
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(gram):
    symbols = np.random.default_rng(0).integers(2, size=70_000, dtype=np.uint8)
    symbols[500:900] = 1
    anchors, starts = {}, []
    for anchor, start, stop, _ in Winnower(12, gram).segments(symbols):
        assert stop - start < 3 * 12
        for offset in range(start, stop - 11):
            assert (
                anchors.setdefault(symbols[offset : offset + 12].tobytes(), anchor)
                == anchor
            )
            starts.append(offset)
    assert starts == list(range(len(symbols) - 11))


def assert_matches_reference(
    spark, rows: list[tuple], window: int = 400, **options
) -> None:
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, rows), window, **options
    )
    assert_rows(
        deduped_df.select(
            "doc_id",
            "n_bytes",
            "n_removed",
            F.size("removed_spans"),
            "kept_bytes",
            "text",
        ),
        [
            (doc_id, n_bytes, n_bytes - len(kept_bytes), n_spans, kept_bytes, text)
            for doc_id, n_bytes, n_spans, kept_bytes, text in plain.deduplicate_byte_spans(
                rows, window
            )
        ],
    )


def test_job_matches_sliding_window_reference(spark, small_data):
    results = plain.deduplicate_byte_spans(
        read_table_rows(small_data, "documents", "doc_id", "text")
    )
    expected = [
        (i, n, n - len(kept_bytes), n_spans, plain.sha256(kept_bytes))
        for i, n, n_spans, kept_bytes, _ in results
    ]
    assert_rows(jobs.repeated_bytes(spark, small_data), expected)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows):
    assert_matches_reference(spark, rows)


def test_applies_exact_threshold_and_respects_document_boundaries(spark):
    long, short, split = (
        generate_words(seed, 200, "a b c d")[:400] for seed in range(3)
    )
    texts = [f"1{long}2", f"3{long}4", f"5{short[1:]}6", f"7{short[1:]}8"]
    texts += [split, split[:200], split[200:], f"é{long[::-1]}é", f"ũ{long[::-1]}è"]
    assert_matches_reference(spark, list(enumerate(texts)))


def test_finds_all_duplicates_when_skewed_anchors_exceed_shard_size(spark):
    rng = random.Random(2)
    noise = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(401)]
    texts = [f"{prefix}SHAREDPHRASE{suffix}" for prefix, suffix in pairwise(noise)]
    assert_matches_reference(spark, list(enumerate(texts)), window=24, shard_bytes=300)
