"""Tests for least-squares packing plans and sequence packing."""

import zlib
from collections import Counter
from itertools import combinations_with_replacement, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm import jobs, packing, packing_plan
from tests.comparison import to_tuples
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    read_table_rows,
)
from tests.llm.test_bpe import BYTE_LEVEL, library


def test_enumerates_all_exact_fit_combinations_up_to_max_depth():
    candidates = (
        c for n in (1, 2, 3) for c in combinations_with_replacement(range(20, 0, -1), n)
    )
    actual = packing_plan.iter_exact_fit_combinations(20, 3, 20)
    assert sorted(actual) == sorted(
        lengths for lengths in candidates if sum(lengths) == 20
    )


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.poisson(0.4, (25, 60)).astype(float)
    target = rng.exponential(100, 25)
    solution = packing_plan.nonnegative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient * solution).max() < 1e-5
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(0, 2047), st.integers(1, 10**11)),
    st.sampled_from([1, 50, 515]),
)
def test_plan_assigns_each_piece_once_without_exceeding_window(counts, window):
    histogram = {length % window + 1: n for length, n in counts.items()}
    assigned = Counter()
    for lengths, repeats in packing_plan.plan_sequences(histogram, window):
        assert sum(lengths) <= window and repeats > 0
        assigned.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert assigned == histogram


def test_least_squares_finds_plan_that_greedy_packing_misses():
    plan = packing_plan.plan_sequences({4: 6000, 3: 12_000}, 10)
    assert plan == [((4, 3, 3), 6000)]


def check_packing(pieces_df, rows: list[tuple]) -> float:
    """Assert that pieces are contiguous and cover every token once. Return the padding ratio."""
    reference_tokenizer = library(BYTE_LEVEL)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    assert_rows(
        pieces_df.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        expected,
    )

    sequence_lengths = []
    placements = sorted(to_tuples(pieces_df.select("sequence_id", "offset", "length")))
    for sequence_id, group in groupby(placements, key=lambda placement: placement[0]):
        assert sequence_id == len(sequence_lengths)
        sequence_lengths.append(0)
        for _, offset, length in group:
            assert offset == sequence_lengths[-1] <= 2048 - length
            sequence_lengths[-1] += length
    return 1 - np.mean(sequence_lengths or [2048]) / 2048


def test_job_packs_all_tokens_with_under_one_percent_padding(spark, medium_data):
    rows = read_table_rows(medium_data, "documents", "doc_id", "text")
    assert check_packing(jobs.packed_pieces(spark, medium_data), rows) < 0.01


@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_documents(),
            (30, " a" * 2047),
            (31, " a" * 2048),
            *[(32, "same")] * 3000,
        ],
        [],
    ],
    ids=["odd", "empty"],
)
def test_handles_edge_cases(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    check_packing(jobs.packed_pieces(spark, str(tmp_path)), rows)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    tokenizer = jobs.load_tokenizer(BYTE_LEVEL)
    token_id = library(BYTE_LEVEL).token_to_id("Ġa")
    docs = make_documents_df(spark, [(1, " a" * 9), (2, " a" * 4), (3, " a" * 7)])
    packed_df = packing.pack(packing.split_into_pieces(docs, tokenizer, 16), 16)
    sequences = (
        packing.assemble_sequences(packed_df, 16, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids) for row in sequences
    ] == [
        ([*[token_id] * 9, 1, *[token_id] * 4, 1, 9], [1, 2]),
        ([*[token_id] * 7, 1], [3]),
    ]
