"""Tests for SimHash fingerprints, Golay LSH keys and connected components."""

import random
from itertools import combinations

import numpy as np
import pytest

from quoteloom.graph import components
from quoteloom.llm import jobs, simhash
from quoteloom.llm.golay import GolayDecoder
from quoteloom.llm.groups import with_component_leader
from tests.comparison import final_plan, record_plans, to_tuples
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    read_table_rows,
    generate_words,
)
from tests.rows import frame


def test_words_within_hamming_distance_two_share_a_nearby_codeword():
    def get_nearby_codewords(words: np.ndarray) -> list[set]:
        indices, flips = decoder.nearby(words)
        return [
            {candidates[0], *candidates[word_flips != 0]}
            for candidates, word_flips in zip(indices, flips)
        ]

    decoder = GolayDecoder()
    error_masks = np.array([1 << i | 1 << j for i in range(23) for j in range(i + 1)])
    for word in np.random.default_rng(0).integers(1 << 23, size=60):
        (codewords,) = get_nearby_codewords(np.array([word]))
        assert len(codewords) in (1, 6) and max(codewords) < 4096
        assert all(
            codewords & other_codewords
            for other_codewords in get_nearby_codewords(word ^ error_masks)
        )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(2, 10_000), (2, 3), (1, 10_000)]
)
def test_finds_all_pairs_within_distance_in_every_segment(spark, distance, bucket_rows):
    rng, fingerprints = random.Random(1), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))):
        fingerprints |= {centre, *(centre ^ 1 << bit for bit in range(64))}
        fingerprints |= {
            centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(60)
        }
    signed = {value: value - (value >> 63 << 64) for value in fingerprints}
    expected_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    nodes_df = frame(spark, "node bigint", [(value,) for value in signed.values()])
    pairs_df = simhash.close_pairs(nodes_df, distance, bucket_rows)
    unique_pairs_df = (
        pairs_df if bucket_rows > len(fingerprints) else pairs_df.distinct()
    )
    assert_rows(
        unique_pairs_df,
        [tuple(sorted(map(signed.get, pair))) for pair in expected_pairs],
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="up to a distance of 2"):
        simhash.close_pairs(frame(spark, "node bigint", []), 3)


def test_job_matches_all_pairs_reference(spark, medium_data):
    expected = plain.simhash_components(
        read_table_rows(medium_data, "documents", "doc_id", "text")
    )
    assert_rows(jobs.simhash_components(spark, medium_data), expected)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows):
    assert_rows(
        simhash.find_near_duplicates(make_documents_df(spark, rows)),
        plain.simhash_components(rows),
    )


def test_keeps_exactly_one_row_per_component(spark):
    rows = [
        (5, "a b c"),
        (3, "A  B C"),
        (3, "A  B C"),
        (None, "a b c"),
        (None, "alone"),
    ]
    rows += [(7, "first text"), (7, "second text"), (8, None), (9, " ")]
    docs = make_documents_df(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(map(rows.index, to_tuples(deduped_df.select("doc_id", "text")))) == [
        1,
        4,
        5,
        6,
        7,
    ]


def test_lsh_keys_are_not_broadcast_even_with_few_fingerprints(spark, monkeypatch):
    plans = record_plans(monkeypatch, simhash, "close_pairs")
    long_text = generate_words(1, 3000)
    texts = [f"{long_text} {generate_words(seed, 5)}" for seed in range(9)]
    texts += [generate_words(seed, 20) for seed in range(300)]
    simhash.find_near_duplicates(make_documents_df(spark, enumerate(texts)))
    (plan,) = plans
    assert plan.partition("Join")[0].endswith("SortMerge")


def test_documents_and_component_leaders_are_not_broadcast(spark):
    docs = make_documents_df(
        spark, [(doc_id, generate_words(doc_id % 7, 20)) for doc_id in range(30)]
    )
    assert "Broadcast" not in final_plan(simhash.find_near_duplicates(docs))


def test_groups_transitively_connected_nodes_without_broadcast(spark, monkeypatch):
    plans = record_plans(monkeypatch, components, "_small_star")
    members_df = frame(
        spark, "doc_id bigint, node bigint", [(9 - node, node) for node in range(6)]
    )
    edges_df = frame(
        spark, "one bigint, other bigint", [(node, node + 1) for node in range(4)]
    )
    groups_df = with_component_leader(members_df, edges_df, members_df["doc_id"])
    assert_rows(
        groups_df.select("doc_id", "leader"), [(4, 4), *((i, 5) for i in range(5, 10))]
    )
    assert plans and not any(
        "Broadcast" in plan for plan in (*plans, final_plan(groups_df))
    )
