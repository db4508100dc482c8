"""Tests for embedding deduplication using an exact cosine similarity join."""

import math

import numpy as np
import pytest

from quoteloom.llm import jobs
from quoteloom.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm import plain
from tests.llm.corpus import assert_rows, read_table_rows


def make_embeddings_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr(
        "*", "'x' AS node", "'x' AS vector", "'x' AS kept", "'x' AS copies"
    )


def test_job_matches_brute_force_reference(spark, medium_data):
    expected = plain.embedding_components(
        read_table_rows(medium_data, "embeddings", "vec_id", "embedding")
    )
    assert_rows(jobs.embedding_components(spark, medium_data), expected)


@pytest.mark.parametrize(("dimensions", "max_pivots"), [(5, 100), (24, 3)])
def test_finds_each_edge_exactly_once_across_cells_and_tiles(
    spark, dimensions, max_pivots
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(500, dimensions))
    cluster = vectors[0] + rng.normal(scale=0.2, size=(250, dimensions))
    rows = list(
        enumerate(
            np.vstack([vectors, cluster, cluster[:40], 3 * vectors[:40]]).tolist()
        )
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), tile_rows=20, max_pivots=max_pivots
    )
    assert_rows(result_df, plain.embedding_components(rows))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (19, [1.0, -0.0]), (None, [2.0, 0.1])]
    rows += [
        (21, [1.0, 0.0, 0.0]),
        (21, [0.0, 1.0, 0.0]),
        (None, [-1.0, 0.0]),
        (None, None),
    ]
    for vec_id, cosine, sign in ((30, 0.95 + 1e-13, 1), (31, 0.95 - 1e-13, -1)):
        rows.append((vec_id, [cosine, sign * math.sqrt(1 - cosine**2)]))
    assert_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)),
        plain.embedding_components(rows),
    )


def test_handles_extreme_magnitudes_without_overflow(spark):
    rows = [(1, [1e300, 2e300]), (2, [1e-300, 2e-300])]
    assert_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_handles_empty_input(spark):
    assert_rows(find_near_duplicate_vectors(make_embeddings_df(spark, [])), [])
