"""Find near-duplicate vectors with an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector is assigned to
the cell of its nearest pivot (its home cell) and probes other cells where the triangle inequality
cannot rule out a neighbour. Cells are then joined independently, in tiles of bounded size.

Pruning effectiveness depends on the data. Clustered vectors probe few cells; uniformly distributed
high-dimensional vectors probe most of them, making the cost quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import concat_ranges
from quoteloom.llm.columns import with_struct_fields
from quoteloom.llm.groups import with_component_leader
from quoteloom.llm.sampling import bounded_sample
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint, working_table

# Floating-point tolerance, always applied in favour of probing an extra cell.
_TOLERANCE = 1e-6
_ROW_BATCH_SIZE = 256
_CELL_KEY = ["dimensions", "cell"]


def _to_scaled_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Stack vectors as zero-padded rows, scaling each by a power of two to avoid overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(min_width, lengths.max(initial=1))))
    matrix.flat[concat_ranges(np.arange(len(matrix)) * matrix.shape[1], lengths)] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _assign_cells(vector: Column, pivots: np.ndarray, threshold: float) -> Column:
    """Return a struct of the vector's ``home`` cell and all ``cells`` to probe for neighbours."""
    radius = _cosine_to_euclidean(threshold) + _TOLERANCE
    cell_ids = np.arange(len(pivots))

    def assign_batch(vectors: pa.Array) -> pa.Array:
        cosines = (
            _l2_normalise(_to_scaled_matrix(vectors, pivots.shape[1]))[
                :, : pivots.shape[1]
            ]
            @ pivots.T
        )
        home = cosines.argmax(axis=1, keepdims=True)
        home_cosines = np.take_along_axis(cosines, home, axis=1)
        # A neighbour y in cell j has d(x, j) <= r + d(y, j) <= r + d(y, home) <= 2r + d(x, home).
        reachable = (
            _cosine_to_euclidean(cosines)
            <= _cosine_to_euclidean(home_cosines) + 2 * radius
        )
        # y also lies across the pivots' bisecting hyperplane, which must thus be within r of x.
        pivot_distances = _cosine_to_euclidean(pivots[home[:, 0]] @ pivots.T)
        reachable &= home_cosines - cosines <= radius * pivot_distances + _TOLERANCE
        # Each pair of cells needs probing in only one direction. Use parity to balance the load.
        owns_pair = (cell_ids > home) == ((cell_ids + home) % 2 == 0)
        probe_mask = reachable & owns_pair | (cell_ids == home)
        offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1)))
        cells = pa.ListArray.from_arrays(
            offsets, probe_mask.nonzero()[1].astype(np.int32)
        )
        return pa.StructArray.from_arrays(
            [home[:, 0].astype(np.int32), cells], ["home", "cells"]
        )

    @F.arrow_udf("home int, cells array<int>")
    def assign_cells_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _ROW_BATCH_SIZE):
                yield assign_batch(vectors[start : start + _ROW_BATCH_SIZE])

    return assign_cells_udf(vector)


def _assign_tiles(nodes_df: DataFrame, tile_rows: int) -> DataFrame:
    """Partition each cell's own vectors into ``row`` blocks and its query vectors into ``column``
    blocks, then replicate each vector to every tile of its block."""
    dimensions = F.size("vector").alias("dimensions")
    probes_df = nodes_df.select("*", dimensions, F.explode("cells").alias("cell"))
    probes_df = probes_df.withColumn("at_home", F.col("home") == F.col("cell"))
    block_counts_df = probes_df.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count_if("at_home") / tile_rows).alias("rows"),
        F.ceil(F.count("*") / (4 * tile_rows)).alias("columns"),
    )
    probes_df = join_lookup(
        probes_df, checkpoint(block_counts_df.filter("rows > 0")).join_side, _CELL_KEY
    )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    common_cols = [*_CELL_KEY, "node", "copies", "vector", "at_home"]
    targets_df = probes_df.filter("at_home").select(
        *common_cols, F.lit(False), hash_to_block("rows"), explode_blocks("columns")
    )
    queries_df = probes_df.select(
        *common_cols, F.lit(True), explode_blocks("rows"), hash_to_block("columns")
    )
    return targets_df.union(queries_df).toDF(*common_cols, "seeks", "row", "column")


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find over the ``(src, dst)`` edges and return each element's root."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's ``links`` count and component root (``other``) within the tile.
    A dense cluster therefore produces one row per vector instead of one per pair."""
    columns = ("node", "copies", "at_home", "seeks")
    nodes, copies, is_home_cell, is_query = (tile[name].to_numpy() for name in columns)
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    target_indices = np.flatnonzero(~is_query)
    query_indices = np.flatnonzero(is_query)
    targets = _l2_normalise(vectors[target_indices]).T
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(query_indices), _ROW_BATCH_SIZE):
        batch = query_indices[start : start + _ROW_BATCH_SIZE]
        cosines = (_l2_normalise(vectors[batch]) @ targets).ravel()
        candidates = np.flatnonzero(cosines >= threshold - 1e-12)
        src = batch[candidates // len(target_indices)]
        dst = target_indices[candidates % len(target_indices)]
        is_linked = ~is_home_cell[src] | (nodes[src] < nodes[dst])
        # Recompute borderline pairs so matrix-product rounding cannot affect the result.
        for pair in np.flatnonzero(
            is_linked & (cosines[candidates] < threshold + 1e-12)
        ):
            a, b = src[pair], dst[pair]
            dot = math.fsum(vectors[a] * vectors[b])
            is_linked[pair] = (
                dot / math.sqrt(squared_norms[a] * squared_norms[b]) >= threshold
            )
        src, dst = src[is_linked], dst[is_linked]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = _union_sets(roots, src, dst)
    has_links = link_counts > 0
    return pa.table(
        {
            "one": nodes[has_links],
            "other": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    tile_rows: int = 2048,
    max_pivots: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``threshold`` in
    double precision; no links are missed. Each connected component is labelled with its smallest
    id, and rows with that id are kept. Duplicate rows link to each other. Vectors that are null,
    empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions never link. A row with a null id links as usual, but is kept only if all ids in its
    component are null.

    One pivot is sampled per ``tile_rows`` vectors, up to ``max_pivots``. Neither parameter affects
    the result.
    """
    vectors_df = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = F.coalesce(
        is_finite & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    distinct = checkpoint(
        vectors_df.filter(is_valid).groupBy("vector").agg(F.count("*").alias("copies"))
    )
    num_pivots = min(distinct.rows // tile_rows + 1, max_pivots)
    pivots = bounded_sample(distinct.frame, num_pivots, "vector").toArrow()["vector"]
    cells = _assign_cells(
        F.col("vector"),
        _l2_normalise(_to_scaled_matrix(pivots.combine_chunks())),
        threshold,
    )
    nodes_df = with_struct_fields(distinct.frame, cells).withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes_df = working_table(nodes_df, "vector-classes")

    tiles = _assign_tiles(nodes_df, tile_rows).groupBy(*_CELL_KEY, "row", "column")
    schema = "one bigint, other bigint, links bigint"
    links_df = tiles.applyInArrow(lambda tile: _join_tile(tile, threshold), schema)
    links_df = working_table(links_df, "vector-links")

    members_df = join_lookup(
        vectors_df.filter(is_valid),
        nodes_df.select("vector", "node", "copies"),
        ["vector"],
    )
    members_df = working_table(members_df.drop("vector"), "vector-members")
    link_counts_df = links_df.groupBy(F.col("one").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components_df = join_lookup(
        with_component_leader(members_df, links_df, F.col("vec_id")),
        link_counts_df,
        ["node"],
        "left",
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    invalid_df = vectors_df.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    result_df = components_df.select("vec_id", n_links, "leader").union(invalid_df)
    result_df = result_df.toDF("vec_id", "n_links", "component_id")
    return result_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
