"""Utilities for processing Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

TARGET_BATCH_BYTES = 2 << 20


def iter_batch_slices(
    sizes: pa.Array, limit: int = TARGET_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes``, excluding the first, sum to under ``limit``."""
    batch_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(bounds) if start < stop)


def rebatch_by_size(
    batches: Iterable[pa.Array], limit: int = TARGET_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split text batches into arrays of about ``limit`` bytes, preserving order."""
    for texts in batches:
        yield from (
            texts[row_slice]
            for row_slice in iter_batch_slices(pc.binary_length(texts), limit)
        )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of non-null ``texts`` and their offsets, including the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def explode_content(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each row and emit one row per result tuple, with ``passthrough_cols``.

    ``func`` receives all other columns in order, one of which must be the binary ``content``.
    """
    generated_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(generated_schema)
    input_cols = [name for name in df.columns if name not in passthrough_cols]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(pc.binary_length(batch["content"])):
                inputs = (batch[name][row_slice].to_pylist() for name in input_cols)
                outputs = [list(func(*values)) for values in zip(*inputs)]
                source_indices = np.repeat(
                    np.arange(row_slice.start, row_slice.stop), list(map(len, outputs))
                )
                passthrough = (
                    batch.select(passthrough_cols).take(source_indices).columns
                )
                generated = pa.array(
                    list(chain.from_iterable(outputs)), arrow_type
                ).flatten()
                yield pa.record_batch(
                    [*passthrough, *generated],
                    [*passthrough_cols, *generated_schema.names],
                )

    return df.mapInArrow(
        explode, StructType([*df.select(*passthrough_cols).schema, *generated_schema])
    )
