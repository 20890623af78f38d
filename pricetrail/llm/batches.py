"""Helpers for applying vectorized functions to a text column in chunks, keeping task memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.llm.arrays import lengths_to_offsets

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12


def iter_chunk_slices(
    texts: pa.Array, piece_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices that split `texts` into bounded chunks. A text larger than `piece_bytes` gets its own chunk."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    max_rows = CHUNK_ROWS * max(piece_bytes // CHUNK_BYTES, 1)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + piece_bytes, side="right"
                )
            )
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of their `text` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], piece_bytes):
            yield batch[row_slice]


def text_udf(
    func: Callable[..., pa.Array], return_type: str, piece_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` in chunks. `func` maps a text array and any other arrays to one array."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = iter_chunk_slices(columns[0], piece_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into lists. `parent_indices` gives each value's list index and must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )
