"""Helpers for converting between Arrow batches and NumPy within tasks, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_chunk_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield contiguous slices of at most ``max_bytes``, not counting each slice's first value."""
    if len(values):
        end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
        splits = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
        yield from (
            slice(*bounds) for bounds in pairwise([0, *splits.tolist(), len(values)])
        )


def as_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def binary_to_matrix(values: pa.Array, dtype: str) -> np.ndarray:
    """Deserialize the output of ``matrix_to_binary``. Requires at least one value."""
    return np.frombuffer(b"".join(as_list(values)), dtype).reshape(len(values), -1)
