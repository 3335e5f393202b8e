"""NumPy helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def round_half_up(values: np.ndarray, decimals: int = 0) -> np.ndarray:
    """Round to ``decimals`` places, with ties away from zero. Never returns -0.0."""
    scale = 10.0**decimals
    return np.sign(values) * np.floor(np.abs(values) * scale + 0.5) / scale + 0.0


def locate(ids: np.ndarray, lookup_ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the index in ``ids`` of each of ``lookup_ids``, or -1 if not found."""
    return (
        pc.index_in(lookup_ids, pa.array(ids)).fill_null(-1).to_numpy().astype(np.intp)
    )


def run_starts(sorted_ids: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ids."""
    is_start = np.ones(len(sorted_ids), bool)
    is_start[1:] = sorted_ids[1:] != sorted_ids[:-1]
    return np.flatnonzero(is_start)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one array per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
