"""NumPy helpers for ragged arrays, shared by the tasks of several operators."""

from collections.abc import Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Batch items into consecutive slices, each exceeding ``limit`` by at most its last item."""
    offsets = run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, offsets, offsets[1:])
