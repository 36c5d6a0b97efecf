"""Utilities for slicing and regrouping the Arrow record batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays computed from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 18


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose sizes sum to at most ``max_size``. An oversized element gets its own range."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    "right",
                )
            ),
        )
        yield start, end
        start = end


def split_text_ranges(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    return split_ranges_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of ``text`` each. An oversized row gets its own batch."""
    for batch in batches:
        for start, end in split_text_ranges(batch["text"], max_bytes):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the numeric ``key_column``. The input must be sorted by that column."""
    group_slices, current_key = [], None
    for batch in batches:
        keys = batch[key_column].to_numpy()
        for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
            if group_slices and keys[start] != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = keys[start]
    if group_slices:
        yield pa.concat_batches(group_slices)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous ranges with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
