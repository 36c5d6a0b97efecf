"""SimHash fingerprints over sliding windows, and a multi-index for Hamming radius search."""

from collections.abc import Iterator

import numpy as np

from keyfold.llm.batches import split_ranges_by_size, expand_ranges, sizes_to_offsets

MAX_WEIGHT = 8
MAX_WINDOW = (2**15 - 1) // MAX_WEIGHT
BLOCKS = 4

_LANE_MASK = np.uint64(0x0001_0001_0001_0001)
_SIGN_MASK = _LANE_MASK << np.uint64(15)
_CANDIDATE_BATCH_SIZE = 1 << 18


class SlidingSimHash:
    """Compute 64-bit SimHash fingerprints in constant time per window, using per-bit prefix sums of weighted features.

    Four 16-bit sums are packed into each machine word. Carries between lanes cancel when prefix sums are subtracted.
    """

    def __init__(self, features: np.ndarray, weights: np.ndarray):
        weights = weights.astype(np.uint64)
        doubled_weights = 2 * weights
        packed_weights = weights * _LANE_MASK
        self._totals = np.zeros((16, len(features) + 1), np.uint64)
        for bit, prefix_sums in enumerate(self._totals):
            np.cumsum(
                ((features >> bit) & _LANE_MASK) * doubled_weights - packed_weights,
                out=prefix_sums[1:],
            )

    def windows(self, width: int) -> np.ndarray:
        """Return the fingerprint of each window of ``width`` features, indexed by start position."""
        fingerprints = np.zeros(max(self._totals.shape[1] - width, 0), np.uint64)
        for bit, prefix_sums in enumerate(self._totals):
            window_sums = prefix_sums[width:] - prefix_sums[:-width]
            window_sums += _SIGN_MASK
            window_sums &= _SIGN_MASK
            window_sums >>= 15 - bit
            fingerprints |= window_sums
        return fingerprints


class HammingIndex:
    """Exact Hamming radius search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    If two fingerprints differ in at most ``radius`` bits, one of their four 16-bit blocks differs in at most
    ``radius // 4`` bits. Each fingerprint is indexed under all block values within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = self.flips(radius)
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            entries = np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            offsets = sizes_to_offsets(np.bincount(bucket_keys, minlength=1 << 16))
            self._tables.append(
                (
                    np.diff(offsets) > 0,
                    offsets.astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    @staticmethod
    def flips(radius: int) -> np.ndarray:
        masks = np.arange(1 << 16, dtype=np.uint16)
        return masks[np.bitwise_count(masks) <= radius // BLOCKS]

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of query and stored fingerprints within the radius. A pair appears once per matching block."""
        for block, (occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hit_indices = np.flatnonzero(occupied.take(block))
            bucket_keys = block[hit_indices].astype(np.intp)
            starts = offsets[bucket_keys]
            sizes = offsets[bucket_keys + 1] - starts
            for start, end in split_ranges_by_size(sizes, _CANDIDATE_BATCH_SIZE):
                query_idx = np.repeat(hit_indices[start:end], sizes[start:end])
                stored_idx = entries[expand_ranges(starts[start:end], sizes[start:end])]
                is_match = (
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints.take(stored_idx)
                    )
                    <= self._radius
                )
                yield query_idx[is_match], stored_idx[is_match]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
