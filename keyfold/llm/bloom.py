"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built from independent segments.

Each count is quantised to a level (its bit length), and the key is inserted once for every level up to that one.
A lookup probes levels 1, 2, 3 and so on until the first miss. It never underestimates, and the probability of
overestimating shrinks by a factor of the false positive rate with each extra level.

Each segment covers one key range and is sized for its entries. All bits of an entry fall in one machine word.
"""

from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np

from keyfold.llm.batches import sizes_to_offsets, find_run_starts
from keyfold.llm.words import combine

_NUM_HASHES = 5


def get_segment_ids(keys: np.ndarray, segments: int) -> np.ndarray:
    return (((keys >> 32) * segments) >> 32).astype(np.intp)


def iter_segment_slices(
    sorted_keys: np.ndarray, segments: int
) -> Iterator[tuple[int, slice]]:
    segment_ids = get_segment_ids(sorted_keys, segments)
    for start, end in pairwise(
        [*find_run_starts(segment_ids).tolist(), len(segment_ids)]
    ):
        yield int(segment_ids[start]), slice(start, end)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    return np.where(levels > 0, np.ldexp(0.75, levels.astype(np.int32)) - 0.5, 0.0)


def _get_word_and_mask(
    keys: np.ndarray, level: int, segment_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its segment and its bit mask for the given level."""
    hashes = combine(keys, level)
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(_NUM_HASHES):
        masks |= np.uint64(1) << ((hashes >> 6 * hash_index) & 63)
    return (((hashes >> 32) * segment_words) >> 32).astype(np.intp), masks


def build_segment(keys: np.ndarray, counts: np.ndarray, bits_per_entry: int) -> bytes:
    levels = quantize_counts(counts)
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_get_word_and_mask(keys, level, len(words)))
    return words.tobytes()


class LogFrequencyFilter:
    """A read-only filter backed by concatenated segments with the given sizes in bytes."""

    def __init__(self, bits: bytes, segment_bytes: Sequence[int]):
        self._words = np.frombuffer(bits, np.uint64)
        self._sizes = np.uint64(segment_bytes) // 8
        self._starts = sizes_to_offsets(self._sizes)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in count(1):
            segment_ids = get_segment_ids(keys, len(self._sizes))
            word_indices, masks = _get_word_and_mask(
                keys, level, self._sizes[segment_ids]
            )
            hits = np.flatnonzero(
                self._words[self._starts[segment_ids] + word_indices] & masks == masks
            )
            if not len(hits) or level > 64:
                return levels
            keys = keys[hits]
            active_indices = active_indices[hits]
            levels[active_indices] = level
