"""Split batches of text into words and compute flat arrays of 64-bit hashes that are deterministic across tasks."""

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyfold.llm.batches import expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTE_MASKS = np.uint64([256**count - 1 for count in range(9)])
_LONG_WORD_BYTES = 48


class Words(NamedTuple):
    """Word offsets into a shared byte buffer for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``first[t]:first[t + 1]``.
    In ``data``, text ``t`` begins at ``text_starts[t]`` and is followed by one space.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of each window of ``width`` words within a single text."""
        window_counts = np.maximum(self.counts() - width + 1, 0)
        return expand_ranges(self.first[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks, vectorised across all words."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = combine(
            sizes.astype(np.uint64),
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
        )
        remaining = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = (
                chunks[self.starts[remaining] + offset]
                & _LOW_BYTE_MASKS[np.minimum(sizes[remaining] - offset, 8)]
            )
            hashes[remaining] = combine(hashes[remaining], chunk)
            remaining = remaining[sizes[remaining] > offset + 8]
        for word_idx in remaining:
            digest = blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            ).digest()
            hashes[word_idx] = int.from_bytes(digest)
        return hashes


def split_words(texts: pa.Array, at_punctuation: bool = False) -> Words:
    """Split on ASCII whitespace, or on all non-alphanumeric ASCII if ``at_punctuation``. Nulls yield no words."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    text_starts = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = np.full(text_starts[-1] + 8, ord(" "), np.uint8)
    data[:-8] = np.frombuffer(padded.buffers()[2], np.uint8, text_starts[-1])
    if at_punctuation:
        is_word_byte = (
            ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)
        )
    else:
        is_word_byte = (data != ord(" ")) & (data - ord("\t") > 4)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return an order-sensitive hash of each pair."""
    return mix64(left * _GOLDEN + right)


def span_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the combined hash of each window of ``width`` hashes, indexed by start position."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
