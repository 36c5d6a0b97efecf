"""Task-local n-gram extraction, counting and smoothed probability estimation."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyfold.llm.batches import sizes_to_offsets, find_run_starts
from keyfold.llm.words import combine, split_words

END_TOKEN = np.uint64(1)

# Interpolation weight of a frequent context against the lower-order estimate. A context seen CONTEXT_PRIOR times gets
# half this weight.
CONTEXT_SHARE = 0.6
CONTEXT_PRIOR = 20.0


class NGrams:
    """Hashed n-grams for a batch of texts.

    A text's tokens are its ASCII-lowercased words followed by ``END_TOKEN``, which also acts as the start token.
    ``keys[n - 1]`` holds the hash of the n-gram ending at each token, and ``fits[n - 1]`` is true where that n-gram
    fits within its text.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(pc.ascii_lower(texts))
        self.lengths = words.counts() + 1
        self.first = sizes_to_offsets(self.lengths)[:-1]
        self.tokens = np.insert(words.hashes(), words.first[1:], END_TOKEN)
        positions = np.arange(len(self.tokens)) - np.repeat(self.first, self.lengths)
        self.keys = np.empty((order, len(self.tokens)), np.uint64)
        self.keys[0] = self.tokens
        for order_index in range(1, order):
            self.keys[order_index] = combine(
                np.roll(self.keys[order_index - 1], 1), self.tokens
            )
        self.fits = positions >= np.arange(order)[:, None] - 1

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first)

    def log_probabilities(self, counts: np.ndarray, smoothed_total: int) -> np.ndarray:
        """Return the log10 probability of each text, given a count for each entry in ``keys``.

        Add-one unigram probabilities are interpolated with successively higher orders. Each n-gram's count is capped
        at the counts of its prefix and suffix, which cancels most Bloom filter false positives.
        """
        capped_counts = counts[0]
        probability = np.minimum((capped_counts + 1) / smoothed_total, 1)
        for raw_counts, fits in zip(counts[1:], self.fits[1:]):
            context_counts = np.roll(capped_counts, 1) * fits
            capped_counts = np.minimum(
                raw_counts, np.minimum(context_counts, capped_counts)
            )
            probability += (
                CONTEXT_SHARE
                * (capped_counts - context_counts * probability)
                / (context_counts + CONTEXT_PRIOR)
            )
        return self.sum_by_text(np.log10(probability))


def count_keys(keys: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.concatenate(list(keys))
    keys.sort()
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def merge_key_counts(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.add.reduceat(
        counts[sort_indices], run_starts, dtype=np.int64
    )
