"""Recompression (Jez, 2016) of word sequences, used to assign matching anchors to identical windows.

Each round replaces every run of one symbol with a new symbol, then partitions the alphabet into left and right symbols
and replaces every left-right pair. Symbol ids and sides are derived from content hashes, so all tasks in a job build
the same grammar without sharing a dictionary.

Identical passages are parsed identically except near their boundaries, where the parse depends on adjacent words. Each
symbol therefore tracks its context: the span of words that always produces that symbol, wherever the span occurs.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from keyfold.llm.batches import expand_ranges, find_run_starts
from keyfold.llm.words import combine

# Minimum fraction of a window that an anchor's context must cover. Longer contexts produce fewer chance matches, while
# shorter ones can be reused by more windows.
CONTEXT_FRACTION = 0.35


class Level(NamedTuple):
    """One parse level. A symbol's context spans words ``lefts`` to ``rights`` and is identified by its signature."""

    symbols: np.ndarray
    signatures: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray

    def rewritten(
        self, symbols: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> "Level":
        """Build the next level, whose symbols depend on this level's from ``left_indices`` to ``right_indices``."""
        in_bounds = (left_indices >= 0) & (right_indices < len(self.symbols))
        symbols = symbols[in_bounds]
        left_indices = left_indices[in_bounds]
        right_indices = right_indices[in_bounds]
        signatures = combine(
            combine(self.signatures[left_indices], symbols),
            self.signatures[right_indices],
        )
        return Level(
            symbols, signatures, self.lefts[left_indices], self.rights[right_indices]
        )


def compress_runs(level: Level) -> Level:
    starts = find_run_starts(level.symbols)
    lengths = np.diff(starts, append=len(level.symbols))
    return level.rewritten(
        combine(level.symbols[starts], lengths.astype(np.uint64)),
        starts - 1,
        starts + lengths,
    )


def compress_pairs(level: Level, round_number: int) -> Level:
    is_right = combine(level.symbols, round_number) >= 1 << 63
    is_pair_end = np.zeros(len(is_right) + 1, bool)
    is_pair_end[1:-1] = is_right[1:] & ~is_right[:-1]
    starts = np.flatnonzero(~is_pair_end[:-1])
    ends = starts + is_pair_end[starts + 1]
    symbols = combine(level.symbols[starts], level.symbols[ends])
    return level.rewritten(symbols, starts - is_right[starts], ends + ~is_right[ends])


def levels(words: np.ndarray) -> Iterator[Level]:
    """Yield successively coarser parses of a sequence of word hashes until no symbols remain."""
    positions = np.arange(len(words))
    level = Level(words, words, positions, positions + 1)
    for round_number in count():
        if not len(level.symbols):
            return
        yield (level := compress_runs(level))
        yield (level := compress_pairs(level, round_number))


def window_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor index of the window starting at each word (-1 if none), and each anchor's signature.

    An anchor is selected by content alone from the symbols whose context lies entirely within the window. Identical
    windows therefore have the same anchor signature, or no anchor at all (for example, inside a long run).
    """
    min_context_size = max(1, round(CONTEXT_FRACTION * width))
    signatures = [np.empty(0, np.uint64)]
    lefts = [np.empty(0, np.int64)]
    sizes = [np.empty(0, np.int64)]
    for level in levels(words):
        context_sizes = level.rights - level.lefts
        candidates = np.flatnonzero(
            (context_sizes >= min_context_size) & (context_sizes <= width)
        )
        signatures.append(level.signatures[candidates])
        lefts.append(level.lefts[candidates])
        sizes.append(context_sizes[candidates])
        if (context_sizes >= min_context_size).all():
            break
    signatures, lefts, sizes = map(np.concatenate, (signatures, lefts, sizes))

    # Prefer the shortest context. Break ties by smallest signature, then lowest level, then leftmost position.
    ranks = (
        sizes << 48 | (signatures >> 48).astype(np.int64) << 32 | np.arange(len(sizes))
    )
    best_ranks = np.full(len(words) + width, np.iinfo(np.int64).max)
    np.minimum.at(
        best_ranks,
        expand_ranges(lefts + sizes, width - sizes + 1),
        np.repeat(ranks, width - sizes + 1),
    )
    return best_ranks[width:].astype(np.int32), signatures
