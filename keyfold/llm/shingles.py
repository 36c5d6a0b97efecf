"""Task-local shingling, MinHash signatures and pairwise comparison of a bounded number of shingle sets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from keyfold.llm.batches import find_run_starts, split_text_ranges
from keyfold.llm.words import mix64, span_hashes, split_words

SIGNATURE_SIZE = 128

_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)[:, None]
_CHUNK_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's word n-grams. A text under ``width`` words is one shingle."""
    for start, end in split_text_ranges(texts):
        yield from _shingle_sets_for_slice(texts[start:end], width)


def _shingle_sets_for_slice(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = split_words(texts)
    hashes = words.hashes()
    shingles = span_hashes(hashes, width)
    for start, end in pairwise(words.first.tolist()):
        if end - start >= width:
            text_shingles = np.sort(shingles[start : end - width + 1])
            yield text_shingles[find_run_starts(text_shingles)]
        else:
            yield (
                span_hashes(hashes[start:end], end - start)
                if end > start
                else np.zeros(1, np.uint64)
            )


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each of ``SIGNATURE_SIZE`` random permutations.

    Two signatures match at a given position with probability equal to the Jaccard similarity of their sets.
    """
    hashes32 = shingles.astype(np.uint32)
    chunk_minima = [
        (_PERMUTATIONS * hashes32[start : start + _CHUNK_SIZE]).min(axis=1)
        for start in range(0, len(hashes32), _CHUNK_SIZE)
    ]
    return np.minimum.reduce(chunk_minima)


def count_pairwise_matches(sketches: np.ndarray) -> np.ndarray:
    """Count the matching positions for every pair of rows."""
    return np.concatenate(
        [
            np.bitwise_count(
                (sketches[start : start + 16, None] == sketches).view(np.uint64)
            ).sum(axis=2)
            for start in range(0, len(sketches), 16)
        ]
    )


def paired_jaccard_similarities(
    texts: pa.Array, paired_texts: pa.Array, width: int
) -> np.ndarray:
    """Return the exact row-wise Jaccard similarities. Each distinct text in ``paired_texts`` is shingled once."""
    encoded = paired_texts.dictionary_encode()
    paired_sets = list(shingle_sets(encoded.dictionary, width))
    similarities = []
    for shingles, index in zip(shingle_sets(texts, width), encoded.indices.to_pylist()):
        intersection_size = len(
            np.intersect1d(shingles, paired_sets[index], assume_unique=True)
        )
        similarities.append(
            intersection_size
            / (len(shingles) + len(paired_sets[index]) - intersection_size)
        )
    return np.array(similarities, float)


def jaccard_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities from incidence matrix products, with a zero diagonal."""
    sizes = np.array([len(members) for members in sets])
    members = np.concatenate(sets)
    sort_indices = np.argsort(members)
    frequencies = np.diff(find_run_starts(members[sort_indices]), append=len(members))
    rows = np.repeat(np.arange(len(sets)), sizes)[sort_indices][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, len(frequencies), _CHUNK_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_CHUNK_SIZE, len(frequencies) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, 0)
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def find_connected_clusters(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each connected component, skipping isolated rows.

    ``adjacency`` must be symmetric with a false diagonal.
    """
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        cluster = frontier = adjacency[unvisited.argmax()]
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~cluster
            cluster = cluster | frontier
        unvisited &= ~cluster
        yield np.flatnonzero(cluster)
