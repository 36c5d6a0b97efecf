"""Detect benchmark contamination: items that appear in documents verbatim or with small edits.

Each item's rarest shingles are indexed, enough of them that any passage reaching the threshold must contain some.
For texts with enough index hits, every window of the item's length is scored exactly, so there are no false negatives.
The items are broadcast in size-limited blocks, so the search does not shuffle or replicate document text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.batches import (
    split_ranges_by_size,
    expand_ranges,
    sizes_to_offsets,
    split_text_ranges,
)
from keyfold.llm.frames import in_steps, pack_columns, unpack_columns
from keyfold.llm.simhash import MAX_WEIGHT
from keyfold.llm.words import span_hashes, split_words
from keyfold.operators.joins import enrich_by_foreign_key
from keyfold.operators.rows import union_all

# Hard limit on the item text in one broadcast, even when block sizes are skewed.
MAX_BLOCK_BYTES = 8 << 20

_MAX_HITS_PER_BATCH = 1 << 18
_LEAKS_DDL = "array<struct<item_id: long, start_word: long, similarity: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "start_word": pa.int64(), "similarity": pa.float64()}
    )
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for leak detection.

    A passage matches an item if it contains at least ``threshold`` of the item's total shingle weight. A word's weight
    is its length, capped at eight bytes, and a shingle's weight is the sum over its words, which downweights short
    stop words. A passage is a window with the item's word count, or the whole text if that is shorter.
    Benchmarks larger than ``block_bytes`` are processed in multiple passes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_bytes: int = 1 << 20


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add a ``leaks`` column with the best match for each benchmark item (``item_id``, ``text``) found in the text.

    The column is an array of ``item_id``, ``start_word`` and ``similarity`` structs, sorted by item, and replaces any
    existing ``leaks`` column. Ties go to the earliest position. Case, ASCII whitespace and ASCII punctuation are
    ignored. Rows are evaluated independently, so ids and duplicates do not matter. Null or empty texts, items shorter
    than one shingle and empty benchmarks produce no matches.
    """
    return unpack_columns(_with_leaks(docs_df, benchmark_df, config), "leaks")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, preserving all input columns."""
    return unpack_columns(
        _with_leaks(docs_df, benchmark_df, config).filter("size(leaks) = 0")
    )


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Add ``leaks``, matching the first block inline and joining the other blocks' matches on the text digest."""
    items_df = benchmark_df.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    ).distinct()
    num_blocks = math.ceil(_count_text_bytes(items_df) / config.block_bytes)
    blocks = [
        items_df.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == i)
        for i in range(num_blocks)
    ]
    df = pack_columns(
        docs_df,
        text=F.col("text"),
        digest=F.unhex(F.md5("text")),
        leaks=F.array().cast(_LEAKS_DDL),
    )
    if blocks[1:]:
        numbered_df = df.drop("leaks").withColumn(
            "number", F.monotonically_increasing_id()
        )
        leaks_df = _find_leaks_by_digest(df, blocks[1:], config)
        df = enrich_by_foreign_key(
            numbered_df, leaks_df, ["digest"], spread_by="number", skewed_like=df
        )
        df = df.withColumn("leaks", F.coalesce("leaks", F.array()))
    if blocks:
        df = df.withColumn(
            "leaks",
            F.concat(
                "leaks",
                _find_text_leaks(F.col("text"), _broadcast_index(blocks[0], config)),
            ),
        )
    return df.withColumn("leaks", F.sort_array("leaks"))


def _find_leaks_by_digest(
    texts: DataFrame, blocks: list[DataFrame], config: LeakSearchConfig
) -> DataFrame:
    with in_steps(texts.sparkSession) as steps:
        leak_dfs = []
        for block_df in blocks:
            index = _broadcast_index(block_df, config)
            leaks_df = texts.select(
                "digest",
                F.explode_outer(_find_text_leaks(F.col("text"), index)).alias("leak"),
            )
            leak_dfs.append(
                steps.temporary(leaks_df.filter("leak IS NOT NULL"), "block-leaks")
            )
            index.destroy()
        return steps.lasting(
            union_all(leak_dfs)
            .groupBy("digest")
            .agg(F.collect_set("leak").alias("leaks")),
            "leaks",
        )


def _count_text_bytes(items_df: DataFrame) -> int:
    return items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _broadcast_index(items_df: DataFrame, config: LeakSearchConfig) -> Broadcast:
    if _count_text_bytes(items_df) > MAX_BLOCK_BYTES:
        raise ValueError(
            f"a block of the benchmark exceeds {MAX_BLOCK_BYTES} bytes; split its longest items"
        )
    # A plain broadcast would pickle the index's classes by reference, and executors may not have them installed.
    return items_df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(ItemIndex(items_df.toArrow(), config))
    )


def _find_text_leaks(text: Column, index_broadcast: Broadcast) -> Column:
    @F.arrow_udf(_LEAKS_DDL)
    def detect_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = cloudpickle.loads(index_broadcast.value)
        for texts in batches:
            results = [
                leaks
                for start, end in split_text_ranges(texts)
                for leaks in index.leaks_in(texts[start:end])
            ]
            yield pa.array(results, _LEAKS_ARROW_TYPE)

    return detect_leaks(F.make_valid_utf8(text))


class _WeightedShingles:
    """Shingle hashes and weights for a batch of normalised texts, indexed by starting word position."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = split_words(pc.utf8_lower(texts), at_punctuation=True)
        cumulative_weights = sizes_to_offsets(
            np.minimum(words.ends - words.starts, MAX_WEIGHT)
        )
        self.hashes = span_hashes(words.hashes(), shingle_words)
        self.weights = (
            cumulative_weights[shingle_words:] - cumulative_weights[:-shingle_words]
        )
        # Shingles between one text's end and the next text's start cross a text boundary and are excluded.
        self.starts = words.first[:-1]
        self.ends = np.maximum(words.first[1:] - shingle_words + 1, self.starts)

    def shingles(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.starts[text_index], self.ends[text_index])
        return self.hashes[text_slice], self.weights[text_slice]


class ItemIndex:
    """Inverted index of benchmark items, keyed by their rarest shingles.

    The indexed shingles cover more than twice the weight that a match may be missing. Covering that weight once would
    also avoid false negatives, but a single common phrase would then make a text a candidate.
    """

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self._search = config
        self._ids = items["item_id"].to_pylist()
        self._items = _WeightedShingles(
            items["text"].combine_chunks(), config.shingle_words
        )
        counts = self._items.ends - self._items.starts
        positions = expand_ranges(self._items.starts, counts)
        item_indices = np.repeat(np.arange(len(counts)), counts)
        shingles = self._items.hashes[positions]
        weights = self._items.weights[positions]
        self._totals = np.bincount(item_indices, weights, len(counts))

        _, inverse, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        order = np.lexsort((-weights, frequencies[inverse], item_indices))
        cumulative_weights = sizes_to_offsets(weights[order])
        prefix_weights = (
            cumulative_weights[:-1]
            - cumulative_weights[sizes_to_offsets(counts)[item_indices]]
        )
        postings = order[
            prefix_weights <= 2 * (1 - config.threshold) * self._totals[item_indices]
        ]
        postings = postings[np.argsort(shingles[postings])]
        self._owners = item_indices[postings]
        self._weights = weights[postings]
        self._unlisted = self._totals - np.bincount(
            self._owners, self._weights, len(counts)
        )
        self._keys, self._firsts, self._sizes = np.unique(
            shingles[postings], return_index=True, return_counts=True
        )

        # Prefilter on a sparse table of the keys' leading bits so that most shingles skip the binary search.
        self._shift = 59 - len(self._keys).bit_length()
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[self._keys >> self._shift] = True

    def leaks_in(self, texts: pa.Array) -> list[list[tuple]]:
        text_shingles = _WeightedShingles(texts, self._search.shingle_words)
        leaks = [[] for _ in range(len(texts))]
        for text_index, item_indices in self._candidates(text_shingles).items():
            for item_index in item_indices:
                similarity, start = self._best_place(
                    text_shingles, text_index, item_index
                )
                if similarity >= self._search.threshold:
                    leaks[text_index].append((self._ids[item_index], start, similarity))
        return leaks

    def _hits(self, text_shingles: _WeightedShingles) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, key index) pairs for the keys found in each text, sorted by text."""
        positions = np.flatnonzero(self._occupied[text_shingles.hashes >> self._shift])
        key_indices = np.minimum(
            np.searchsorted(self._keys, text_shingles.hashes[positions]),
            len(self._keys) - 1,
        )
        text_indices = np.searchsorted(text_shingles.starts, positions, "right") - 1
        is_hit = (self._keys[key_indices] == text_shingles.hashes[positions]) & (
            positions < text_shingles.ends[text_indices]
        )
        return np.divmod(
            np.unique(text_indices[is_hit] * len(self._keys) + key_indices[is_hit]),
            len(self._keys),
        )

    def _candidates(self, text_shingles: _WeightedShingles) -> dict[int, list[int]]:
        """For each text, return the items that would reach the threshold if all their unindexed shingles matched."""
        text_indices, key_indices = self._hits(text_shingles)
        posting_counts = self._sizes[key_indices]
        text_offsets = sizes_to_offsets(np.bincount(text_indices))
        candidates = {}
        for start, end in split_ranges_by_size(
            np.diff(sizes_to_offsets(posting_counts)[text_offsets]), _MAX_HITS_PER_BATCH
        ):
            batch = slice(text_offsets[start], text_offsets[end])
            postings = expand_ranges(
                self._firsts[key_indices[batch]], posting_counts[batch]
            )
            pairs = (
                np.repeat(text_indices[batch], posting_counts[batch]) * len(self._ids)
                + self._owners[postings]
            )
            pairs, pair_indices = np.unique(pairs, return_inverse=True)
            pair_texts, pair_items = np.divmod(pairs, len(self._ids))
            upper_bounds = (
                np.bincount(pair_indices, self._weights[postings])
                + self._unlisted[pair_items]
            )
            is_candidate = (
                upper_bounds / self._totals[pair_items] >= self._search.threshold
            )
            for text_index, item_index in zip(
                pair_texts[is_candidate].tolist(), pair_items[is_candidate].tolist()
            ):
                candidates.setdefault(text_index, []).append(item_index)
        return candidates

    def _best_place(
        self, text_shingles: _WeightedShingles, text_index: int, item_index: int
    ) -> tuple[float, int]:
        """Return the item's highest weighted containment in any window of its length, and that window's start word.

        A shingle that occurs n times in the item counts only in windows with fewer than n earlier occurrences of it.
        Those windows are contiguous, so a single cumulative sum scores them all.
        """
        item_hashes = np.sort(self._items.shingles(item_index)[0])
        hashes, weights = text_shingles.shingles(text_index)
        item_counts = np.searchsorted(item_hashes, hashes, "right") - np.searchsorted(
            item_hashes, hashes
        )
        positions = np.flatnonzero(item_counts)
        positions = positions[np.argsort(hashes[positions], kind="stable")]

        lag_indices = np.arange(len(positions)) - item_counts[positions]
        lag_positions = positions[np.maximum(lag_indices, 0)]
        min_starts = np.where(
            (lag_indices >= 0) & (hashes[lag_positions] == hashes[positions]),
            lag_positions + 1,
            0,
        )
        increments = np.bincount(
            np.maximum(positions - len(item_hashes) + 1, min_starts),
            weights[positions],
            len(hashes) + 1,
        )
        window_weights = np.cumsum(
            increments - np.bincount(positions + 1, weights[positions], len(hashes) + 1)
        )
        start = int(window_weights.argmax())
        return float(window_weights[start] / self._totals[item_index]), start
