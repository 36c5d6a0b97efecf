"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Training takes one shuffle. Each task pre-aggregates its n-gram counts, which are shuffled by key range to the task
that builds the corresponding filter segment. That task sums the counts and sets the bits. A hot n-gram therefore
contributes only one shuffle entry per batch of texts.

For scoring, the filter is broadcast if it fits within a size threshold. Otherwise it stays partitioned and the lookup
keys are shuffled to its segments. Both strategies give the same results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.batches import sizes_to_offsets, slice_text_batches
from keyfold.llm.bloom import (
    LogFrequencyFilter,
    build_segment,
    dequantize_levels,
    iter_segment_slices,
)
from keyfold.llm.frames import in_steps, null_to_empty
from keyfold.llm.ngrams import NGrams, merge_key_counts, count_keys

# Approximate amount of text covered by one partial aggregation and by one filter segment.
BLOCK_BYTES = 4 << 20
BROADCAST_BYTES = 128 << 20
BROADCAST_WORDS = 1 << 18

_SCORES_DDL = "doc_id long, n_tokens long, n_common long, common_log double, score double, rare array<long>"
_COUNTS_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "is_word": pa.bool_(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_PROBE_RESULT_SCHEMA = pa.schema(
    {"block": pa.int64(), "segment": pa.int64(), "levels": pa.binary()}
)
_EMPTY_SEGMENT = bytes(8)


@dataclass(frozen=True)
class BloomModel:
    """A trained model. ``parts`` has one row per non-empty ``segment``: ``bits``, ``words`` and exact ``counts``."""

    parts: DataFrame
    order: int
    segments: int
    tokens: int
    distinct_tokens: int
    filter_bytes: int

    @property
    def smoothed_total(self) -> int:
        """The add-one smoothing denominator: token count plus vocabulary size, plus one for all unknown tokens."""
        return self.tokens + self.distinct_tokens + 1

    def vocabulary(self) -> DataFrame:
        return self.parts.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
            "word", "count"
        )


def train(
    docs: DataFrame,
    order: int = 2,
    bits_per_entry: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> BloomModel:
    """Train a model by counting all n-grams up to ``order`` in the ``text`` column.

    Null text is treated as empty, duplicate rows are counted each time, and no n-grams are pruned. Words and n-grams
    are identified by 64-bit hashes. Ten bits per entry give a false positive rate of about 2%.
    """
    texts = docs.select(null_to_empty("text").alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    segments = math.ceil(text_bytes / block_bytes)
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order=order, segments=segments),
        "segment long, is_word boolean, keys binary, counts binary",
    )

    def aggregate_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_model_segment(key[0].as_py(), batches, bits_per_entry)

    model_segments = partial_counts.groupBy("segment").applyInArrow(
        aggregate_segment,
        "segment long, bits binary, words array<long>, counts array<long>, tokens long, size long",
    )
    with in_steps(docs.sparkSession) as steps:
        parts = steps.lasting(model_segments, "language-model")
    totals = parts.agg(F.sum("tokens"), F.sum(F.size("counts")), F.sum("size")).first()
    return BloomModel(parts, order, segments, *(total or 0 for total in totals))


def score(
    docs: DataFrame,
    model: BloomModel,
    broadcast_bytes: int = BROADCAST_BYTES,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is a baseline from an exact unigram
    model with add-one smoothing, and ``n_known`` counts the tokens seen in training. The ``broadcast_words`` most
    frequent words use a broadcast lookup. Only the remaining words are joined, which keeps hot keys out of the join.

    A null or empty text consists of just the end token. Rows are scored independently, so null and duplicate ids are
    allowed. Other columns are ignored. A model trained on an empty corpus has no vocabulary and scores every text 0.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    common = (
        model.vocabulary()
        .orderBy(F.desc("count"), "word")
        .limit(broadcast_words)
        .toArrow()
        .sort_by("word")
    )
    common_broadcast = spark.sparkContext.broadcast(
        (common["word"].to_numpy(), common["count"].to_numpy())
    )
    scorer = partial(
        _score_batch,
        order=model.order,
        smoothed_total=model.smoothed_total,
        common=common_broadcast,
    )
    probe = (
        _probe_broadcast
        if model.filter_bytes <= broadcast_bytes
        else _probe_partitioned
    )
    with in_steps(spark) as steps:
        scored = steps.lasting(
            probe(texts, model, scorer).withColumn(
                "row", F.monotonically_increasing_id()
            ),
            "scores",
        )

    known_rare_words = scored.select("row", F.explode("rare").alias("word")).join(
        model.vocabulary().hint("merge"), "word"
    )
    rare_stats = known_rare_words.groupBy("row").agg(
        F.expr("count(*) AS n_rare"), F.expr("sum(log10(count + 1)) AS rare_log")
    )
    return scored.join(rare_stats, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_common + coalesce(n_rare, 0) AS n_known",
        f"common_log + coalesce(rare_log, 0) - n_tokens * log10({model.smoothed_total}) AS base_score",
        "score",
    )


def _concat_blobs(blobs: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, segments: int
) -> Iterator[pa.RecordBatch]:
    for block in slice_text_batches(batches, BLOCK_BYTES):
        ngram_batches = [
            NGrams(batch["text"], order) for batch in slice_text_batches([block])
        ]
        for order_index in range(order):
            keys, counts = count_keys(
                ngrams.keys[order_index][ngrams.fits[order_index]]
                for ngrams in ngram_batches
            )
            rows = [
                (
                    segment,
                    order_index == 0,
                    keys[key_slice].tobytes(),
                    counts[key_slice].astype(np.uint32).tobytes(),
                )
                for segment, key_slice in iter_segment_slices(keys, segments)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_COUNTS_SCHEMA))
            )


def _build_model_segment(
    segment: int, batches: Iterator[pa.RecordBatch], bits_per_entry: int
) -> pa.RecordBatch:
    totals = dict.fromkeys(
        (True, False), (np.empty(0, np.uint64), np.empty(0, np.int64))
    )
    for batch in batches:
        for is_word, (keys, counts) in totals.items():
            subset = batch.filter(
                batch["is_word"].to_numpy(zero_copy_only=False) == is_word
            )
            totals[is_word] = merge_key_counts(
                np.append(keys, _concat_blobs(subset["keys"], np.uint64)),
                np.append(counts, _concat_blobs(subset["counts"], np.uint32)),
            )
    bits = build_segment(*map(np.concatenate, zip(*totals.values())), bits_per_entry)
    words, counts = totals[True]
    row = {
        "segment": segment,
        "bits": bits,
        "words": words.view(np.int64),
        "counts": counts,
    }
    return pa.RecordBatch.from_pylist(
        [row | {"tokens": int(counts.sum()), "size": len(bits)}]
    )


def _score_batch(
    batch: pa.RecordBatch,
    levels_of: Callable,
    order: int,
    smoothed_total: int,
    common: Broadcast,
) -> pa.RecordBatch:
    ngrams = NGrams(batch["text"], order)
    keys, inverse = np.unique(ngrams.keys, return_inverse=True)
    counts = dequantize_levels(levels_of(keys))[inverse]

    words, word_counts = common.value
    positions = np.searchsorted(words, keys.view(np.int64))
    matched_indices = np.flatnonzero(positions < len(words))
    matched_indices = matched_indices[
        words[positions[matched_indices]] == keys.view(np.int64)[matched_indices]
    ]
    log_counts = np.zeros(len(keys))
    log_counts[matched_indices] = np.log10(word_counts[positions[matched_indices]] + 1)
    log_counts = log_counts[inverse[0]]

    n_rare = ngrams.sum_by_text((log_counts == 0).astype(np.int64))
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": ngrams.lengths,
        "n_common": ngrams.lengths - n_rare,
        "common_log": ngrams.sum_by_text(log_counts),
        "score": ngrams.log_probabilities(counts, smoothed_total),
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(n_rare), ngrams.tokens[log_counts == 0].view(np.int64)
        ),
    }
    return pa.record_batch(columns)


def _probe_broadcast(
    texts: DataFrame, model: BloomModel, scorer: Callable
) -> DataFrame:
    bits_by_segment = dict(model.parts.select("segment", "bits").toLocalIterator())
    sizes = [
        len(bits_by_segment.get(segment, _EMPTY_SEGMENT))
        for segment in range(model.segments)
    ]
    bits = b"".join(
        bits_by_segment.pop(segment, _EMPTY_SEGMENT)
        for segment in range(model.segments)
    )
    filter_broadcast = texts.sparkSession.sparkContext.broadcast((bits, sizes))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = LogFrequencyFilter(*filter_broadcast.value)
        return (scorer(batch, bloom.levels) for batch in slice_text_batches(batches))

    return texts.mapInArrow(score_batches, _SCORES_DDL)


def _probe_partitioned(
    texts: DataFrame, model: BloomModel, scorer: Callable
) -> DataFrame:
    """Score texts in blocks, looking up each block's distinct keys with one request per filter segment."""
    order, segments = model.order, model.segments
    text_bytes = (
        texts.agg(F.sum(F.octet_length(null_to_empty("text")) + 1)).first()[0] or 1
    )
    block = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(text_bytes / BLOCK_BYTES))
    )

    def get_distinct_keys(rows: pa.Table) -> np.ndarray:
        return count_keys(
            NGrams(batch["text"], order).keys.ravel()
            for batch in slice_text_batches(rows.to_batches())
        )[0]

    def build_requests(rows: pa.Table) -> pa.Table:
        keys = get_distinct_keys(rows)
        block_id = rows["block"][0].as_py()
        segment_keys = {
            segment: keys[key_slice].tobytes()
            for segment, key_slice in iter_segment_slices(keys, segments)
        }
        return pa.table(
            {
                "block": [block_id] * len(segment_keys),
                "segment": list(segment_keys),
                "keys": list(segment_keys.values()),
            }
        )

    def probe_segment(requests: pa.Table, segment_rows: pa.Table) -> pa.Table:
        bits = segment_rows["bits"][0].as_py() if len(segment_rows) else _EMPTY_SEGMENT
        bloom = LogFrequencyFilter(bits, [len(bits)])
        levels = [
            bloom.levels(np.frombuffer(keys, np.uint64)).tobytes()
            for keys in requests["keys"].to_pylist()
        ]
        return pa.table(
            [requests["block"], requests["segment"], levels],
            schema=_PROBE_RESULT_SCHEMA,
        )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        keys = get_distinct_keys(rows)
        levels = _concat_blobs(responses.sort_by("segment")["levels"], np.uint8)
        batches = slice_text_batches(rows.to_batches())
        return pa.Table.from_batches(
            scorer(batch, lambda batch_keys: levels[np.searchsorted(keys, batch_keys)])
            for batch in batches
        )

    requests = (
        texts.withColumn("block", block)
        .groupBy("block")
        .applyInArrow(build_requests, "block long, segment long, keys binary")
    )
    filter_segments = model.parts.select("segment", "bits").groupBy("segment")
    responses = (
        requests.groupBy("segment")
        .cogroup(filter_segments)
        .applyInArrow(probe_segment, "block long, segment long, levels binary")
    )
    blocks = texts.withColumn("block", block).groupBy("block")
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, _SCORES_DDL
    )
