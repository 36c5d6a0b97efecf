"""Substring deduplication: remove passages that already occur earlier in the corpus.

Recompression assigns each window of words an anchor, shared by all identical windows and by about seven
adjacent ones. Deduplication then takes three passes over the texts:

1. Count anchors across the corpus. Windows whose anchor occurs only once are unique and are kept.
2. Hash the remaining windows in full and find the first occurrence of each hash. These are also kept.
3. Remove the words covered by all other windows.

The first two passes use partial aggregation before the shuffle, and pass only the retained spans downstream.
Even a passage shared by a third of all documents therefore shuffles just one row per task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.batches import (
    sizes_to_offsets,
    find_run_starts,
    split_text_ranges,
    slice_text_batches,
)
from keyfold.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    in_steps,
    pack_columns,
    unpack_columns,
)
from keyfold.llm.recompression import window_anchors
from keyfold.llm.words import Words, mix64, span_hashes, split_words

WINDOW_WORDS = 20


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, with_counts: bool = True
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by position. Words are split on ASCII whitespace and compared without
    normalisation, using a 96-bit hash of each window. All windows are evaluated against the original input.

    Returns every row and column, with the deduplicated ``text``. If ``with_counts`` is set, adds or overwrites
    ``n_words`` and ``n_removed``. Each word is removed along with its trailing whitespace. Null, empty and short
    texts are unchanged. Null ids sort last, texts that share an id are ordered by hash, and duplicate rows are
    treated as one document and get the same result. Empty input produces an empty result.
    """
    packed = pack_columns(docs, **document_key(), text=F.col("text"))
    texts = packed.select(*DOCUMENT_KEY_COLUMNS, "text")
    with in_steps(docs.sparkSession) as steps:
        unique_spans = steps.lasting(
            _unique_anchor_spans(texts, width), "unshared-windows"
        )
        # Materialize separately so that the text and window shuffle files are never on disk at the same time.
        texts_with_spans = steps.temporary(
            _with_spans(texts, unique_spans), "marked-texts"
        )
        first_spans = steps.lasting(
            _first_occurrence_spans(texts_with_spans, width), "first-windows"
        )
    retained_spans = (
        unique_spans.union(first_spans)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )

    @F.arrow_udf("text string, n_words long, n_removed long")
    def deduplicate_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(texts[start:end], spans[start:end], width)
                for start, end in split_text_ranges(texts)
            ]
        )

    deduplicated = (
        _with_spans(packed, retained_spans)
        .withColumn("cut", deduplicate_text("text", "spans"))
        .drop("text")
    )
    return unpack_columns(
        deduplicated.select("*", "cut.*"),
        "text",
        *(["n_words", "n_removed"] if with_counts else [])
    )


def _unique_anchor_spans(texts: DataFrame, width: int) -> DataFrame:
    anchors = texts.mapInArrow(
        partial(_extract_anchors, width=width),
        "signature long, doc long, variant int, span long",
    )
    anchor_counts = anchors.groupBy("signature").agg(
        F.count("*").alias("places"),
        *(F.min(name).alias(name) for name in (*DOCUMENT_KEY_COLUMNS, "span"))
    )
    return _group_spans_by_document(anchor_counts.filter("places = 1"))


def _first_occurrence_spans(texts: DataFrame, width: int) -> DataFrame:
    schema = "name long, check int, doc long, variant int, span long"
    windows = texts.mapInArrow(partial(_hash_unresolved_windows, width=width), schema)
    first_occurrences = windows.groupBy("name", "check").agg(
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "span")).alias("place")
    )
    return _group_spans_by_document(first_occurrences.select("place.*"))


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return (
        spans.repartition(*DOCUMENT_KEY_COLUMNS)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    return texts.join(spans, DOCUMENT_KEY_COLUMNS, "left")


def _encode_span(
    first_window: np.ndarray, window_counts: np.ndarray | int, width: int
) -> np.ndarray:
    """Encode up to ``width`` consecutive windows of a document as one integer that sorts by start position."""
    return first_window * width + window_counts - 1


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _windows_outside_spans(
    words: Words, spans: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    first_windows, last_offsets = np.divmod(spans.flatten().to_numpy(), width)
    first_windows += np.repeat(
        words.first[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, doc_indices = words.window_starts(width)
    uncovered = ~_coverage_mask(
        first_windows, first_windows + last_offsets + 1, len(words.starts)
    )[starts]
    return starts[uncovered], doc_indices[uncovered]


def _build_span_batch(
    batch: pa.RecordBatch,
    doc_indices: np.ndarray,
    spans: np.ndarray,
    **hash_columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **hash_columns,
            **{key: batch[key].take(doc_indices) for key in DOCUMENT_KEY_COLUMNS},
            "span": spans,
        }
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        starts, doc_indices = words.window_starts(width)
        anchors, signatures = window_anchors(words.hashes(), width)
        anchors = anchors[starts]
        run_starts = find_run_starts(anchors)
        window_counts = np.diff(run_starts, append=len(anchors))[
            anchors[run_starts] >= 0
        ]
        run_starts = run_starts[anchors[run_starts] >= 0]
        spans = _encode_span(
            starts[run_starts] - words.first[doc_indices[run_starts]],
            window_counts,
            width,
        )
        yield _build_span_batch(
            batch,
            doc_indices[run_starts],
            spans,
            signature=signatures[anchors[run_starts]].view(np.int64),
        )


def _hash_unresolved_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        starts, doc_indices = _windows_outside_spans(words, batch["spans"], width)
        hashes = words.hashes()
        primary_hash = span_hashes(hashes, width)[starts]
        secondary_hash = span_hashes(mix64(hashes), width)[starts]
        spans = _encode_span(starts - words.first[doc_indices], 1, width)
        yield _build_span_batch(
            batch,
            doc_indices,
            spans,
            name=primary_hash.view(np.int64),
            check=secondary_hash.astype(np.int32),
        )


def _remove_duplicate_spans(
    texts: pa.Array, retained_spans: pa.Array, width: int
) -> pa.StructArray:
    words = split_words(texts)
    duplicate_starts, _ = _windows_outside_spans(words, retained_spans, width)
    is_removed = _coverage_mask(
        duplicate_starts, duplicate_starts + width, len(words.starts)
    )
    n_removed = np.diff(sizes_to_offsets(is_removed)[words.first])
    text_bytes = texts.cast(pa.binary()).to_pylist()
    for doc_idx in np.flatnonzero(n_removed):
        word_slice = slice(*words.first[doc_idx : doc_idx + 2])
        text_start = words.text_starts[doc_idx]
        split_offsets = (
            words.starts[word_slice][np.diff(is_removed[word_slice], prepend=False)]
            - text_start
        )
        bounds = [0, *split_offsets.tolist(), len(text_bytes[doc_idx])]
        text_bytes[doc_idx] = b"".join(
            text_bytes[doc_idx][start:end]
            for start, end in zip(bounds[::2], bounds[1::2])
        )
    columns = [
        pa.array(text_bytes, pa.binary()).view(pa.string()),
        words.counts(),
        n_removed,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
