"""Test SimHash and the Hamming index against brute force, and leak detection on injected benchmark items."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyfold.llm import jobs
from keyfold.llm.decontamination import (
    ItemIndex,
    LeakSearchConfig,
    _WeightedShingles,
    drop_contaminated,
    find_leaks,
)
from keyfold.llm.simhash import MAX_WEIGHT, MAX_WINDOW, HammingIndex, SlidingSimHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan

BENCHMARK_ITEMS = [
    generate_text(100 + length, length)
    for length in (5, 9, 14, 17, 23, 40, 41, 48, 59, 300, 5000)
]


def _create_benchmark_df(spark, texts):
    return create_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id AS item_id", "text"
    )


@pytest.mark.parametrize("width", [1, 14, MAX_WINDOW])
def test_sliding_simhash_matches_per_window_simhash(width):
    rng = np.random.default_rng(width)
    features = rng.integers(0, 2**64, 30_000, np.uint64)
    weights = rng.integers(1, MAX_WEIGHT + 1, 30_000)
    features[10_000:20_000], weights[10_000:20_000] = features[0], MAX_WEIGHT
    fingerprints = SlidingSimHash(features, weights).windows(width)
    for start in range(0, len(fingerprints), 997):
        bits = (
            features[start : start + width, None] >> np.arange(64, dtype=np.uint64) & 1
        ).astype(int)
        votes = weights[start : start + width] @ (2 * bits - 1)
        assert fingerprints[start] == sum(
            1 << bit for bit in range(64) if votes[bit] >= 0
        )


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 15, replace=False))
        for i in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.uint64(flip_masks)
    matches = {
        pair
        for pairs in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*pairs)
    }
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_bytes=12_000)],
    ids=["one block", "three blocks"],
)
def test_finds_items_regardless_of_length_formatting_and_offset(spark, search):
    rows = [
        (
            item_id,
            f"{generate_text(item_id, 7 * item_id)} ({text.upper().replace(' ', ' -\n')})",
        )
        for item_id, text in enumerate(BENCHMARK_ITEMS)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        _create_benchmark_df(spark, BENCHMARK_ITEMS),
        search,
    ).select("doc_id", "leaks")
    assert_same_rows(
        leaks_df, [(item_id, [(item_id, 7 * item_id, 1.0)]) for item_id, _ in rows]
    )


def test_block_count_does_not_affect_leaks_for_duplicate_and_edge_case_rows(
    spark, either_size
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, " ".join(BENCHMARK_ITEMS))] * 5,
        (None, BENCHMARK_ITEMS[0]),
        (7, BENCHMARK_ITEMS[1]),
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    benchmark_df = _create_benchmark_df(spark, BENCHMARK_ITEMS)
    single_block_rows = find_leaks(docs_df, benchmark_df).collect()
    assert sum(len(row.leaks) == len(BENCHMARK_ITEMS) for row in single_block_rows) == 5
    assert_same_rows(
        find_leaks(docs_df, benchmark_df, LeakSearchConfig(block_bytes=12_000)),
        single_block_rows,
    )


def test_finds_lightly_edited_items_but_not_partial_or_reversed_items(spark):
    items = [generate_text(seed, 50 + seed % 30) for seed in range(100)]
    prefixes = [" ".join(item.split()[:30]) for item in items]
    texts = (
        [replace_random_words(item, 0, 1) for item in items]
        + prefixes
        + [" ".join(item.split()[::-1]) for item in items]
    )
    docs_df = create_documents_df(
        spark,
        [
            (
                doc_id,
                f"{generate_text(1000 + doc_id, 90)} {text} {generate_text(2000, 90)}",
            )
            for doc_id, text in enumerate(texts)
        ],
    )
    leaks = (
        find_leaks(docs_df, _create_benchmark_df(spark, items))
        .selectExpr("doc_id", "inline(leaks)")
        .collect()
    )
    assert len(leaks) >= 98 and all(
        row.doc_id == row.item_id and 0.8 <= row.similarity < 1 for row in leaks
    )


def test_long_items_match_edited_copies_and_yield_no_candidates_in_unrelated_text():
    items = [generate_text(seed, 70 * seed) for seed in range(1, 21)]
    index = ItemIndex(
        pa.table({"item_id": range(20), "text": items}), LeakSearchConfig()
    )
    leaks = index.leaks_in(
        pa.array([replace_random_words(item, 0, len(item) // 500) for item in items])
    )
    assert [[item_id for item_id, *_ in doc_leaks] for doc_leaks in leaks] == [
        [expected_id] for expected_id in range(20)
    ]
    assert (
        index._candidates(_WeightedShingles(pa.array([generate_text(99, 50_000)]), 5))
        == {}
    )


def _find_best_window(item: str, text: str) -> tuple[int, float]:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(zip(*(words[shift:] for shift in range(5))))

    def sum_weights(shingles: Counter) -> int:
        return sum(
            count * min(len(word.encode()), MAX_WEIGHT)
            for shingle, count in shingles.items()
            for word in shingle
        )

    item_words, doc_words = (
        re.findall(r"[^\W_]+", raw_text.lower()) for raw_text in (item, text)
    )
    item_shingles = count_shingles(item_words)
    starts = range(max(len(doc_words) - len(item_words), 0) + 1)
    overlaps = [
        sum_weights(
            item_shingles & count_shingles(doc_words[start : start + len(item_words)])
        )
        for start in starts
    ]
    return overlaps.index(max(overlaps)), max(overlaps) / sum_weights(item_shingles)


def _perturb_item(item: str, seed: int) -> str:
    """Replace, insert or delete words in the item, or truncate it, then embed it in synthetic text."""
    rng, words = random.Random(seed), item.split()
    if seed % 4 == 3:
        del words[-len(words) // 7 :]
    else:
        for position in sorted(
            rng.sample(range(len(words)), len(words) // 25), reverse=True
        ):
            words[position : position + 1] = [
                ["altered"],
                [words[position], "added"],
                [],
            ][seed % 4]
    return f"{generate_text(5000 + seed, 15)} {' '.join(words)} {generate_text(6000 + seed, 25)}"


@pytest.mark.parametrize("length", [30, 60, 90, 120, 150, 400])
def test_finds_all_copies_just_above_threshold(length):
    items = [generate_text(1000 * length + seed, length) for seed in range(100)]
    texts = [_perturb_item(item, seed) for seed, item in enumerate(items)]
    best_matches = [
        (item_id, *_find_best_window(*pair))
        for item_id, pair in enumerate(zip(items, texts))
    ]
    assert sum(0.8 <= similarity <= 0.85 for *_, similarity in best_matches) >= 30
    index = ItemIndex(
        pa.table({"item_id": range(100), "text": items}), LeakSearchConfig()
    )
    assert index.leaks_in(pa.array(texts)) == [
        [leak] if leak[-1] >= 0.8 else [] for leak in best_matches
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_leaks_in_repetitive_texts_match_brute_force(threshold):
    rng = random.Random(0)
    items, texts = (
        [
            " ".join(rng.choices(["a", "long"], k=length))
            for length in range(min_length, 35)
        ]
        for min_length in (5, 0)
    )
    index = ItemIndex(
        pa.table({"item_id": range(30), "text": items}), LeakSearchConfig(threshold)
    )
    best_matches = [
        [
            (item_id, *_find_best_window(item, text))
            for item_id, item in enumerate(items)
        ]
        for text in texts
    ]
    assert index.leaks_in(pa.array(texts)) == [
        [leak for leak in doc_matches if leak[-1] >= threshold]
        for doc_matches in best_matches
    ]


def test_matches_do_not_span_documents_and_ties_use_earliest_offset(spark):
    words = BENCHMARK_ITEMS[5].split()
    rows = [
        (1, " ".join(words[:20])),
        (2, " ".join(words[20:])),
        (3, f"x {BENCHMARK_ITEMS[5]} y {BENCHMARK_ITEMS[5]}"),
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows).coalesce(1),
        _create_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert_same_rows(leaks_df.selectExpr("doc_id", "inline(leaks)"), [(3, 5, 1, 1.0)])


def test_preserves_edge_case_rows_and_conflicting_columns_without_shuffle(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    docs_df = create_documents_df(
        spark,
        [*clean_rows, (None, BENCHMARK_ITEMS[3]), (3, BENCHMARK_ITEMS[4])],
        clashing=True,
    )
    decontaminated_df = drop_contaminated(
        docs_df,
        _create_benchmark_df(
            spark, [*BENCHMARK_ITEMS, *BENCHMARK_ITEMS, None, "", "one"]
        ),
    )
    assert_same_rows(
        decontaminated_df, create_documents_df(spark, clean_rows, clashing=True)
    )
    assert "Exchange" not in get_physical_plan(decontaminated_df)


@pytest.mark.parametrize("items", [[], [None, " "]])
def test_handles_empty_inputs(spark, items):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "a b c d e f")]),
            _create_benchmark_df(spark, items),
        ).count()
        == 1
    )
    assert (
        find_leaks(
            create_documents_df(spark, []), _create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_job_matches_substring_search(spark, data_dir, table):
    def normalize_text(row: dict) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "

    items = {item["item_id"]: normalize_text(item) for item in table("benchmark")}
    texts = {doc["doc_id"]: normalize_text(doc) for doc in table("documents")}
    expected = [
        (doc_id, [item_id for item_id in items if items[item_id] in text])
        for doc_id, text in texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_same_rows(
        jobs.benchmark_leaks(spark, data_dir).select("doc_id", "item_ids"), expected
    )
