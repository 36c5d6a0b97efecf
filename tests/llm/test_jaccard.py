"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from keyfold.llm import jaccard, jobs
from keyfold.llm.jaccard import (
    ChosenPathConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    plain_words,
    generate_text,
)
from tests.support import assert_same_rows, count_shuffled_rows

SMALL_TILES = ChosenPathConfig(tile_sets=16, tile_shingles=4096)


def _cluster_by_brute_force(rows: list[tuple[int, str | None]]) -> list[tuple]:
    words_by_doc = {doc_id: plain_words(text) for doc_id, text in rows}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_doc.items()
    }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if 5 * len(shingles[left]) >= 4 * len(shingles[right]):
            overlap = len(shingles[left] & shingles[right])
            if 5 * overlap >= 4 * (
                len(shingles[left]) + len(shingles[right]) - overlap
            ):
                link_counts[left], link_counts[right] = (
                    link_counts[left] + 1,
                    link_counts[right] + 1,
                )
                merged = clusters[left] | clusters[right]
                clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(clusters[doc_id]), len(clusters[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    ]


def _build_edge_case_corpus() -> list[tuple[int, str | None]]:
    dense_cluster = [
        replace_random_words(generate_text(1, 150), seed, seed % 5)
        for seed in range(150)
    ]
    chain = [
        " ".join(generate_text(2, 500).split()[start : start + 104])
        for start in range(0, 390, 10)
    ]
    boilerplate = [
        f"{generate_text(3, 70)} {generate_text(seed, 30)}" for seed in range(10, 90)
    ]
    at_threshold = [
        " ".join(generate_text(4, 104).split()[:length]) for length in (104, 84)
    ]
    below_threshold = [
        " ".join(generate_text(5, 104).split()[:length]) for length in (104, 83)
    ]
    return list(
        enumerate(
            [
                *dense_cluster,
                *chain,
                *boilerplate,
                *at_threshold,
                *below_threshold,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )


@pytest.mark.parametrize(
    "join", [ChosenPathConfig(), SMALL_TILES], ids=["whole", "tiled"]
)
def test_clustering_matches_brute_force_on_edge_case_corpus(spark, as_if_large, join):
    rows = _build_edge_case_corpus()
    assert_same_rows(
        cluster_near_duplicates(create_documents_df(spark, rows), join),
        _cluster_by_brute_force(rows),
    )


def test_overlapping_clusters_count_each_link_exactly_once(spark):
    base_texts = [
        " ".join(generate_text(6, 400).split()[start : start + 200])
        for start in (0, 14, 30, 48, 120)
    ]
    rows = list(
        enumerate(
            replace_random_words(base_text, seed, seed % 7)
            for base_text in base_texts
            for seed in range(70)
        )
    )
    docs_df = create_documents_df(spark, rows)
    expected = _cluster_by_brute_force(rows)
    assert_same_rows(cluster_near_duplicates(docs_df, SMALL_TILES), expected)
    assert_same_rows(
        drop_near_duplicates(docs_df, SMALL_TILES).select("doc_id"),
        {(cluster_id,) for _, cluster_id, *_ in expected},
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    candidate_counts = []
    original_exact_links = jaccard._exact_links

    def exact_links_spy(candidates_df, config):
        candidate_counts.append(candidates_df.count())
        return original_exact_links(candidates_df, config)

    monkeypatch.setattr(jaccard, "_exact_links", exact_links_spy)
    base_text = generate_text(7, 120)
    cluster_size = 6000
    clusters_df = cluster_near_duplicates(
        create_documents_df(
            spark, [(doc_id, f"{base_text} {doc_id}") for doc_id in range(cluster_size)]
        )
    )
    assert_same_rows(
        clusters_df,
        [(doc_id, 0, cluster_size, cluster_size - 1) for doc_id in range(cluster_size)],
    )
    assert candidate_counts == [0]


def test_documents_without_candidate_matches_are_not_shuffled(
    spark, as_if_large, monkeypatch
):
    shuffled_row_counts = []
    original_exact_links = jaccard._exact_links

    def exact_links_spy(candidates_df, config):
        shuffled_row_counts.append(count_shuffled_rows(candidates_df))
        return original_exact_links(candidates_df, config)

    monkeypatch.setattr(jaccard, "_exact_links", exact_links_spy)
    rows = [
        *((seed, generate_text(seed, 40)) for seed in range(1000)),
        (1000, f"{generate_text(0, 40)} more"),
    ]
    linked_df = cluster_near_duplicates(create_documents_df(spark, rows)).filter(
        "n_links > 0"
    )
    assert_same_rows(linked_df, [(0, 0, 2, 1), (1000, 0, 2, 1)])
    assert shuffled_row_counts[0] < 50


def test_job_matches_brute_force(spark, data_dir, table):
    rows = [(doc["doc_id"], doc["text"]) for doc in table("documents")]
    assert_same_rows(
        jobs.near_duplicates(spark, data_dir), _cluster_by_brute_force(rows)
    )


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_conflicting_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (9, replace_random_words(text_a, 0, 1)),
        (4, text_b),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, clashing=True)
    )
    assert_same_rows(
        deduplicated_df,
        create_documents_df(
            spark, [(4, text_a), (4, text_b), (None, text_c)], clashing=True
        ),
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_run_count_increases_with_recall_and_path_depth():
    assert (
        ChosenPathConfig(recall=0.9).runs()
        < ChosenPathConfig().runs()
        < ChosenPathConfig(passes=4).runs()
    )
    assert ChosenPathConfig(threshold=1).runs() == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)
