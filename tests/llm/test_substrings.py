"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.llm import jobs, jobs_sql
from keyfold.llm.frames import in_steps
from keyfold.llm.recompression import window_anchors
from keyfold.llm.substrings import remove_repeated_passages
from keyfold.llm.words import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    plain_words,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows


def _deduplicate_by_brute_force(texts: list[str | None], width: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(plain_words, texts):
        removed = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed.update(range(start, start + width) if window in seen else ())
            seen.add(window)
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed]
        )
    return deduplicated


@settings(deadline=None, max_examples=300)
@given(st.data(), st.sampled_from([2, 3, 50]), st.integers(1, 40))
def test_window_anchor_is_independent_of_context(data, vocab_size, width):
    token_ids = st.integers(1, vocab_size)
    window = data.draw(st.lists(token_ids, min_size=width, max_size=width))

    def get_anchor(prefix: list[int], suffix: list[int]) -> int | None:
        anchors, signatures = window_anchors(
            mix64(np.uint64([*prefix, *window, *suffix])), width
        )
        return None if anchors[len(prefix)] < 0 else signatures[anchors[len(prefix)]]

    assert get_anchor([], []) == get_anchor(
        data.draw(st.lists(token_ids)), data.draw(st.lists(token_ids))
    )


def test_anchors_are_far_fewer_than_windows():
    anchors, _ = window_anchors(mix64(np.arange(50_000, dtype=np.uint64)), 20)
    assert (anchors[:-19] >= 0).all() and len(set(anchors)) < 50_000 / 6


@pytest.mark.parametrize("width", [1, 7, 20, 50])
def test_matches_brute_force_on_overlapping_repetitive_and_edge_case_texts(
    spark, width
):
    rng = random.Random(width)
    source = generate_text(5, 400).split()
    fragments = [
        source[start : start + rng.randrange(70)]
        for start in rng.choices(range(400), k=120)
    ]
    texts = [" ".join(sum(rng.sample(fragments, 3), [])) for _ in range(40)]
    texts += [
        " ".join(rng.choices("ab", [4, 1], k=300)) for _ in range(10)
    ] + EDGE_CASE_TEXTS * 2
    rows = (
        remove_repeated_passages(create_documents_df(spark, enumerate(texts)), width)
        .orderBy("doc_id")
        .collect()
    )
    assert [plain_words(row.text) for row in rows] == _deduplicate_by_brute_force(
        texts, width
    )
    assert [row.n_words for row in rows] == [len(plain_words(text)) for text in texts]
    assert all(
        row.n_words - row.n_removed == len(plain_words(row.text)) for row in rows
    )


def test_preserves_whitespace_and_other_columns(spark, as_if_large):
    passage = generate_text(1, 20)
    docs = create_documents_df(
        spark,
        [(2, f" head\n\n{passage} tail\t!\n"), (1, passage), (3, None)],
        clashing=True,
    )
    result = remove_repeated_passages(docs, with_counts=False)
    assert_same_rows(result.drop("text"), docs.drop("text"))
    assert_same_rows(
        result.select("doc_id", "text"),
        [(1, passage), (2, " head\n\ntail\t!\n"), (3, None)],
    )
    assert remove_repeated_passages(docs).columns == [*docs.columns, "n_removed"]


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, f"a {text_b}"),
        (7, f"b {text_b}"),
    ]
    result = remove_repeated_passages(create_documents_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(result, [(None, 30), (5, 0), (5, 0), (7, 0), (7, 30)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_job_matches_sql(spark, any_dir):
    assert_matches_sql(
        jobs.repeated_passage_removal(spark, any_dir),
        jobs_sql.WORDS_WITHOUT_REPEATS_SQL,
        any_dir,
    )


def test_steps_delete_only_temporary_tables(spark):
    with in_steps(spark) as steps:
        retained_df = steps.lasting(steps.temporary(spark.range(3), "first"), "second")
    assert (
        retained_df.count() == 3
        and not Path(steps.temporary_paths[0].removeprefix("file:")).exists()
    )
