"""Test the Bloom filter language model against a reference implementation backed by exact dictionaries."""

import math
from collections import Counter

import numpy as np
import pytest

from keyfold.llm import jobs, jobs_sql, language_model
from keyfold.llm.bloom import (
    LogFrequencyFilter,
    build_segment,
    dequantize_levels,
    quantize_counts,
)
from keyfold.llm.ngrams import CONTEXT_PRIOR, CONTEXT_SHARE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    plain_words,
    generate_text,
)
from tests.support import fetch_sql_rows

TRAINING_TEXTS = [
    *(generate_text(seed % 7, 80) for seed in range(30)),
    *EDGE_CASE_TEXTS,
]


def _tokenize_and_pad(text: str | None) -> tuple:
    return None, *plain_words((text or "").encode().lower().decode()), None


def _compute_reference_scores(texts: list[str | None], order: int) -> list[float]:
    counts = Counter(
        tokens[end - size : end]
        for tokens in map(_tokenize_and_pad, TRAINING_TEXTS)
        for end in range(2, len(tokens) + 1)
        for size in range(1, min(order, end) + 1)
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    quantized_counts = Counter(
        {ngram: 0.75 * 2 ** count.bit_length() - 0.5 for ngram, count in counts.items()}
    )

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (quantized_counts[ngram] + 1) / smoothed_total
        context_count = quantized_counts[ngram[:-1]]
        weight = CONTEXT_SHARE * context_count / (context_count + CONTEXT_PRIOR)
        return (
            weight * quantized_counts[ngram] / context_count if context_count else 0
        ) + (1 - weight) * compute_probability(ngram[1:])

    return [
        sum(
            math.log10(compute_probability(tokens[max(end - order, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )
        for tokens in map(_tokenize_and_pad, texts)
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = np.minimum(rng.zipf(1.6, 100_000), 10**12)
    counts[50_000:] = 0
    bits = build_segment(keys[:50_000], counts[:50_000], bits_per_entry=10)
    level_errors = LogFrequencyFilter(bits, [len(bits)]).levels(keys) - quantize_counts(
        counts
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.025
    assert (
        abs(dequantize_levels(quantize_counts(counts)) - counts) <= counts / 2
    ).all()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_large_filter_scores_match_exact_quantized_reference(spark, order):
    model = language_model.train(
        create_documents_df(spark, enumerate(TRAINING_TEXTS)),
        order,
        bits_per_entry=600,
        block_bytes=100_000,
    )
    texts = [*TRAINING_TEXTS[:3], *EDGE_CASE_TEXTS, generate_text(99, 50), "THE Of AND"]
    scores = (
        language_model.score(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        _compute_reference_scores(texts, order), rel=1e-4
    )


def test_non_broadcast_scoring_matches_broadcast_scoring(spark):
    model = language_model.train(
        create_documents_df(spark, enumerate(TRAINING_TEXTS[:30])), block_bytes=40
    )
    docs_df = create_documents_df(
        spark,
        [*enumerate(TRAINING_TEXTS), (None, "the of"), (3, "and"), (3, "and")],
        clashing=True,
    )
    broadcast_rows = (
        language_model.score(docs_df, model).orderBy("doc_id", "n_tokens").collect()
    )
    non_broadcast_df = language_model.score(
        docs_df, model, broadcast_bytes=0, broadcast_words=3
    ).orderBy("doc_id", "n_tokens")
    assert len(broadcast_rows) == docs_df.count()
    assert [tuple(row) for row in non_broadcast_df.collect()] == [
        pytest.approx(tuple(row)) for row in broadcast_rows
    ]


def test_unseen_text_scores_higher_in_learned_word_order_than_reversed(spark):
    sentences = [generate_text(seed, 8) for seed in range(20)]
    model = language_model.train(
        create_documents_df(
            spark,
            [(doc_id, " ".join(sentences[doc_id % 20 :])) for doc_id in range(100)],
        )
    )
    unseen_text = " ".join(sentences[::-3])
    docs_df = create_documents_df(
        spark, [(1, unseen_text), (2, " ".join(unseen_text.split()[::-1]))]
    )
    forward_row, reversed_row = (
        language_model.score(docs_df, model).orderBy("doc_id").collect()
    )
    assert (
        forward_row.score
        > forward_row.base_score
        == pytest.approx(reversed_row.base_score)
    )
    assert reversed_row.score < reversed_row.base_score


def test_handles_empty_inputs(spark):
    model = language_model.train(create_documents_df(spark, []))
    assert language_model.score(
        create_documents_df(spark, [(1, "a b")]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert language_model.score(create_documents_df(spark, []), model).collect() == []


def test_job_unigram_scores_match_sql(spark, any_dir):
    rows = sorted(jobs.language_model_scores(spark, any_dir).collect())
    expected = sorted(fetch_sql_rows(jobs_sql.UNIGRAM_SCORES_SQL, any_dir))
    assert [row[:-1] for row in rows] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    assert all(-math.inf < row.score < 0 for row in rows)
