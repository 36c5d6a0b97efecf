"""Test the quality rules against reference SQL, held-out labels and synthetic low-quality documents."""

import re

import pytest
from pyspark.sql import functions as F

from keyfold.llm import jobs, jobs_sql
from keyfold.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from keyfold.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan

CLEAN_DOCS = [(seed, generate_text(seed, 25 + 10 * seed)) for seed in range(40)]

# Deliberately degraded synthetic text.
LOW_QUALITY_DOCS = [
    (100, generate_text(100, 200).upper()),
    (101, generate_text(101, 200).replace(" ", "$$$ ")),
    (102, " ".join(word for word in generate_text(102, 400).split() if len(word) > 3)),
    (103, " ".join(map(str, range(5000, 5200)))),
]


@pytest.fixture(scope="module")
def references(spark):
    return build_language_references(
        create_documents_df(spark, CLEAN_DOCS + LOW_QUALITY_DOCS)
    )


@pytest.mark.parametrize(
    ("shares", "distance"), [([1.0, 0.0], 0), ([0.0, 1.0], 1), ([0.5, 0.5], 0.557923)]
)
def test_jensen_shannon_distance_matches_known_values(spark, shares, distance):
    [actual] = (
        spark.range(1)
        .select(jensen_shannon_distance(F.lit([1.0, 0.0]), F.lit(shares)))
        .first()
    )
    assert actual == pytest.approx(distance, abs=1e-6)


def test_distance_rules_reject_low_quality_docs_that_pass_base_rules(
    spark, references, either_size
):
    verdicts_df = evaluate_quality(
        create_documents_df(spark, CLEAN_DOCS + LOW_QUALITY_DOCS), references
    ).select("doc_id", "base_failed", "kept")
    assert_same_rows(
        verdicts_df,
        [(doc_id, False, doc_id < 100) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS],
    )


def test_rejects_short_keyword_lists_without_stop_words(spark, data_dir):
    references = build_language_references(read_table(spark, data_dir, "documents"))
    # Use lowercase synthetic keywords of typical word length so their character distribution resembles prose.
    keywords = [word for word in generate_text(104, 1000).split() if 3 < len(word) < 8]
    keyword_lists_df = create_documents_df(
        spark, [(length, " ".join(keywords[:length])) for length in (40, 60, 120, 190)]
    )
    verdicts_df = evaluate_quality(keyword_lists_df, references).select(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(
        verdicts_df, [(length, False, False) for length in (40, 60, 120, 190)]
    )


def test_duplicate_low_quality_docs_do_not_skew_reference(spark):
    docs_df = create_documents_df(
        spark, CLEAN_DOCS + [(100 + i % 3, LOW_QUALITY_DOCS[1][1]) for i in range(300)]
    )
    assert_same_rows(
        drop_low_quality(docs_df, build_language_references(docs_df)),
        create_documents_df(spark, CLEAN_DOCS),
    )


def test_language_without_reference_falls_back_to_base_rules(spark, references):
    docs_df = create_documents_df(
        spark, [LOW_QUALITY_DOCS[0], (1, "too short")]
    ).withColumn("lang", F.lit(None).cast("string"))
    assert_same_rows(
        evaluate_quality(docs_df, references).select("kept", "class_distance"),
        [(True, None), (False, None)],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[9],
        (None, CLEAN_DOCS[9][1]),
        (50, EDGE_CASE_TEXTS[-1]),
    ]
    docs_df = create_documents_df(
        spark, valid_rows + [(60, text) for text in EDGE_CASE_TEXTS[:-1]], clashing=True
    )
    assert_same_rows(
        drop_low_quality(docs_df, build_language_references(docs_df)),
        create_documents_df(spark, valid_rows, clashing=True),
    )
    assert (
        evaluate_quality(
            docs_df.limit(0), build_language_references(docs_df.limit(0))
        ).collect()
        == []
    )


def test_job_base_counts_match_sql_without_python_udfs(spark, any_dir):
    verdicts_df = jobs.quality_verdicts(spark, any_dir)
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]), jobs_sql.BASE_QUALITY_SQL, any_dir
    )
    assert not re.search(
        "Python|Arrow|hashpartitioning", get_physical_plan(verdicts_df)
    )


def test_job_meets_minimum_recall_per_label(spark, data_dir, table):
    verdicts = dict(
        jobs.quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    for label, min_recall in {1: 0.99, 0: 0.9}.items():
        doc_ids = [
            row["doc_id"]
            for row in table("labels")
            if row["quality"] == label and row["doc_id"] in verdicts
        ]
        assert (
            sum(verdicts[doc_id] == label for doc_id in doc_ids)
            >= min_recall * len(doc_ids)
            > 0
        )
