"""Test the five pipeline stages end to end on a synthetic corpus with one case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyfold.llm.jobs import load_default_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows

ITEM = generate_text(100, 15)
PASSAGE = generate_text(101, 60)


@pytest.fixture
def folder(spark, tmp_path):
    create_documents_df(spark, [(0, ITEM)]).selectExpr(
        "doc_id AS item_id", "text"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _documents(spark, rows):
    return create_documents_df(spark, rows, clashing=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def test_pipeline_applies_all_stages(spark, folder):
    clean_rows = [
        *((seed, generate_text(seed, 200)) for seed in range(20)),
        (20, f"{generate_text(20, 100)}\n{PASSAGE}"),
    ]
    rejected_rows = [
        (30, generate_text(30, 200).upper()),
        (31, None),
        (32, clean_rows[0][1]),
        (33, replace_random_words(clean_rows[1][1], 0, 2)),
        (34, f"{generate_text(34, 100)} {ITEM}"),
    ]
    duplicate_passage_row = (40, f"{PASSAGE} {generate_text(40, 100)}")
    _documents(
        spark, [*clean_rows, *rejected_rows, duplicate_passage_row]
    ).write.parquet(f"{folder}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, folder)
    assert_same_rows(
        tokens_df.select("doc_id", load_default_tokenizer(spark).decode("ids")),
        [*clean_rows, (40, generate_text(40, 100))],
    )


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.STAGES[:-1]],
    ids=lambda stage: stage.__name__,
)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, folder, stage):
    docs_df = _documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, PASSAGE)],
    )
    result_df = stage(spark, docs_df, folder)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and rows
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_handles_empty_corpus(spark, folder):
    _documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.STAGES[2:]],
    ids=lambda stage: stage.__name__,
)
def test_stage_handles_invalid_utf8(spark, folder, stage):
    # Deliberately append an incomplete UTF-8 sequence.
    docs_df = _documents(spark, [(1, PASSAGE)]).withColumn(
        "text", F.expr("concat(text, string(X'20C3'))")
    )
    assert len(stage(spark, docs_df, folder).select(F.hash("*")).collect()) == 1
