"""Test the containment join against a brute-force comparison of every text block with every license template."""

import random
import re
import textwrap

import pytest

from keyfold.llm import jobs, jobs_sql
from keyfold.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan

LICENSE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "Under the GNU Lesser General Public License, version 2.1": "lgpl-2",
    "See the GNU General Public License.": "gpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY 4.0.": "cc-by",
    "// SPDX-License-Identifier: MIT": "mit",
    "All rights reserved.\nsome text\nLicensed under the Apache License, Version 2.0": "all-rights-reserved,apache-2",
    "under the\nMIT license": "mit",
    "The general public\nmay apply for a license": "",
}


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)

    def generate_words(max_words: int) -> str:
        return " ".join(
            f"w{int(rng.paretovariate(0.5)) % 30}"
            for _ in range(rng.randint(1, max_words))
        )

    templates = [(f"t{template_id}", generate_words(20)) for template_id in range(25)]
    texts = ["\n".join(generate_words(60) for _ in range(5)) for _ in range(60)]
    containment_scores = [
        (
            doc_id,
            block_index,
            template_id,
            len(set(template_text.split()) & set(line.split()))
            / len(set(template_text.split())),
        )
        for doc_id, text in enumerate(texts)
        for block_index, line in enumerate(text.split("\n"))
        for template_id, (_, template_text) in enumerate(templates)
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(texts)),
        templates,
        threshold=threshold,
        block_separator="\n",
    )
    expected = [match for match in containment_scores if match[-1] >= threshold]
    assert 0 < len(expected) < len(containment_scores)
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "inline(matches)").drop("label"), expected
    )


def test_selects_best_match_among_related_licenses(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(LICENSE_NOTICES))
    ).orderBy("doc_id")
    assert [row.labels for row in scanned_df.collect()] == list(
        LICENSE_NOTICES.values()
    )


@pytest.mark.parametrize("mark, line_end", [("", "\n"), (" * ", "\n"), ("# ", "\r\n")])
def test_detects_notices_regardless_of_line_wrapping(spark, mark, line_end):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "lgpl-3": "under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    }
    cases = [
        (label, width) for label in notices for width in (24, 40, 72, 110, 120, 132)
    ]
    wrapped_notices = [textwrap.wrap(notices[label], width) for label, width in cases]
    texts = [
        line_end.join(mark + line for line in ["Release 2", "", *notice_lines])
        for notice_lines in wrapped_notices
    ]
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.labels for row in scanned_df.collect()] == [label for label, _ in cases]


def test_long_notice_labels_are_independent_of_line_width(spark):
    notices = {
        "gpl-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    }
    cases = [(label, width) for label in notices for width in range(20, 251)]
    texts = [textwrap.fill(notices[label], width) for label, width in cases]
    rows = (
        scan_licenses(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (label, width)
        for (label, width), row in zip(cases, rows, strict=True)
        if row.labels != label
    ] == []


def test_does_not_match_across_separate_long_paragraphs(spark):
    filler = "and so on " * 15
    texts = [
        f"All rights {filler}{separator}{filler} reserved"
        for separator in (".\n", '."\n', "?)\r\n", ".**\n", "\n\n")
    ]
    assert {
        row.labels
        for row in scan_licenses(create_documents_df(spark, enumerate(texts))).collect()
    } == {""}


def test_handles_edge_case_rows_and_conflicting_columns(spark, as_if_large):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "All rights reserved"),
        *[(3, "cc by nc")] * 2,
    ]
    scanned_df = scan_licenses(create_documents_df(spark, rows, clashing=True)).select(
        "doc_id", "labels", "score"
    )
    expected_matches = [(None, "all-rights-reserved", 1.0), *[(3, "cc-by-nc", 1.0)] * 2]
    assert_same_rows(
        scanned_df,
        [(doc_id, "", 0.0) for doc_id in range(len(EDGE_CASE_TEXTS))]
        + expected_matches,
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_job_phrases_match_sql_without_python_udfs(spark, any_dir):
    scanned_df = jobs.license_labels(spark, any_dir)
    assert_matches_sql(
        scanned_df.drop("labels", "score"), jobs_sql.LICENSE_PHRASES_SQL, any_dir
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(scanned_df)
    )
