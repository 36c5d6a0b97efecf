"""Tests for rule mining on synthetic URLs against a brute-force count of token combinations."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from keyfold.llm import jobs, jobs_sql
from keyfold.llm.urls import (
    ALLOW,
    BLOCK,
    ListedRule,
    MiningConfig,
    classify_urls,
    mine_rules,
    url_tokens,
)
from keyfold.session import create_small_df
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan

SCHEMA = "url string, bad boolean"


def _generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled bad if they contain "lotto" or both "free" and "pills"."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["free", "town", "lotto", "news", "wiki"])
        page = rng.choice(["pills", "maps", "help"])
        url = f"https://{rng.choice(['www', 'm'])}.{host}.example/{page}/{i}{rng.choice(['', '?ref=1'])}"
        rows.append((url, host == "lotto" or (host, page) == ("free", "pills")))
    return rows


@pytest.fixture(scope="module")
def mined(spark):
    return mine_rules(create_small_df(spark, _generate_labelled_urls(0, 600), SCHEMA))


def _mine_rules_by_brute_force(labelled_df) -> dict:
    labels_by_itemset = defaultdict(list)
    for tokens, is_bad in labelled_df.select(url_tokens("url"), "bad").collect():
        for itemset in (
            subset for size in (1, 2, 3) for subset in combinations(tokens, size)
        ):
            labels_by_itemset[frozenset(itemset)].append(is_bad)
    candidates = {
        itemset: labels
        for itemset, labels in labels_by_itemset.items()
        if sum(labels) >= 5 and sum(labels) / len(labels) >= 0.9
    }
    return {
        itemset: (sum(labels), sum(labels) / len(labels))
        for itemset, labels in candidates.items()
        if not any(x < itemset for x in candidates)
    }


def _collect_rules_by_tokens(rules) -> dict:
    return {
        frozenset(row.tokens): (row.support, row.confidence) for row in rules.collect()
    }


def test_mined_rules_are_minimal_high_confidence_itemsets(spark, mined):
    expected = _mine_rules_by_brute_force(
        create_small_df(spark, _generate_labelled_urls(0, 600), SCHEMA)
    )
    assert _collect_rules_by_tokens(mined) == expected
    assert len(expected) == 2


def test_finds_all_rules_when_urls_span_multiple_baskets(spark, either_size):
    rng = random.Random(3)
    words = [*"abcdefghijklmnopqrstuvw", "x/y/z"]
    paths = [rng.sample(words, rng.randint(1, 18)) for _ in range(150)]
    rows = [
        (f"http://a.example/{'/'.join(path)}/{i}", rng.random() < 0.5)
        for i, path in enumerate(paths)
    ]
    labelled_df = create_small_df(spark, rows, SCHEMA)
    expected = _mine_rules_by_brute_force(labelled_df)
    assert any(len(tokens) == 3 for tokens in expected)
    assert _collect_rules_by_tokens(mine_rules(labelled_df)) == expected


def test_config_rejects_rule_size_above_basket_size():
    with pytest.raises(ValueError, match="basket"):
        MiningConfig(max_rule_tokens=4, basket_tokens=3)


def test_classifies_unseen_urls_correctly(spark, mined, either_size):
    classified = classify_urls(
        create_small_df(spark, _generate_labelled_urls(1, 300), SCHEMA), [], mined
    ).collect()
    assert len(classified) == 300 and all(
        (row.verdict == BLOCK) == row.bad for row in classified
    )


def test_listed_rules_take_precedence_and_edge_case_rows_are_preserved(spark, mined):
    listed_rules = [
        ListedRule(ALLOW, "lotto.example", "/ok"),
        ListedRule(BLOCK, "example", "/ok/again"),
    ]
    expected = [
        ("http://lotto.example/ok/again", "lotto.example/ok", ALLOW),
        *[("http://LOTTO.example/", None, BLOCK)] * 2,
        (f"http://free.example/{generate_text(1, 20_000)}/pills", None, BLOCK),
        ("lotto.example", None, ALLOW),
        ("", None, ALLOW),
        (None, None, ALLOW),
    ]
    pages = create_small_df(spark, [row[:1] for row in expected], "url string")
    pages = pages.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit(1)))
    classified_df = classify_urls(pages, listed_rules, mined)
    assert_same_rows(
        classified_df.select("url", "rule", "verdict", "token"),
        [(*row, 1) for row in expected],
    )
    assert classify_urls(pages.limit(0), listed_rules, mined).collect() == []


def test_long_urls_with_shared_tokens_avoid_combinatorial_explosion(spark):
    labelled_df = create_small_df(
        spark,
        [(f"http://a.example/{generate_text(1, 300)}/{i}", True) for i in range(20)],
        SCHEMA,
    )
    [tokens] = labelled_df.select(url_tokens("url")).first()
    assert _collect_rules_by_tokens(mine_rules(labelled_df)) == {
        frozenset([token]): (20, 1.0) for token in tokens
    }


def test_finds_all_equivalent_token_pairs_despite_boilerplate(spark):
    labels_by_query = {
        "free/cheap-pills": True,
        "free/maps": False,
        "town/cheap-pills": False,
    }
    rows = [
        (f"http://a.example/{generate_text(1, 300)}/{i}?{query}", is_bad)
        for query, is_bad in labels_by_query.items()
        for i in range(8)
    ]
    expected = {
        frozenset(["query:free", f"query:{word}"]): (8, 1.0)
        for word in ("cheap", "pills")
    }
    assert (
        _collect_rules_by_tokens(mine_rules(create_small_df(spark, rows, SCHEMA)))
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("http://a.example/", None), (None, True)],
        [("http://a.example/", True)] * 9,
    ],
)
def test_too_few_distinct_labelled_urls_yield_no_rules(spark, rows):
    assert mine_rules(create_small_df(spark, rows, SCHEMA)).collect() == []


def test_job_matches_sql_on_listed_rules_without_python_udfs(spark, any_dir):
    classified_df = jobs.url_verdicts(spark, any_dir)
    assert_matches_sql(
        classified_df.select("page_id", "host", "path", "rule"),
        jobs_sql.LISTED_URL_RULES_SQL,
        any_dir,
    )
    verdicts = {rule.name: rule.verdict for rule in jobs.URL_RULES}
    assert all(
        row.verdict == verdicts.get(row.rule, BLOCK if row.mined_rule else ALLOW)
        for row in classified_df.collect()
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(classified_df)
    )
