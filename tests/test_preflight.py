"""Tests that preflight validation detects each error type without reading or writing data."""

from dataclasses import replace

import pytest

from keyfold import Division, Domain, Index, Serving, SqlQuery
from keyfold.errors import PreflightError
from keyfold.jobs.common import EXTRACT_RUN, SHOP
from keyfold.plans.preflight import inspect_division, preflight

PEOPLE_DOMAIN = Domain(
    SqlQuery("SELECT id, name, :loaded_at AS _loaded_at FROM {raw}"),
    "id int, name string, _loaded_at timestamp_ntz",
)
CITIES_DOMAIN = Domain(
    SqlQuery("SELECT id, city AS name FROM {raw}"), "id int, name string"
)
JOIN_CLAUSE = "FROM {people} p LEFT JOIN {cities} c ON p.id = c.id"


@pytest.fixture
def findings(spark):
    def get_findings(
        cities: Domain = CITIES_DOMAIN,
        lookup: str = f"SELECT p.id, p.name, c.name AS city {JOIN_CLAUSE}",
        **kwargs,
    ) -> list:
        domains = {"people": PEOPLE_DOMAIN, "cities": cities}
        division = Division(
            "people", "id", ["raw"], domains, "people", SqlQuery(lookup), **kwargs
        )
        raw_df = spark.sql("SELECT 1 AS id, 'a' AS name, 'b' AS city")
        results = inspect_division(division, {"raw": raw_df}, EXTRACT_RUN)
        return [
            (finding.check, finding.domain, *finding.columns) for finding in results
        ]

    return get_findings


@pytest.mark.parametrize("name", SHOP.divisions)
def test_builtin_divisions_pass_without_triggering_spark_jobs(spark, sources, name):
    sc = spark.sparkContext
    sc.setJobGroup(f"preflight-{name}", "")
    try:
        preflight(SHOP.division(name), sources, EXTRACT_RUN)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(f"preflight-{name}") == []


def test_missing_source_column_fails_preflight(sources):
    drifted_sources = sources | {
        "raw_order_items": sources["raw_order_items"].drop("quantity")
    }
    with pytest.raises(
        PreflightError, match="dry_run check failed for order_items.*quantity"
    ):
        preflight(SHOP.division("orders"), drifted_sources, EXTRACT_RUN)


def test_domain_requires_valid_schema(findings):
    assert findings(replace(CITIES_DOMAIN, schema=None)) == [("contract", "cities")]
    assert findings(replace(CITIES_DOMAIN, schema="id whole number")) == [
        ("contract", "cities")
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("SELECT city AS name, id FROM {raw}", []),
        ("SELECT CAST(id AS BIGINT) AS id, name FROM {raw}", []),
        ("SELECT id, town AS name FROM {raw}", [("dry_run", "cities")]),
        ("SELECT id, name FROM {absent}", [("dry_run", "cities")]),
        ("SELECT id, name FROM {raw", [("dry_run", "cities")]),
        ("SELECT id, name FORM {raw}", [("dry_run", "cities")]),
        ("SELECT array(id) AS id, name FROM {raw}", [("dry_run", "cities")]),
        ("SELECT id, city FROM {raw}", [("drift", "cities", "city", "name")]),
        ("SELECT id, name, city AS name FROM {raw}", [("drift", "cities", "name")]),
    ],
)
def test_domain_query_validation(findings, query, expected):
    assert findings(replace(CITIES_DOMAIN, query=SqlQuery(query))) == expected


@pytest.mark.parametrize(
    ("lookup", "expected"),
    [
        (f"SELECT p.*, upper(c.name) AS city {JOIN_CLAUSE}", []),
        (f"SELECT p.id, p.name {JOIN_CLAUSE} WHERE c.name <> 'nowhere'", []),
        (
            f"SELECT p.id, p.name /* c.name */ {JOIN_CLAUSE}",
            [("coverage", "cities", "name")],
        ),
        ("SELECT * FROM {people}", [("coverage", "cities", "id", "name")]),
        (f"SELECT p.id, c.country {JOIN_CLAUSE}", [("dry_run", None)]),
        (f"SELECT p.name, c.name AS city {JOIN_CLAUSE}", [("dry_run", None)]),
    ],
)
def test_lookup_query_validation(findings, lookup, expected):
    assert findings(lookup=lookup) == expected


def test_serving_config_must_reference_lookup_columns(findings):
    assert findings(serving=Serving(indexes=[Index(["country"])])) == [
        ("dry_run", None)
    ]
