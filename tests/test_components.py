"""Tests for connected components against a brute-force set-merging reference."""

import random

from keyfold.operators.components import connected_components, group_linked_members
from keyfold.session import create_small_df
from tests.support import assert_same_rows

SCHEMA = "member string, link string"


def _find_components_by_brute_force(edges: list[tuple]) -> list[tuple]:
    components = [{member} for member in {member for member, _ in edges} - {None}]
    for link in {link for _, link in edges} - {None}:
        members = {member for member, edge_link in edges if edge_link == link}
        merged = set().union(
            *(component for component in components if component & members)
        )
        components = [
            component for component in components if not component & members
        ] + [merged]
    return [
        (member, min(component), len(component))
        for component in components
        for member in component
    ]


def _generate_edges() -> list[tuple]:
    rng = random.Random(3)
    members = [f"m{i}" for i in rng.sample(range(1000), 520)]
    chain_edges = [
        (members[i + offset], f"chain{i}") for i in range(299) for offset in (0, 1)
    ]
    hub_edges = [(member, "shared") for member in members[300:420]] * 2
    random_edges = [
        (rng.choice(members[420:]), f"tangle{rng.randrange(70)}") for _ in range(130)
    ]
    return [
        *chain_edges,
        *hub_edges,
        *random_edges,
        ("", "shared"),
        (None, "shared"),
        (None, "chain1"),
        ("x", None),
        ("y", None),
    ]


def test_groups_long_chains_hubs_and_isolated_nodes(spark):
    components = group_linked_members(
        create_small_df(spark, _generate_edges(), SCHEMA), "member", "link"
    )
    assert_same_rows(components, _find_components_by_brute_force(_generate_edges()))


def test_contraction_with_salted_joins(spark, as_if_large):
    components = group_linked_members(
        create_small_df(spark, _generate_edges(), SCHEMA), "member", "link"
    )
    assert_same_rows(components, _find_components_by_brute_force(_generate_edges()))


def test_star_components_are_labelled_by_min_node_id(spark):
    edges = spark.range(300).selectExpr("id AS a", "id % 3 AS b")
    assert_same_rows(
        connected_components(edges), [(node, node % 3) for node in range(300)]
    )


def test_unlinked_members_form_singleton_components(spark):
    df = create_small_df(spark, [("a", "own"), ("b", None)], SCHEMA)
    assert_same_rows(
        group_linked_members(df, "member", "link"), [("a", "a", 1), ("b", "b", 1)]
    )
