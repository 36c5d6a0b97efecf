"""Connected components using randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a leader: the node with the smallest hash among itself and its neighbours. This
shrinks the graph by a constant factor, so the number of iterations is logarithmic in the graph's size, regardless
of its diameter. Each iteration is written to the shared checkpoint directory to truncate lineage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.joins import enrich_by_foreign_key
from keyfold.operators.rows import drop_null_keys
from keyfold.operators.sizes import materialize_if_large
from keyfold.session import materialize


def group_linked_members(df: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Group members that are connected, directly or transitively, by shared ``link_col`` values.

    Returns one row per member, with ``group_id`` (the smallest member of its group) and ``group_size``.

    Each shared link is represented by a single hub node, its smallest member. Only members with multiple links
    create edges between hubs, so a link with many members does not by itself add edges.
    """
    members = drop_null_keys(df, member_col)
    member_links = (
        drop_null_keys(members, link_col).select(member_col, link_col).distinct()
    )
    hubs = (
        member_links.groupBy(link_col)
        .agg(F.min(member_col).alias("hub"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    member_hubs = materialize(
        enrich_by_foreign_key(
            member_links, hubs, [link_col], member_col, "inner"
        ).select(member_col, "hub"),
        "spokes",
    )
    min_hubs = materialize_if_large(
        member_hubs.groupBy(member_col).agg(F.min("hub").alias("node")), "homes"
    )
    edges = enrich_by_foreign_key(
        member_hubs, min_hubs, [member_col], "hub", "inner"
    ).selectExpr("hub AS a", "node AS b")

    member_components = enrich_by_foreign_key(
        min_hubs, connected_components(edges), ["node"], spread_by=member_col
    )
    labels = member_components.select(
        member_col, F.coalesce("component", "node").alias("component")
    )
    groups = labels.groupBy("component").agg(
        F.min(member_col).alias("group_id"), F.count("*").alias("group_size")
    )
    member_groups = enrich_by_foreign_key(
        labels, materialize(groups, "groups"), ["component"], spread_by=member_col
    )
    return (
        members.select(member_col)
        .distinct()
        .join(member_groups, member_col, "left")
        .select(
            member_col,
            F.coalesce("group_id", member_col).alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in edges (``a``, ``b``) with a representative of its ``component``, ignoring self-loops."""
    edges = _normalize_edges(edges)
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(_choose_leaders(edges, number=len(leader_mappings)))
        edges = _normalize_edges(_contract_edges(edges, leader_mappings[-1]))

    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined = enrich_by_foreign_key(
            leaders, leader_labels, ["leader"], spread_by="node"
        )
        labels = materialize(
            joined.select("node", F.coalesce("component", "leader").alias("component")),
            "components",
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct(), "edges")


def _choose_leaders(edges: DataFrame, number: int) -> DataFrame:
    """Choose each node's leader for iteration ``number``.

    Even iterations rank nodes by value instead of hash, which contracts a star centred on its smallest node at once.
    """

    def build_sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(number), endpoint) if number % 2 else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("leader"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader")),
        "leaders",
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leaders."""
    contracted = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_leaders = leaders.toDF(endpoint, f"{endpoint}_leader")
        contracted = enrich_by_foreign_key(
            contracted,
            endpoint_leaders,
            [endpoint],
            other_endpoint,
            "inner",
            skewed_like=edges,
        )
    return contracted.selectExpr("a_leader AS a", "b_leader AS b")
