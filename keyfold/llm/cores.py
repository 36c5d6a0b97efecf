"""Link large clusters of near-duplicates without all-pairs comparison.

Splitting buckets cannot separate near-duplicates, so bucket size is unbounded. Instead, each shingle set is compared
with one central set, its pivot, and the sets close to a pivot form its core. Jaccard distance satisfies the triangle
inequality, so sets far from the pivot cannot match any core member and are pruned. Only sets at an intermediate
distance, called visitors, are compared with the members.
"""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.frames import CheckpointManager, null_to_empty
from keyfold.llm.shingles import paired_jaccard_similarities
from keyfold.operators.joins import enrich_by_foreign_key

# Floating-point tolerance that keeps both radius checks conservative.
_MARGIN = 1e-9


class Cores(NamedTuple):
    """Core membership and the remaining member-visitor comparisons.

    ``members`` maps each core ``node`` to its pivot (``hub``) and the number of other rows in the core (``partners``).
    ``meetings`` assigns each node still to be compared a ``tile`` and lists the tiles to compare it with (``others``).
    """

    members: DataFrame
    meetings: DataFrame


def find_cores(
    buckets_df: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    steps: CheckpointManager,
    *,
    radius: float,
    threshold: float,
    shingle_words: int,
    tile_shingles: int,
) -> Cores:
    """Group the nodes of buckets with multiple ``tiles`` into cores, each within ``radius`` of its pivot.

    With a radius of at most ``1 - threshold`` every member matches the pivot, and with half that all members also match
    each other. A node belongs to at most one core. ``with_texts`` adds each node's ``text``, ``copies`` and ``load``.
    """
    assignments_df = steps.temporary(
        _select_pivots(buckets_df.filter("tiles > 1"), steps), "pivots"
    )
    nearby_df = steps.temporary(
        with_texts(_collect_nearby_pivots(buckets_df, assignments_df, steps)),
        "clustered-texts",
    )
    distances_df = _compute_pivot_distances(
        nearby_df, assignments_df, shingle_words
    ).join(assignments_df.toDF("node", "choice"), "node", "left")

    is_member = (F.col("pivot") == F.col("choice")) & (
        F.col("distance") < radius - _MARGIN
    )
    membership_df = distances_df.withColumn(
        "home",
        F.max(F.when(is_member, F.col("pivot"))).over(Window.partitionBy("node")),
    )
    candidates_df = membership_df.filter(
        F.col("distance") < radius + 1 - threshold + _MARGIN
    )
    # Compare each pair of cores in one direction only to avoid double counting.
    roles_df = candidates_df.filter("home IS NULL OR home >= pivot")
    roles_df = steps.temporary(
        roles_df.selectExpr(
            "node", "pivot", "copies", "load", "home <=> pivot AS member"
        ),
        "roles",
    )

    core_sizes_df = roles_df.groupBy("pivot").agg(
        F.expr("sum(copies) FILTER (WHERE member) AS core_copies"),
        F.expr(
            f"ceil(sum(load) FILTER (WHERE member) / {tile_shingles}) AS member_tiles"
        ),
        F.expr(
            f"ceil(sum(load) FILTER (WHERE NOT member) / {tile_shingles}) AS visitor_tiles"
        ),
    )
    nodes_df = enrich_by_foreign_key(
        roles_df,
        steps.temporary(core_sizes_df, "core-sizes"),
        ["pivot"],
        spread_by="node",
    )
    members_df = nodes_df.filter("member").selectExpr(
        "node", "pivot AS hub", "core_copies - copies AS partners"
    )
    return Cores(members_df, _assign_tile_pairs(nodes_df))


def _select_pivots(large_buckets_df: DataFrame, steps: CheckpointManager) -> DataFrame:
    """Select each node's pivot: the node in its buckets with the highest centrality (total size of its own buckets)."""
    centrality_df = large_buckets_df.withColumn(
        "centrality", F.sum("tiles").over(Window.partitionBy("node"))
    )
    centres_df = centrality_df.groupBy("path").agg(
        F.max(F.struct("centrality", "node")).alias("best")
    )
    candidates_df = enrich_by_foreign_key(
        large_buckets_df,
        steps.temporary(centres_df, "centres"),
        ["path"],
        spread_by="node",
    )
    return candidates_df.groupBy("node").agg(F.max("best")["node"].alias("pivot"))


def _collect_nearby_pivots(
    buckets_df: DataFrame, assignments_df: DataFrame, steps: CheckpointManager
) -> DataFrame:
    """For each node, collect the distinct ``pivots`` assigned to any node in its buckets."""
    bucket_pivots_df = (
        buckets_df.join(assignments_df, "node")
        .groupBy("path")
        .agg(F.collect_set("pivot").alias("pivots"))
    )
    joined_df = enrich_by_foreign_key(
        buckets_df,
        steps.temporary(bucket_pivots_df, "present"),
        ["path"],
        spread_by="node",
        how="inner",
    )
    return joined_df.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_set("pivots"))).alias("pivots")
    )


def _compute_pivot_distances(
    nearby_df: DataFrame, assignments_df: DataFrame, shingle_words: int
) -> DataFrame:
    @F.arrow_udf("double")
    def jaccard_distance(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        return pa.array(
            1 - paired_jaccard_similarities(texts, pivot_texts, shingle_words)
        )

    pivots_df = nearby_df.selectExpr("node AS pivot", "text AS pivot_text").join(
        assignments_df.select("pivot").distinct(), "pivot"
    )
    pairs_df = enrich_by_foreign_key(
        nearby_df.withColumn("pivot", F.explode("pivots")),
        pivots_df,
        ["pivot"],
        spread_by="node",
    )
    return pairs_df.select(
        "node",
        "pivot",
        "copies",
        "load",
        jaccard_distance("text", null_to_empty("pivot_text")).alias("distance"),
    )


def _assign_tile_pairs(nodes_df: DataFrame) -> DataFrame:
    """Assign nodes to tiles, pairing each member tile of a core with each of its visitor tiles."""
    own_tiles = "if(member, member_tiles, visitor_tiles)"
    other_tiles = "if(member, visitor_tiles, member_tiles)"
    return nodes_df.filter("member_tiles > 0 AND visitor_tiles > 0").selectExpr(
        "node",
        f"xxhash64(pivot, member, pmod(xxhash64(node), {own_tiles})) AS tile",
        f"transform(sequence(0L, {other_tiles} - 1), number -> xxhash64(pivot, NOT member, number)) AS others",
    )
