"""Near-duplicate detection with a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018) on word n-grams.

1. Deduplicate documents with identical shingle sets into one node, regardless of the number of copies.
2. In each of several runs, recursively bucket the nodes by a shingle sampled from each node's set. The current path
   determines the sampling order, so similar sets tend to share a bucket. Small buckets stop splitting early.
3. A bucket that stays large contains a cluster of near duplicates. Link its core through one pivot and remove it.
4. Compare short sketches by brute force within each final bucket, tiling buckets that are still large. Emit
   candidate groups rather than candidate pairs.
5. Assign each node to the tile of its largest candidate group. When two tiles share a candidate group, compare their
   texts exactly in one cell. Each pair belongs to a single cell, so cells can emit link counts and a spanning forest.

A core needs one comparison per member. Only cluster members outside the core are compared pairwise, and that work is
distributed evenly across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.batches import iter_sorted_groups, slice_text_batches
from keyfold.llm.cores import find_cores
from keyfold.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    CheckpointManager,
    document_key,
    in_steps,
    pack_columns,
    unpack_columns,
)
from keyfold.llm.shingles import (
    SIGNATURE_SIZE,
    count_pairwise_matches,
    jaccard_matrix,
    find_connected_clusters,
    shingle_sets,
    minhash_signature,
)
from keyfold.operators.components import connected_components
from keyfold.operators.joins import enrich_by_foreign_key, bloom_prefilter
from keyfold.operators.rows import union_all

SPLITS_PER_PASS = 2


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the similarity join.

    ``recall`` is the minimum probability of finding a pair that is exactly at the ``threshold`` and goes through
    all ``passes``; other matching pairs have higher recall. A tile holds about ``tile_sets`` sets or ``tile_shingles``
    shingles. These two limits bound per-task memory without dropping any data.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    passes: int = 3
    tile_sets: int = 256
    tile_shingles: int = 1 << 18

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature positions for two sets at the threshold."""
        n, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def least_agreement(self) -> int:
        """Return the minimum match count for the sketch filter, which gets 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), 0.01 * (1 - self.recall))
        )

    def runs(self) -> int:
        """Return the number of bucketing runs needed to reach the target recall."""
        match_probs = self._agreement_odds()[1:]
        miss_probs = 1 - (np.arange(1, SIGNATURE_SIZE + 1) / SIGNATURE_SIZE) ** (
            SPLITS_PER_PASS * self.passes
        )
        return next(
            n_runs
            for n_runs in count(1)
            if match_probs @ miss_probs**n_runs <= 0.99 * (1 - self.recall)
        )


def cluster_near_duplicates(
    docs: DataFrame, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the threshold, with no false
    positives. A cluster is a connected component of those links, and its ``class_id`` is its smallest document id.
    ``n_links`` counts the other rows linked to a row, including exact copies and duplicate rows.

    Words are split on ASCII whitespace and compared without normalization. A text shorter than one shingle matches
    only texts with the same words, and null and empty texts form one cluster. A null id is treated as the maximum
    long value. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    clusters = _cluster_documents(docs, join, core_radius=(1 - join.threshold) / 2)
    return clusters.select(
        "doc_id", F.col("head.doc").alias("class_id"), "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, with all its columns. See ``cluster_near_duplicates``."""
    canonical_keys = (
        _cluster_documents(docs, join, core_radius=1 - join.threshold)
        .select("head.*")
        .distinct()
    )
    canonical_docs = pack_columns(docs, **document_key()).join(
        canonical_keys, DOCUMENT_KEY_COLUMNS, "left_semi"
    )
    return unpack_columns(canonical_docs.dropDuplicates(DOCUMENT_KEY_COLUMNS))


def _cluster_documents(
    docs: DataFrame, join: ChosenPathConfig, core_radius: float
) -> DataFrame:
    """Assign each document to its near-duplicate cluster.

    Clusters are correct for any ``core_radius`` up to ``1 - threshold``; link counts are correct up to half of that.
    """
    texts = docs.select("doc_id", "text").withColumns(document_key())
    with in_steps(docs.sparkSession) as steps:
        signatures = steps.temporary(_compute_signatures(texts, join), "signatures")
        nodes = steps.temporary(_deduplicate_shingle_sets(signatures, join), "sets")
        edges = steps.temporary(
            _build_edges(nodes, texts, join, core_radius, steps), "links"
        )
        clusters = steps.temporary(
            _cluster_shingle_sets(edges, nodes, steps), "set-classes"
        )
        members = enrich_by_foreign_key(
            signatures.select("doc_id", "digest"),
            clusters,
            ["digest"],
            spread_by="doc_id",
        )
        return steps.lasting(members.drop("digest"), "classes")


def _compute_signatures(texts: DataFrame, join: ChosenPathConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = list(shingle_sets(batch["text"], join.shingle_words))
            signatures = [
                minhash_signature(shingles).view(np.int32) for shingles in sets
            ]
            columns = {
                "digest": [
                    blake2b(shingles, digest_size=16).digest() for shingles in sets
                ],
                "size": [len(shingles) for shingles in sets],
                "signature": signatures,
                "sketch": [
                    signature.astype(np.uint8).tobytes() for signature in signatures
                ],
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *DOCUMENT_KEY_COLUMNS)}
                | columns
            )

    schema = "doc_id long, doc long, variant int, digest binary, size long, signature array<int>, sketch binary"
    return texts.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        hash_batches, schema
    )


def _deduplicate_shingle_sets(
    signatures: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    """Return one node per distinct shingle set. ``load`` is the tile capacity that the node uses."""
    distinct_sets = signatures.groupBy("digest").agg(
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first"),
        F.count("*").alias("copies"),
        F.greatest(F.max("size"), F.lit(join.tile_shingles // join.tile_sets)).alias(
            "load"
        ),
        F.first("signature").alias("signature"),
        F.first("sketch").alias("sketch"),
    )
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


def _build_edges(
    nodes: DataFrame,
    texts: DataFrame,
    join: ChosenPathConfig,
    core_radius: float,
    steps: CheckpointManager,
) -> DataFrame:
    """Build ``node``-to-``hub`` edges that span each cluster.

    Summing ``partners`` for a node gives its number of links to documents with other shingle sets.
    """
    buckets = _assign_final_buckets(nodes, join, steps)
    with_texts = partial(_join_texts, nodes=nodes, texts=texts, steps=steps)
    core_edges, tile_pairs = [], []
    if not buckets.filter("tiles > 1").isEmpty():
        cores = find_cores(
            buckets,
            with_texts,
            steps,
            radius=core_radius,
            threshold=join.threshold,
            shingle_words=join.shingle_words,
            tile_shingles=join.tile_shingles,
        )
        core_edges = [cores.members]
        tile_pairs = [cores.meetings]
        non_core = buckets.join(cores.members, "node", "left_anti")
        resized = _filter_shared_buckets(
            non_core.filter("tiles > 1")
            .join(nodes, "node")
            .select("path", "node", "load"),
            join,
            steps,
        )
        buckets = non_core.filter("tiles = 1").unionByName(resized)
    tile_pairs.append(_assign_tile_pairs(_find_candidate_groups(buckets, nodes, join)))
    return union_all(
        [*core_edges, _exact_links(with_texts(union_all(tile_pairs)), join)]
    )


def _join_texts(
    rows: DataFrame, nodes: DataFrame, texts: DataFrame, steps: CheckpointManager
) -> DataFrame:
    """Join each row to its node's text.

    Most documents have no candidate match, so a Bloom filter drops their texts before the shuffle.
    """
    candidates = steps.temporary(
        rows.join(nodes.select("node", "copies", "load", "first.*"), "node"), "wanted"
    )
    filtered_texts = bloom_prefilter(
        texts.select(*DOCUMENT_KEY_COLUMNS, "text"), candidates, DOCUMENT_KEY_COLUMNS
    )
    return (
        candidates.join(filtered_texts, DOCUMENT_KEY_COLUMNS)
        .dropDuplicates([*DOCUMENT_KEY_COLUMNS, *rows.columns])
        .drop(*DOCUMENT_KEY_COLUMNS)
    )


def _extend_path(path: Column) -> Column:
    for _ in range(SPLITS_PER_PASS):
        path = F.xxhash64(
            path, F.col("signature")[F.pmod(path, F.lit(SIGNATURE_SIZE)).cast("int")]
        )
    return path


def _assign_final_buckets(
    nodes: DataFrame, join: ChosenPathConfig, steps: CheckpointManager
) -> DataFrame:
    """Return the ``path`` and number of ``tiles`` of every final bucket that a ``node`` shares with other nodes."""
    signatures = nodes.select("node", "load", "signature")
    to_split = signatures.withColumn(
        "path",
        F.explode(F.array(*(F.xxhash64(F.lit(run)) for run in range(join.runs())))),
    )
    final_buckets = []
    for passes_left in reversed(range(join.passes)):
        buckets = _filter_shared_buckets(
            to_split.select(_extend_path(F.col("path")).alias("path"), "node", "load"),
            join,
            steps,
        )
        large_buckets = buckets.filter("tiles > 1")
        if not passes_left or large_buckets.isEmpty():
            break
        final_buckets.append(buckets.filter("tiles = 1"))
        to_split = large_buckets.join(
            bloom_prefilter(signatures, large_buckets, ["node"]), "node"
        )
    return union_all([*final_buckets, buckets])


def _filter_shared_buckets(
    members: DataFrame, join: ChosenPathConfig, steps: CheckpointManager
) -> DataFrame:
    sizes = members.groupBy("path").agg(
        F.count("*").alias("sets"), F.sum("load").alias("load")
    )
    shared = sizes.filter("sets > 1").select(
        "path", F.ceil(F.col("load") / join.tile_shingles).alias("tiles")
    )
    # Materialize so that both join sides are read from tables, which lets Spark split skewed partitions.
    shared = steps.temporary(shared, "sizes")
    return steps.temporary(
        bloom_prefilter(members.drop("load"), shared, ["path"]).join(shared, "path"),
        "buckets",
    )


def _partition_by_tile_pair(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Repartition and sort by ``cell``, a hash of ``group_cols`` and the unordered (``tile``, ``other``) pair."""
    cell = F.xxhash64(
        *group_cols, F.least("tile", "other"), F.greatest("tile", "other")
    )
    return (
        rows.withColumn("cell", cell)
        .drop(*group_cols, "other")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def _find_candidate_groups(
    buckets: DataFrame, nodes: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    tiled = buckets.join(nodes, "node").selectExpr(
        "path",
        "node",
        "sketch",
        "pmod(xxhash64(node), tiles) AS tile",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    sketch_filter = partial(_screen, least_agreement=join.least_agreement())
    return (
        _partition_by_tile_pair(tiled, "path")
        .mapInArrow(sketch_filter, "members array<long>")
        .distinct()
    )


def _screen(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    def iter_candidate_groups() -> Iterator[np.ndarray]:
        for cell in iter_sorted_groups(batches, "cell"):
            sketches = np.frombuffer(
                b"".join(cell["sketch"].to_pylist()), np.uint8
            ).reshape(len(cell), -1)
            is_candidate = count_pairwise_matches(sketches) >= least_agreement
            np.fill_diagonal(is_candidate, False)
            yield from (
                np.sort(cell["node"].to_numpy()[indices])
                for indices in find_connected_clusters(is_candidate)
            )

    for chunk in batched(iter_candidate_groups(), 1024):
        yield pa.record_batch({"members": list(chunk)})


def _assign_tile_pairs(groups: DataFrame) -> DataFrame:
    """Set each node's ``tile`` to its largest candidate group, and ``others`` to the tiles of all nodes in its groups."""
    members = groups.selectExpr(
        "xxhash64(members) AS crowd",
        "size(members) AS size",
        "explode(members) AS node",
    )
    tiled = members.withColumn(
        "tile",
        F.max(F.struct("size", "crowd")).over(Window.partitionBy("node"))["crowd"],
    )
    paired = tiled.withColumn(
        "others", F.collect_set("tile").over(Window.partitionBy("crowd"))
    )
    other_tiles = F.array_distinct(F.flatten(F.collect_set("others")))
    return paired.groupBy("node").agg(
        F.max("tile").alias("tile"), other_tiles.alias("others")
    )


def _exact_links(meetings: DataFrame, join: ChosenPathConfig) -> DataFrame:
    exploded = meetings.select(
        "node", "copies", "text", "tile", F.explode("others").alias("other")
    )
    cells = _partition_by_tile_pair(
        exploded.withColumn("across", F.col("tile") != F.col("other"))
    )
    return cells.mapInArrow(
        partial(_verify_candidates, join=join), "node long, hub long, partners long"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], join: ChosenPathConfig
) -> Iterator[pa.RecordBatch]:
    def iter_spanning_edges() -> Iterator[np.ndarray]:
        for cell in iter_sorted_groups(batches, "cell"):
            node_ids, copies, tile_ids = (
                cell[name].to_numpy() for name in ("node", "copies", "tile")
            )
            adjacency = (
                jaccard_matrix(list(shingle_sets(cell["text"], join.shingle_words)))
                >= join.threshold
            )
            if cell["across"][0].as_py():
                adjacency &= tile_ids[:, None] != tile_ids
            degrees = adjacency @ copies
            for indices in find_connected_clusters(adjacency):
                yield np.stack(
                    [
                        node_ids[indices],
                        np.full(len(indices), node_ids[indices].min()),
                        degrees[indices],
                    ]
                )

    for chunk in batched(iter_spanning_edges(), 1024):
        yield pa.record_batch(
            list(np.concatenate(chunk, axis=1)), names=["node", "hub", "partners"]
        )


def _cluster_shingle_sets(
    edges: DataFrame, nodes: DataFrame, steps: CheckpointManager
) -> DataFrame:
    components = connected_components(edges.selectExpr("node AS a", "hub AS b"))
    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    joined = nodes.join(components, "node", "left").join(degrees, "node", "left")
    n_links_expr = "copies - 1 + coalesce(partners, 0) AS n_links"
    sets = steps.temporary(
        joined.selectExpr("digest", "first", "copies", "component", n_links_expr),
        "placed-sets",
    )
    by_component = sets.filter("component IS NOT NULL").groupBy("component")
    clusters = by_component.agg(
        F.min("first").alias("head"), F.sum("copies").alias("class_size")
    )
    return enrich_by_foreign_key(
        sets, clusters, ["component"], spread_by="digest"
    ).selectExpr(
        "digest",
        "coalesce(head, first) AS head",
        "coalesce(class_size, copies) AS class_size",
        "n_links",
    )
