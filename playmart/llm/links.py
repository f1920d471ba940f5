"""Verify candidate pairs from similarity index buckets and cluster them into duplicate classes.

No step produces a row per pair:

1. Exact duplicates are collapsed into a single *node* with a copy count.
2. Nodes that share a bucket are assigned to a common candidate *group*. Most buckets of a
   near-duplicate cluster map to the same group, so each node is shuffled to only a few groups
   regardless of its bucket count.
3. In a large group, the nodes within half the distance threshold of the centre form a *clique*.
   The triangle inequality guarantees they are all linked, so they are counted without comparison.
4. The remaining pairs in a group are compared as a matrix. Large groups are split into blocks, and
   each pair of blocks is a bounded-size *tile* that can be processed by any task.
5. Each clique or tile emits a link count per node, plus one representative edge for the connected
   components step.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.graph import connected_components
from playmart.operators.joins import broadcast_if_small, lookup_join
from playmart.scratch import materialize

BLOCK_ROWS = 1_024
BLOCK_BYTES = 4 << 20

# Safety margin on the clique radius, so floating-point error cannot introduce false links.
ROUNDING_MARGIN = 1e-9

_MATRIX_CELLS = 1 << 22


class Metric(Protocol):
    """Distance metric for comparing payloads. Must satisfy the triangle inequality."""

    def linked(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of the (left, right) index pairs within the distance threshold."""

    def centre(self, payloads: pa.Array) -> bytes:
        """Return a point close to most payloads. The choice affects performance, not results."""

    def near(self, payloads: pa.Array, centre: bytes) -> np.ndarray:
        """Return a mask of the payloads within half the distance threshold of ``centre``."""


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Materialize items and add a unique ``row`` id, a ``node`` id and its count of ``copies``.

    Items with the same ``fingerprint`` share a node, identified by the row id of one of them.
    Each item with a null fingerprint gets its own node.
    """
    # xxhash64 is a bijection on 64-bit integers, so it randomizes the order and keeps ids unique.
    row_id = F.xxhash64(F.monotonically_increasing_id())
    with_row_ids = materialize(items.withColumn("row", row_id), "items")
    duplicates = (
        with_row_ids.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("row").alias("node"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    joined = lookup_join(
        with_row_ids,
        broadcast_if_small(materialize(duplicates, "copies")),
        ["fingerprint"],
    )
    return joined.withColumns(
        {"node": F.coalesce("node", "row"), "copies": F.coalesce("copies", F.lit(1))}
    )


def distinct_nodes(items: DataFrame) -> DataFrame:
    """Return one representative item per node, excluding items with a null fingerprint."""
    return items.filter(
        (F.col("row") == F.col("node")) & F.col("fingerprint").isNotNull()
    )


def build_candidate_groups(bucket_entries: DataFrame) -> DataFrame:
    """Assign ``groups`` to each ``node`` so that nodes sharing a ``bucket`` also share a group.

    A bucket's leader is its minimum node, and its group is the minimum leader across that node's
    buckets. Labels propagate only one hop, so random collisions cannot chain into one huge group.
    """
    leaders = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    node_leaders = (
        lookup_join(bucket_entries, leaders, ["bucket"], "inner")
        .select("node", "leader")
        .distinct()
    )
    node_leaders = materialize(node_leaders, "leaders")
    leader_groups = (
        node_leaders.groupBy("node").agg(F.min("leader")).toDF("leader", "group")
    )
    grouped = lookup_join(node_leaders, leader_groups, ["leader"], "inner").groupBy(
        "node"
    )
    return materialize(grouped.agg(F.collect_set("group").alias("groups")), "groups")


def verify_groups(
    candidates: DataFrame, metric: Metric, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Verify the candidate pairs in each group and return ``node``, ``links`` and ``root``.

    ``candidates`` must have ``node``, ``copies``, ``groups``, ``payload`` and the payload size in
    ``bytes``. Each node gets one row for its clique and one per tile in which it has links.
    """
    candidates = materialize(
        candidates.select("node", "copies", "groups", "payload", "bytes"), "candidates"
    )
    group = F.explode("groups").alias("group")
    cliques = _find_cliques(candidates.select("*", group), metric, block_rows)
    membership = broadcast_if_small(
        cliques.select("node", F.col("root").alias("clique"))
    )
    members = lookup_join(candidates, membership, ["node"]).select("*", group)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, metric)

    tiles = _assign_tiles(members, block_rows).groupBy("group", "left", "right")
    tile_links = materialize(
        tiles.applyInArrow(verify, "node long, links long, root long"), "tiles"
    )
    return tile_links.unionByName(cliques)


def with_duplicate_classes(items: DataFrame, verified: DataFrame) -> DataFrame:
    """Add ``n_links``, ``class_id`` (the minimum ``id`` in the connected component) and ``kept``.

    Exactly one item per class is marked as kept, and its id equals ``class_id``.
    """
    components = connected_components(
        verified.select("node", "root").toDF("source", "target")
    )
    degrees = verified.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = materialize(degrees.join(components, "node", "left"), "linked-nodes")
    with_components = lookup_join(
        items, broadcast_if_small(nodes), ["node"]
    ).withColumns(
        {
            "component": F.coalesce("component", "node"),
            "n_links": F.col("copies") - 1 + F.coalesce("links", F.lit(0)),
        }
    )
    min_item = F.min(
        F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    ).alias("first")
    representatives = (
        with_components.filter(F.col("n_links") > 0).groupBy("component").agg(min_item)
    )
    representatives = broadcast_if_small(materialize(representatives, "classes"))
    return lookup_join(with_components, representatives, ["component"]).withColumns(
        {
            "class_id": F.coalesce("first.id", "id"),
            "kept": F.coalesce("first.row", "row") == F.col("row"),
        }
    )


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the ``left`` and ``right`` sets.

    Multiplies incidence matrices in column chunks to bound memory. Values that occur only once
    are skipped, so the result is not valid for a set paired with itself.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = np.diff(values[order]) != 0
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0

    counts = np.zeros((len(left), len(right)))
    chunk_width = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, chunk_width):
        cells = slice(*columns.searchsorted([start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[set_ids[cells], columns[cells] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _block_count(n_rows: Column, n_bytes: Column, block_rows: int) -> Column:
    return F.least(
        F.ceil(F.greatest(n_rows / block_rows, n_bytes / BLOCK_BYTES)), n_rows
    )


def _find_cliques(members: DataFrame, metric: Metric, block_rows: int) -> DataFrame:
    """Return each ``node`` near a large group's centre, with its clique ``links`` and ``root``.

    The root is the clique's minimum node. The centre is estimated from one block, which is a
    random sample of the group. A node near several centres joins the largest group's clique.
    """
    n_blocks = _block_count(F.count("*"), F.sum("bytes"), block_rows).alias("blocks")
    large_groups = members.groupBy("group").agg(n_blocks).filter(F.col("blocks") > 1)
    large_groups = materialize(large_groups, "crowded-groups")
    if large_groups.isEmpty():
        return (
            large_groups.select("group", "blocks", "group")
            .toDF("node", "links", "root")
            .limit(0)
        )
    with_blocks = lookup_join(
        members, broadcast_if_small(large_groups), ["group"], "inner"
    ).select(
        "group",
        "blocks",
        "node",
        "copies",
        "payload",
        F.pmod("node", "blocks").alias("block"),
    )

    def find_centre(block: pa.Table) -> pa.Table:
        centre = pa.array(
            [metric.centre(block["payload"].combine_chunks())], pa.binary()
        )
        return (
            block.select(["group", "blocks"])
            .slice(0, 1)
            .append_column("centre", centre)
        )

    def filter_near_centre(block: pa.Table, centres: pa.Table) -> pa.Table:
        is_near = np.zeros(len(block), bool)
        if len(block) and len(centres):
            is_near = metric.near(
                block["payload"].combine_chunks(), centres["centre"][0].as_py()
            )
        return block.select(["group", "blocks", "node", "copies"]).filter(is_near)

    samples = with_blocks.filter(F.col("block") == 0).groupBy("group")
    centres = samples.applyInArrow(
        find_centre, "group long, blocks long, centre binary"
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    centres = materialize(centres, "centres").select("group", block_ids, "centre")
    clique_members = (
        with_blocks.groupBy("group", "block")
        .cogroup(centres.groupBy("group", "block"))
        .applyInArrow(
            filter_near_centre, "group long, blocks long, node long, copies long"
        )
        .groupBy("node", "copies")
        .agg(F.max(F.struct("blocks", "group"))["group"].alias("group"))
    )
    clique_members = materialize(clique_members, "near-centres")
    totals = clique_members.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    link_count = (F.col("total") - F.col("copies")).alias("links")
    cliques = lookup_join(clique_members, totals, ["group"]).select(
        "node", link_count, "root"
    )
    return materialize(cliques.filter(F.col("links") > 0), "cliques")


def _assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each member to every tile (``left`` and ``right`` block pair) it belongs to.

    A group's largest clique is placed in *inner* blocks, which are paired only with *outer* blocks.
    """
    clique_sizes = members.groupBy("group", "clique").agg(
        F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    core = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("rows", "bytes", "clique"))
    )
    core_rows, core_bytes = (
        F.coalesce(core[name], F.lit(0)) for name in ("rows", "bytes")
    )
    layouts = clique_sizes.groupBy("group").agg(
        core["clique"].alias("core"),
        _block_count(core_rows, core_bytes, block_rows).alias("inner"),
        _block_count(
            F.sum("rows") - core_rows, F.sum("bytes") - core_bytes, block_rows
        ).alias("outer"),
    )
    layout_overrides = materialize(
        layouts.filter((F.col("inner") > 1) | (F.col("outer") != 1)), "layouts"
    )

    n_inner = F.coalesce("inner", F.lit(0))
    n_outer = F.coalesce("outer", F.lit(1))
    in_core = F.col("clique") == F.col("core")
    block = F.when(in_core, n_outer + F.pmod("node", n_inner)).otherwise(
        F.pmod("node", n_outer)
    )
    n_tiles = F.when(in_core, n_outer).otherwise(n_outer + n_inner)
    return (
        lookup_join(members, broadcast_if_small(layout_overrides), ["group"])
        .filter(n_tiles > 0)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .withColumn("clique", F.coalesce("clique", "node"))
        .drop("bytes", "core", "inner", "outer", "other")
    )


def _verify_tile(tile: pa.Table, metric: Metric) -> pa.Table:
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    group, left_block, right_block = (
        tile[name][0].as_py() for name in ("group", "left", "right")
    )
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)

    # Avoid double counting: a pair belongs to its clique, or else to its lowest shared group id.
    cliques = tile["clique"].to_numpy()
    lower_groups = [groups[groups < group] for groups in tile["groups"].to_numpy()]
    adjacency = metric.linked(tile["payload"].combine_chunks(), left, right)
    adjacency &= (cliques[left, None] != cliques[right]) & (
        compute_intersection_sizes(lower_groups, left, right) == 0
    )
    rows, columns = np.nonzero(
        np.triu(adjacency, 1) if left_block == right_block else adjacency
    )
    sources = np.concatenate([left[rows], right[columns]])
    targets = np.concatenate([right[columns], left[rows]])

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, sources, copies[targets])
    roots = _find_component_roots(nodes, sources, targets)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": roots[has_links],
        }
    )


def _find_component_roots(
    nodes: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's connected component within a tile."""
    sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
    sources, targets = ranks[sources], ranks[targets]
    roots = np.arange(len(sorted_nodes))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return sorted_nodes[roots[ranks]]
