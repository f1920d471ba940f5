"""Connected components and PageRank as joins and aggregates over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.rows import union_by_name
from playmart.scratch import materialize

ITERATIONS_PER_WRITE = 5

# Broadcasting the scores avoids shuffling the edges, but sends every node through the driver on
# every iteration. This caps the total number of nodes broadcast across all iterations.
MAX_BROADCAST_NODES = 4_000_000

_HUB = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component``, the minimum node connected by (source, target) edges.

    The minimum node of a component has no row. Large-star and small-star steps alternate
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which takes a
    logarithmic number of iterations even on a path graph and never collects adjacency lists.
    """
    parent_edges = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("parent"),
    )
    parent_edges = materialize(parent_edges.distinct(), "links")
    while not _has_converged(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)), "links")
    return parent_edges.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    joined = lookup_join(
        edges, min_parents.withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to the minimum of those parents."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        lookup_join(edges, min_parents, ["node"], "inner")
        .select(F.explode(F.array("node", "parent")).alias("member"), "least")
        .filter(F.col("member") != F.col("least"))
        .distinct()
        .toDF("node", "parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each distinct ``node`` from a uniform start.

    ``edges`` has one row per (source, target) with a positive ``weight``. A dangling node (one
    with no outgoing edges) distributes its score uniformly over all nodes.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    indexed_nodes = materialize(
        nodes.join(out_weights, "node", "left").withColumn(
            "id", F.monotonically_increasing_id()
        ),
        "nodes",
    )
    num_nodes, num_dangling = indexed_nodes.agg(
        F.count("*"), F.count_if(F.col("outflow").isNull())
    ).first()
    if num_nodes == 0:
        return indexed_nodes.select("node", F.lit(0.0).alias("score"))

    hub = nodes.sparkSession.range(_HUB, _HUB + 1).withColumn(
        "score", F.lit(num_dangling / num_nodes)
    )
    scores = indexed_nodes.select(
        "id", F.lit(1 / num_nodes).alias("score")
    ).unionByName(hub)
    transitions = materialize(
        _build_transition_weights(indexed_nodes, edges, scores), "flows"
    )
    reset_probability = F.when(F.col("id") == _HUB, 1 - damping).otherwise(0.0)
    updated_score = F.sum(
        F.col("share") * (damping * F.col("score") + reset_probability)
    )
    # A hash join avoids sorting the edges, and iterations between writes reuse the edge shuffle.
    join_strategy = (
        "broadcast" if num_nodes * iterations <= MAX_BROADCAST_NODES else "shuffle_hash"
    )
    for iteration in range(1, iterations + 1):
        scores = (
            lookup_join(transitions, scores.hint(join_strategy), ["id"])
            .groupBy(F.col("target").alias("id"))
            .agg(updated_score.alias("score"))
        )
        if iteration % ITERATIONS_PER_WRITE == 0 and iteration < iterations:
            scores = materialize(scores, "scores")
    return indexed_nodes.join(scores, "id").select("node", "score")


def _build_transition_weights(
    indexed_nodes: DataFrame, edges: DataFrame, uniform_scores: DataFrame
) -> DataFrame:
    """Compute the fraction (``share``) of its score that each ``id`` sends to each ``target``.

    A virtual hub node represents all dangling nodes: it receives their combined contributions and
    redistributes them uniformly to all nodes. Each iteration is then one join and one aggregation,
    with no separate pass to sum the dangling scores.
    """
    sources = indexed_nodes.select(F.col("node").alias("source"), "id", "outflow")
    target_ids = F.when(
        F.col("outflow").isNull(), F.array("id", F.lit(_HUB))
    ).otherwise(F.array("id"))
    targets = indexed_nodes.select(
        F.col("node").alias("target"), target_ids.alias("receivers")
    )
    edge_transitions = lookup_join(
        lookup_join(edges, sources, ["source"]), targets, ["target"]
    ).select(
        "id",
        F.explode("receivers").alias("target"),
        (F.col("weight") / F.col("outflow")).alias("share"),
    )
    hub_transitions = uniform_scores.toDF("target", "share").withColumn(
        "id", F.lit(_HUB).cast("bigint")
    )
    return union_by_name([edge_transitions, hub_transitions])
