"""Exact top-k item co-occurrence, measured by the number of shared baskets.

Counting pairs per basket is linear in the data while baskets are small, but quadratic for a very
large one. The largest baskets are therefore never expanded into item pairs. Their members are
grouped into equivalence classes by large-basket membership; members of a class are interchangeable,
so only the first few of each class can appear in any item's top k. When large baskets overlap and
produce many classes, a cheap first pass computes a threshold that each class's top k must meet, and
candidates that cannot meet it are pruned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_k
from playmart.scratch import materialize

MAX_LARGE_BASKETS = 4_096


def top_cooccurring_items(
    memberships: DataFrame, k: int, tile_size: int = 256
) -> DataFrame:
    """Find the ``k`` items sharing the most baskets with each ``item`` in (basket, item) rows.

    Returns ``item``, ``rank``, ``other``, ``shared`` and ``overlap``, the Jaccard similarity of
    the two items' baskets. Ties are broken by the lowest ``other``. ``tile_size`` is the size
    above which a basket counts as large; it affects performance but never the result.
    """
    distinct_memberships = memberships.select("basket", "item").distinct()
    members = materialize(_with_basket_size(distinct_memberships), "members")
    large_baskets = _rank_large_baskets(members, tile_size)
    if members.filter(F.col("size") > tile_size).isEmpty():
        pair_counts = _count_pairs(members, tile_size)
    else:
        pair_counts = _count_pairs_with_large_baskets(
            members, materialize(large_baskets, "baskets"), k, tile_size
        )

    top_pairs = top_k(pair_counts, ["item"], [F.desc("shared"), "other"], k, "rank")
    basket_counts = members.groupBy("item").count()
    top_pairs = lookup_join(
        top_pairs, basket_counts.toDF("item", "item_baskets"), ["item"]
    )
    top_pairs = lookup_join(
        top_pairs, basket_counts.toDF("other", "other_baskets"), ["other"]
    )
    union_size = F.col("item_baskets") + F.col("other_baskets") - F.col("shared")
    jaccard = (F.col("shared") / union_size).alias("overlap")
    return top_pairs.select("item", "rank", "other", "shared", jaccard)


def _with_basket_size(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    return lookup_join(members, sizes, ["basket"], "inner")


def _rank_large_baskets(members: DataFrame, tile_size: int) -> DataFrame:
    """Rank the baskets larger than ``tile_size`` by size, with ``place`` 0 for the largest.

    The limit bounds the broadcast and signature sizes. Baskets beyond it are counted in tiles.
    """
    largest_baskets = (
        members.filter(F.col("size") > tile_size)
        .select("size", "basket")
        .distinct()
        .orderBy(F.desc("size"), "basket")
        .limit(MAX_LARGE_BASKETS)
    )
    sorted_baskets = F.sort_array(F.collect_list(F.struct("size", "basket")), asc=False)
    return (
        largest_baskets.agg(sorted_baskets.alias("baskets"))
        .select(F.posexplode("baskets").alias("place", "large"))
        .select("large.basket", "place")
    )


def _join_basket_members(
    visitors: DataFrame, members: DataFrame, tile_size: int
) -> DataFrame:
    """Join each row of ``visitors`` to every ``item`` in its basket, aliased as ``other``.

    Both sides carry the basket's member count as ``size``. Members are hashed into tiles of about
    ``tile_size`` to spread one basket across tasks. The partition count is fixed because Spark
    would otherwise choose it from the data size before the fan-out.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tiles = F.ceil(F.col("size") / tile_size)
    tile_keys = ["basket", "tile"]
    member_tiles = (
        members.withColumn("tile", F.pmod(F.xxhash64("item"), num_tiles))
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list("item").alias("others"))
    )
    probes = visitors.withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("bigint"), num_tiles - 1))
    )
    joined = probes.repartition(num_partitions, *tile_keys).join(
        member_tiles, tile_keys
    )
    return joined.select(*visitors.columns, F.explode("others").alias("other"))


def _count_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    return (
        _join_basket_members(members, members, tile_size)
        .filter(F.col("item") != F.col("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )


def _count_pairs_with_large_baskets(
    members: DataFrame, large_baskets: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Compute exact co-occurrence counts for every pair that could be in an item's top ``k``."""
    signatures = materialize(
        members.join(F.broadcast(large_baskets), "basket")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("place")).alias("places")),
        "signatures",
    )
    small_basket_pairs = _count_pairs(
        members.join(F.broadcast(large_baskets), "basket", "left_anti"), tile_size
    )
    candidate_pairs = _find_candidate_pairs(signatures, k, tile_size).withColumn(
        "shared", F.lit(0)
    )
    pairs = (
        small_basket_pairs.unionByName(candidate_pairs)
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )
    pairs = lookup_join(pairs, signatures, ["item"])
    pairs = lookup_join(pairs, signatures.toDF("other", "other_places"), ["other"])
    shared_large_count = F.coalesce(
        F.array_size(F.array_intersect("places", "other_places")), F.lit(0)
    )
    return pairs.select(
        "item", "other", (F.col("shared") + shared_large_count).alias("shared")
    )


def _find_candidate_pairs(signatures: DataFrame, k: int, tile_size: int) -> DataFrame:
    """Generate each item's top-``k`` candidates from each of its large baskets.

    Within a basket, a member's class is the list of its baskets that are at least as large. In the
    smallest basket two items share, their classes give the exact count; elsewhere they give a
    lower bound. Any candidate in an item's true top ``k`` that shares no small basket with it is
    therefore also in its top ``k`` there. One extra candidate is kept to allow for the self-match.
    """
    memberships = signatures.select(
        "item", "places", F.posexplode("places").alias("depth", "basket")
    ).withColumn("class", F.slice("places", 1, F.col("depth") + 1))
    heads = materialize(
        top_k(memberships.drop("places"), ["class"], ["item"], k + 1, "rank"), "heads"
    )
    heads = heads.select(
        "basket", "class", "rank", F.struct("item", "class").alias("member")
    )
    thresholds = materialize(
        _compute_pruning_thresholds(signatures, heads, k, tile_size), "bars"
    )
    eligible_members = lookup_join(memberships, thresholds, ["places"]).filter(
        -F.size("class") <= F.col("bar.fewer")
    )
    probe_classes = eligible_members.groupBy("basket", "class").agg(
        F.max("bar").alias("bar")
    )
    candidates = _meet_contenders(probe_classes, heads, k, tile_size)
    top_candidates = top_k(candidates, ["class"], ["fewer", "other"], k + 1, "rank")
    return (
        lookup_join(
            eligible_members.select("item", "class"), top_candidates, ["class"], "inner"
        )
        .filter(F.col("item") != F.col("other"))
        .select("item", "other")
    )


def _rank_members(class_column: str, members_column: str, length: int) -> Column:
    """Return a class's top members as ``fewer`` (negated shared basket count) and ``other``."""

    def build_sort_key(member: Column) -> Column:
        shared_count = F.size(F.array_intersect(class_column, member["class"]))
        return F.struct((-shared_count).alias("fewer"), member["item"].alias("other"))

    return F.slice(F.sort_array(F.transform(members_column, build_sort_key)), 1, length)


def _compute_pruning_thresholds(
    signatures: DataFrame, heads: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Compute, per ``places`` signature, a threshold (``bar``) known to be met by ``k + 1`` items.

    Only one tile is searched: the members of the signature's smallest basket that belong to the
    most other baskets.
    """
    frequent_members = top_k(
        heads, ["basket"], [-F.size("class"), "member.item"], tile_size + k, "place"
    )
    seed_tiles = frequent_members.groupBy("basket").agg(
        F.collect_list("member").alias("panel")
    )
    distinct_signatures = (
        signatures.select("places")
        .distinct()
        .withColumn("basket", F.array_max("places"))
    )
    num_partitions = int(heads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    default_threshold = F.struct(
        F.lit(0).alias("fewer"), F.col("panel")[0]["item"].alias("other")
    )
    threshold = F.coalesce(
        F.get(_rank_members("places", "panel", k + 1), k), default_threshold
    )
    joined = lookup_join(
        distinct_signatures.repartition(num_partitions, "places"),
        seed_tiles,
        ["basket"],
    )
    return joined.select("places", threshold.alias("bar"))


def _meet_contenders(
    visitors: DataFrame, heads: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """For each ``class`` in ``visitors``, find basket members that meet its threshold (``bar``).

    ``heads`` holds the first members of each class. All classes in a tile have the same length,
    which is an upper bound on their shared basket count. Each class probes only the tiles whose
    bound meets its threshold, and takes at most ``k + 1`` candidates from each.
    """
    num_partitions = int(heads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_keys = ["basket", "length"]
    tile_keys = ["basket", "length", "tile"]
    heads = heads.withColumn("length", F.size("class"))
    length_groups = heads.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles"),
        F.min("member.item").alias("other"),
    )
    member_tiles = (
        lookup_join(heads, length_groups, group_keys)
        .withColumn("tile", F.pmod(F.xxhash64("member.item"), "tiles"))
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list("member").alias("members"))
    )
    best_case_sort_key = F.struct(
        (-F.least("length", F.size("class"))).alias("fewer"), "other"
    )
    probes = (
        lookup_join(visitors, length_groups, ["basket"], "inner")
        .filter(best_case_sort_key <= F.col("bar"))
        .withColumn(
            "tile", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
        )
    )
    candidates = F.filter(
        _rank_members("class", "members", k + 1), lambda x: x <= F.col("bar")
    )
    return (
        probes.repartition(num_partitions, *tile_keys)
        .join(member_tiles, tile_keys)
        .select("class", F.inline(candidates))
    )
