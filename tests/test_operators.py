"""Compare the generic operators with brute-force results on data with skew, nulls and ties."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.operators import ordered
from playmart.operators.cooccurrence import top_cooccurring_items
from playmart.operators.dedup import first_and_last, keep_first, keep_last, nulls_last
from playmart.operators.graph import connected_components, page_rank
from playmart.operators.intervals import merge_intervals
from playmart.operators.joins import semi_join, lookup_join, unknown_to
from playmart.operators.nearest import with_nearest
from playmart.operators.rows import find_incomplete_rows
from tests.support import collect_multiset, power_iteration, collect_tuples


def generate_skewed_key(rng):
    return "hot" if rng.random() < 0.5 else rng.choice([None, "", *"abcdefghij"])


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = spark.createDataFrame(
        [
            ("k", 2, "b", None),
            ("k", None, None, "x"),
            ("k", 1, "a", "y"),
            (None, 1, "n", "n"),
        ],
        "key string, seq int, name string, level string",
    )
    null_key_row = (None, 1, "n", "n")
    assert collect_multiset(keep_first(df, ["key"], ["seq"])) == Counter(
        [("k", None, None, "x"), null_key_row]
    )
    assert collect_multiset(keep_first(df, ["key"], nulls_last("seq"))) == Counter(
        [("k", 1, "a", "y"), null_key_row]
    )
    assert collect_multiset(keep_last(df, ["key"], ["seq"])) == Counter(
        [("k", 2, "b", None), null_key_row]
    )
    first_last_df = first_and_last(df, ["key"], ["seq"], first=["level"], last=["name"])
    assert collect_multiset(first_last_df) == Counter(
        [("k", "x", "b"), (None, "n", "n")]
    )


def test_find_incomplete_rows_reports_every_missing_column(spark):
    df = spark.createDataFrame(
        [(1, 1), (None, None), (2, None), (3, None)], "a int, b int"
    )
    rejected_df = find_incomplete_rows(df, "a", b=~F.col("a").eqNullSafe(3))
    assert collect_multiset(rejected_df, "a", "reason") == Counter(
        [(None, "missing a, b"), (2, "missing b")]
    )


def test_null_join_keys_never_match(spark):
    left_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    right_df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, 2)], "key string, value int"
    )
    assert collect_multiset(lookup_join(left_df, right_df, ["key"])) == {
        ("a", 1): 4,
        ("b", None): 1,
        (None, None): 1,
    }
    assert collect_multiset(semi_join(left_df, right_df, ["key"])) == {("a",): 2}
    assert collect_multiset(unknown_to(left_df, right_df, ["key"])) == {
        ("b",): 1,
        (None,): 1,
    }


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_scan_matches_sequential_scan_of_each_group(spark):
    rng = random.Random(1)
    rows = [
        (
            generate_skewed_key(rng),
            rng.choice([None, 1, 2, 3]),
            n,
            n if rng.random() < 0.03 else None,
        )
        for n in range(1_500)
    ]
    value = F.col("value")
    scanned_df = ordered.scan(
        spark.createDataFrame(rows, "key string, ts int, id int, value int"),
        ["key"],
        ["ts", "id"],
        before=ordered.last_before(value),
        after=ordered.first_after(value),
        n_before=ordered.rows_before(),
        n_after=ordered.rows_after(),
    )

    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(
            (row for row in rows if row[0] == key), key=lambda r: (r[1] or 0, r[2])
        )
        for n, row in enumerate(group):
            prev_value = next(
                (r[3] for r in reversed(group[:n]) if r[3] is not None), None
            )
            next_value = next((r[3] for r in group[n + 1 :] if r[3] is not None), None)
            expected.append((*row, prev_value, next_value, n, len(group) - n - 1))
    assert collect_multiset(scanned_df) == Counter(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_consecutive_ids_do_not_depend_on_partitioning(spark, partitions):
    df = spark.range(0, 1_000, numPartitions=partitions).withColumn(
        "ts", F.col("id") % 3
    )
    numbered_df = ordered.with_consecutive_id(df, "number", ["ts", "id"], after=2**40)
    sorted_ids = sorted(range(1_000), key=lambda n: (n % 3, n))
    assert sorted(collect_tuples(numbered_df, "number", "id")) == list(
        enumerate(sorted_ids, start=2**40 + 1)
    )


@pytest.mark.parametrize("block_size", [1, 5, 4_096])
def test_adjacent_rows_are_paired_across_blocks(spark, block_size):
    rng = random.Random(2)
    positions_by_key = {
        key: sorted(rng.sample(range(-40, 80), size))
        for key, size in enumerate([1, 2, 60])
    }
    rows = [
        (key, position, position)
        for key, positions in positions_by_key.items()
        for position in positions
    ]
    pairs_df = ordered.pair_adjacent_rows(
        spark.createDataFrame(rows, "key int, place int, value int"),
        ["key"],
        "place",
        block_size,
    )
    expected = [
        (key, *pair)
        for key, positions in positions_by_key.items()
        for pair in itertools.pairwise(positions)
    ]
    assert collect_multiset(
        pairs_df, "key", "current.value", "following.value"
    ) == Counter(expected)


@pytest.mark.parametrize("within", [0, 1, 3, 100])
def test_nearest_candidate_is_found_across_bins(spark, within):
    rng = random.Random(3)
    rows, candidates = (
        [
            (generate_skewed_key(rng), rng.choice([None, *range(-30, 30)]), n)
            for n in range(size)
        ]
        for size in (300, 80)
    )
    input_dfs = (
        spark.createDataFrame(r, "key string, at int, id int")
        for r in (rows, candidates)
    )
    result_df = with_nearest(*input_dfs, ["key"], "at", within)

    expected = []
    for key, position, row_id in rows:
        key_matches = [
            c for c in candidates if c[0] == key and None not in (key, position, c[1])
        ]
        in_range = [
            (abs(c[1] - position), c[2])
            for c in key_matches
            if abs(c[1] - position) <= within
        ]
        expected.append((row_id, *min(in_range, default=(None, None))))
    assert collect_multiset(
        result_df, "id", "nearest.distance", "nearest.id"
    ) == Counter(expected)


def test_merge_intervals_gap_threshold_is_inclusive(spark):
    intervals = [
        ("a", 0, 0),
        ("a", 10, 10),
        ("a", 21, 90),
        ("a", 30, 30),
        ("a", 55, 55),
    ]
    intervals += [("a", 100, 100), ("a", 100, 100), ("a", -11, -11), ("b", 5, 5)]
    df = spark.createDataFrame(intervals, "key string, start bigint, end bigint")
    merged_df = merge_intervals(
        df.withColumn("n", F.lit(1)), ["key"], "start", "end", gap=10
    )
    expected = [("a", -11, -11, 1), ("a", 0, 10, 2), ("a", 21, 100, 5), ("b", 5, 5, 1)]
    assert sorted(collect_tuples(merged_df)) == expected


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(10_000), 600)
    chain = nodes[:400]
    star = nodes[400:550]
    ring = nodes[550:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star)]
    edges += [*itertools.pairwise(ring), (ring[-1], ring[0]), (ring[1], ring[0])]
    components_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert collect_multiset(components_df) == Counter(expected)


@pytest.mark.parametrize(
    "weights",
    [
        {(0, 1): 3, (0, 2): 1, (1, 2): 1, (1, 3): 2, (4, 0): 1},
        {(n, (n + 1) % 6): 1 for n in range(6)} | {(0, 3): 5},
        {},
    ],
    ids=["dead ends", "no dead ends", "no edges"],
)
@pytest.mark.parametrize("broadcast_up_to", [0, 100])
def test_page_rank_matches_power_iteration(
    spark, monkeypatch, weights, broadcast_up_to
):
    monkeypatch.setattr("playmart.operators.graph.MAX_BROADCAST_NODES", broadcast_up_to)
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = page_rank(
        spark.range(6).toDF("node"),
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint"),
        iterations=7,
    )
    expected = dict(enumerate(power_iteration(6, weights, 7)))
    assert dict(collect_tuples(scores_df)) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(("tile_size", "max_large"), [(1_000, 100), (8, 100), (3, 4)])
def test_top_cooccurring_items_are_exact_for_any_large_basket_threshold(
    spark, monkeypatch, tile_size, max_large
):
    monkeypatch.setattr("playmart.operators.cooccurrence.MAX_LARGE_BASKETS", max_large)
    rng = random.Random(5)
    sizes = [110, 60, 60, 30, 20, 12, 9, *(rng.randint(1, 6) for _ in range(60))]
    rows = [
        (b, item)
        for b, size in enumerate(sizes)
        for item in rng.sample(range(150), size)
    ]
    memberships_df = spark.createDataFrame(rows + rows[:9], "basket int, item int")
    result_df = top_cooccurring_items(memberships_df, 3, tile_size)

    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[item].add(basket)
    expected = []
    for item, item_baskets in baskets.items():
        ranked = sorted(
            (-len(item_baskets & b), o)
            for o, b in baskets.items()
            if o != item and item_baskets & b
        )
        for rank, (neg_count, other) in enumerate(ranked[:3], start=1):
            expected.append(
                (
                    item,
                    rank,
                    other,
                    -neg_count,
                    -neg_count / len(item_baskets | baskets[other]),
                )
            )
    assert collect_multiset(result_df) == Counter(expected)


@pytest.mark.parametrize(("iterations", "shuffled"), [(2, 0), (3, 3)])
def test_page_rank_limits_total_broadcast_size_across_iterations(
    spark, monkeypatch, iterations, shuffled
):
    monkeypatch.setattr("playmart.operators.graph.MAX_BROADCAST_NODES", 20)
    nodes_df = spark.range(10).toDF("node")
    edges_df = nodes_df.selectExpr(
        "node AS source", "(node + 1) % 10 AS target", "1 AS weight"
    )
    scores_df = page_rank(nodes_df, edges_df, iterations)
    plan = scores_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == shuffled
    assert dict(scores_df.collect()) == pytest.approx(dict.fromkeys(range(10), 0.1))
