import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.knapsack import fit_budget, nearest_sum
from playmart.llm.mixing import assign_round_robin_weights, mix_sources, plan_mixture
from playmart.llm.queries import source_mixture
from tests.llm.support import generate_text, table
from tests.support import collect_multiset, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def check_plan_and_get_deviations(plan: list) -> dict[str | None, int]:
    """Validate a mixture plan and return each source's absolute deviation from target, in words."""
    rows_by_source = defaultdict(list)
    for row in plan:
        assert row.taken == row.times * row.size and 0 <= row.times <= 3
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    deviations = {}
    for source, target in expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        deviations[source] = abs(sum(row.taken for row in rows) - round(rows[0].target))
        assert deviations[source] <= max(row.size for row in rows) / 2
    return deviations


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_nearest_sum_matches_brute_force(histogram, data):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = data.draw(st.integers(0, lengths @ counts))
    sums = {
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    }
    selected_counts = nearest_sum(lengths, counts, budget, np.random.default_rng(0))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        sorted(sums), key=lambda total: abs(total - budget)
    )


def test_fit_budget_meets_large_budget_exactly_and_samples_uniformly():
    lengths = np.arange(1, 5_001)
    counts = np.full(5_000, 1_000_000)
    budget = int(lengths @ counts) * 37 // 100 + 1
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.37, abs=0.02)


def test_plan_handles_edge_cases_and_skewed_source(spark):
    rng = random.Random(7)
    sources = ["b", "B", "é", "", None, "\U0001f600", "\uffff"]
    rows = [
        (n, generate_text(n, rng.randint(1, 200)), rng.choice(sources))
        for n in range(600)
    ]
    rows += [
        (n, "seven words\tin\nevery\u00a0one of the rows", "hot")
        for n in range(600, 4_000)
    ]
    rows += [(-1, None, "void"), (-2, " ", "b"), (None, "x", "tiny")]
    rows += [(-3, generate_text(0, 30_000), "long")]
    documents = table(spark, DOCUMENT_SCHEMA, rows + rows[:9])
    weights = assign_round_robin_weights(documents)
    plan = plan_mixture(documents, weights).collect()
    assert len(plan) == len(rows) + 9
    assert {row.size for row in plan if row.source == "hot"} == {7}
    assert {
        source
        for source, deviation in check_plan_and_get_deviations(plan).items()
        if deviation
    } <= {"hot", "long"}

    selection = Counter((row.doc_id, row.times) for row in plan)
    assert (
        collect_multiset(
            plan_mixture(documents.repartition(7), weights), "doc_id", "times"
        )
        == selection
    )
    assert (
        collect_multiset(plan_mixture(documents, weights, seed=1), "doc_id", "times")
        != selection
    )


def test_sources_without_weight_are_not_sampled(spark):
    documents = table(
        spark, DOCUMENT_SCHEMA, [(1, "a b", "x"), (2, "c d e f g h", "y")]
    )
    plan = plan_mixture(
        documents, table(spark, "source string, weight double", [("x", 1.0)])
    )
    assert sorted(collect_tuples(plan, "doc_id", "target", "taken")) == [
        (1, 6.0, 6),
        (2, 0.0, 0),
    ]


def test_duplicates_across_sources_are_sampled_by_source_weight(spark):
    documents = table(
        spark, DOCUMENT_SCHEMA, [(None, "a b", source) for source in ("x", None, "z")]
    )
    weights = table(spark, "source string, weight double", [("x", 1.0), (None, 2.0)])
    assert collect_multiset(mix_sources(documents, weights), "source") == {
        ("x",): 1,
        (None,): 2,
    }


def test_empty_input_produces_empty_plan(spark):
    documents = table(spark, DOCUMENT_SCHEMA)
    assert plan_mixture(documents, assign_round_robin_weights(documents)).count() == 0


def test_sample_sources_meet_their_targets(spark, large_sample_dir):
    assert not any(
        check_plan_and_get_deviations(
            source_mixture(spark, large_sample_dir).collect()
        ).values()
    )
