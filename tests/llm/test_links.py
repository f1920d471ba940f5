import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from playmart.llm.embedding_dedup import CosineMetric
from playmart.llm.jaccard_join import JaccardMetric
from playmart.llm.links import verify_groups
from tests.llm.support import compute_connected_components, generate_words
from tests.support import collect_tuples


def edited_text(seed: int, edits: int) -> bytes:
    words = generate_words(0, 400)
    for index in random.Random(seed).sample(range(len(words)), edits):
        words[index] = f"edit{seed}"
    return " ".join(words).encode()


def turned_vector(seed: int, edits: int) -> list[float]:
    return (
        1 + np.random.default_rng(seed).normal(scale=0.05 * edits, size=32)
    ).tolist()


def similar_texts(texts: list[bytes]) -> set[tuple[int, int]]:
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    pairs = combinations(range(len(shingles)), 2)
    return {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    }


def similar_vectors(vectors: list[list[float]]) -> set[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return set(zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))))


parametrize_metrics = pytest.mark.parametrize(
    ("metric", "payload_type", "copy", "similar"),
    [
        (JaccardMetric(0.8, 5), "binary", edited_text, similar_texts),
        (CosineMetric(0.9), "array<double>", turned_vector, similar_vectors),
    ],
    ids=["texts", "vectors"],
)


def run_link_verification(
    spark, metric, payload_type, payloads, copy_counts, groups
) -> list[tuple]:
    schema = (
        f"node long, copies long, groups array<long>, payload {payload_type}, bytes int"
    )
    rows = zip(range(len(payloads)), copy_counts, groups, payloads, map(len, payloads))
    result = verify_groups(
        spark.createDataFrame(list(rows), schema), metric, block_rows=16
    )
    return collect_tuples(result, "node", "links", "root")


@parametrize_metrics
def test_counts_clique_links_without_pairwise_comparison(
    spark, metric, payload_type, copy, similar
):
    class CliqueOnlyMetric:
        centre, near = staticmethod(metric.centre), staticmethod(metric.near)

    payloads = [copy(seed, 2) for seed in range(1, 201)]
    assert len(similar(payloads)) == 200 * 199 / 2
    rows = run_link_verification(
        spark, CliqueOnlyMetric(), payload_type, payloads, [1] * 200, [[0, 1]] * 200
    )
    assert sorted(rows) == [(node, 199, 0) for node in range(200)]


@parametrize_metrics
def test_cliques_and_tiles_count_every_link_once(
    spark, metric, payload_type, copy, similar
):
    rng, nodes = random.Random(3), range(240)
    payloads = [
        copy(node + 1, rng.choice([1, 1, 2, 3, 4, 5, 6, 8, 40])) for node in nodes
    ]
    copy_counts = [rng.randint(1, 3) for _ in nodes]
    groups = [
        [0, *rng.sample([-1, 7, 10 + node % 40], rng.randint(0, 3))] for node in nodes
    ]
    rows = run_link_verification(
        spark, metric, payload_type, payloads, copy_counts, groups
    )

    pairs = similar(payloads)
    expected = Counter()
    actual = Counter()
    for left, right in pairs:
        expected.update({left: copy_counts[right], right: copy_counts[left]})
    for node, n_links, _ in rows:
        actual[node] += n_links
    assert actual == expected
    edges = [(node, root) for node, _, root in rows]
    assert [row[2] for row in compute_connected_components(nodes, edges)] == [
        r[2] for r in compute_connected_components(nodes, pairs)
    ]
