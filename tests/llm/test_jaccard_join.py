import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from playmart.llm.jaccard_join import LSHForestConfig, JaccardMetric, jaccard_join
from playmart.llm.minhash import signatures
from playmart.llm.queries import near_duplicate_documents
from playmart.llm.rare_shingles import rare_shingle_buckets
from tests.llm.support import (
    TEXT_SCHEMA,
    compute_connected_components,
    generate_words,
    generate_text,
    read_stored_rows,
    table,
    tokenize,
)
from tests.support import collect_multiset, collect_tuples

RESULT_COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def brute_force_clusters(documents: list[tuple]) -> Counter:
    def get_shingles(text: str | None) -> set:
        words = tokenize(text) or [text]
        return (
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
            if text
            else set()
        )

    def is_similar(left: set, right: set) -> bool:
        min_size, max_size = sorted([len(left), len(right)])
        overlap = len(left & right) if 5 * min_size >= 4 * max_size else 0
        return overlap > 0 and 5 * overlap >= 4 * (min_size + max_size - overlap)

    shingles = [get_shingles(text) for _, text in documents]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if is_similar(shingles[a], shingles[b])
    ]
    return Counter(
        compute_connected_components([doc_id for doc_id, _ in documents], pairs)
    )


@pytest.mark.parametrize("crowded_above", [1, 256])
def test_edge_cases_and_oversized_groups_match_brute_force(spark, crowded_above):
    rng = random.Random(5)
    chain_words = generate_words(2, 700)
    long_text = generate_text(3, 60_000)

    def generate_near_duplicate() -> str:
        words = generate_words(1, 130)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(130)] = rng.choice(["x", "y"])
        return " ".join(words)

    texts = [generate_near_duplicate() for _ in range(300)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)]
    # Pairs at and just below the Jaccard threshold: 8/10 and 79/100 shared shingles.
    texts += [
        generate_text(4, 12),
        generate_text(4, 14),
        generate_text(5, 83),
        generate_text(5, 104),
    ]
    texts += [
        long_text,
        long_text + " more",
        long_text[:50_000] + generate_text(6, 50_000),
    ]
    texts += [None, None, "", "", "?!", "?!", "...", "a b", "A, b!", "a b c", "b a"]
    texts += [generate_text(seed, 40) for seed in range(10, 110)]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    documents += [documents[0], documents[-1], (None, "a b"), (None, "alone")]
    documents.append((documents[1][0], "another text under the same id"))
    forest = LSHForestConfig(crowded_above=crowded_above)
    joined = jaccard_join(
        table(spark, TEXT_SCHEMA, documents), forest=forest, block_rows=40
    )
    assert collect_multiset(joined, *RESULT_COLUMNS) == brute_force_clusters(documents)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingMetric(JaccardMetric):
        def linked(self, payloads, left, right):
            comparison_count.add(len(left) * len(right))
            return super().linked(payloads, left, right)

    monkeypatch.setattr("playmart.llm.jaccard_join.JaccardMetric", CountingMetric)
    texts = [
        f"{generate_text(0, 75)} {generate_text(seed, 25)}" for seed in range(1, 1_001)
    ]
    texts += [
        f"{text} {generate_text(2_000 + n, 5 + n)}" for n, text in enumerate(texts[:30])
    ]
    documents = list(enumerate(texts))
    joined = jaccard_join(
        table(spark, TEXT_SCHEMA, documents), forest=LSHForestConfig(crowded_above=16)
    )
    assert collect_multiset(joined, *RESULT_COLUMNS) == brute_force_clusters(documents)
    assert 0 < comparison_count.value < len(texts) ** 2 / 100


def test_pairs_at_threshold_share_bucket_when_rarest_shingles_differ(spark):
    def make_payload(seed: int, n_extra_words: int) -> bytes:
        return f"{generate_text(seed, 4 * seed + 4)} {generate_text(100 + seed, n_extra_words)}".encode()

    seeds = range(1, 40)
    rows = [
        row
        for seed in seeds
        for row in [(seed, make_payload(seed, 0)), (-seed, make_payload(seed, seed))]
    ]
    buckets = rare_shingle_buckets(
        spark.createDataFrame(rows, "node long, payload binary"), 0.8, 5
    )
    entries = set(collect_tuples(buckets, "bucket", "node"))
    assert {abs(node) for bucket, node in entries if (bucket, -node) in entries} == set(
        seeds
    )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_multiset(near_duplicate_documents(spark, sample_dir), *RESULT_COLUMNS)
        == expected
    )


def test_empty_input(spark):
    assert jaccard_join(table(spark, TEXT_SCHEMA)).count() == 0


def test_shortens_prefix_to_meet_target_recall():
    forest = LSHForestConfig()
    assert forest.prefix_for({0.95: 100}) == forest.depth
    assert (
        forest.prefix_for({0.8: 100})
        < forest.prefix_for({0.95: 99, 0.8: 1})
        < forest.depth
    )
    assert forest.recall(0.8, forest.prefix_for({0.8: 1})) >= forest.target_recall
    with pytest.raises(ValueError):
        LSHForestConfig(trees=2).prefix_for({0.8: 1})


def test_minhash_collision_rate_matches_recall_formula():
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=(2_000, 100), dtype=np.uint64
    )
    left = signatures(hashes[:, :90], 256, 0)
    right = signatures(hashes[:, 10:], 256, 0)
    collisions = (left == right).reshape(-1, 32, 8)
    assert collisions.mean() == pytest.approx(0.8, abs=0.005)
    assert collisions[:, :, :5].all(axis=2).mean() == pytest.approx(0.8**5, abs=0.01)
    assert collisions[:, :, :5].all(axis=2).any(axis=1).all()
