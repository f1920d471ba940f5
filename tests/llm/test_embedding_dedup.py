from collections import Counter

import numpy as np
import pytest

from playmart.llm.binary_codes import fit_rotation, learn_codebook
from playmart.llm.embedding_dedup import deduplicate_embeddings
from tests.llm.support import compute_connected_components, table
from tests.support import collect_multiset, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    pairs = zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)))
    return compute_connected_components(range(len(vectors)), pairs)


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(3_000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:800], 0.901, rng),
            rotate_vectors(base[-800:], 0.899, rng),
        ]
    )
    embeddings = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    actual = sorted(collect_tuples(deduplicate_embeddings(embeddings)))
    actual_links, expected_links = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_clusters(vectors))
    )
    assert expected_links.sum() == 1_600
    assert (actual_links <= expected_links).all()
    assert actual_links.sum() >= 0.97 * expected_links.sum()


def test_skewed_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(1_200, 32)))
    duplicates = base[:1].repeat(300, axis=0)
    vectors = rng.permutation(
        np.vstack([base, duplicates, rotate_vectors(duplicates, 0.985, rng)])
    )
    embeddings = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    assert collect_multiset(
        deduplicate_embeddings(embeddings, block_rows=100)
    ) == Counter(brute_force_clusters(vectors))


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        *([1.0, value, 0.0] for value in (None, np.nan, np.inf)),
    ]
    rows = list(enumerate(invalid_vectors * 2, 100))
    rows += [(1, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (None, [3e38, 1e36, 0.0])]
    rows += [(2, [1e-40, 0.0, 0.0]), (3, [-1.0, 0.0, 0.0]), (4, [1.0, 0.0])]
    rows += [(5, [1.0, 0.0, 0.0, 0.0]), (6, [2.0, 0.0, 0.0, 0.01])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [3, 4, *range(100, 112)]]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, False),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    expected += [(5, 1, 5, True), (6, 1, 5, False)]
    assert collect_multiset(
        deduplicate_embeddings(table(spark, VECTOR_SCHEMA, rows))
    ) == Counter(expected)


def test_empty_input(spark):
    assert deduplicate_embeddings(table(spark, VECTOR_SCHEMA)).count() == 0


def test_learned_rotation_has_lower_quantization_error_than_identity_or_random():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(500, 16)) * np.linspace(0.1, 2, 16)

    def quantization_error(rotation: np.ndarray) -> float:
        return np.square(np.sign(points @ rotation) - points @ rotation).sum()

    learned = fit_rotation(points, rng)
    assert learned.T @ learned == pytest.approx(np.eye(16), abs=1e-9)
    assert (
        quantization_error(learned)
        < quantization_error(np.linalg.qr(rng.normal(size=(16, 16))).Q)
        < quantization_error(np.eye(16))
    )
    assert (points @ learned > 0).mean(axis=0) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(("length", "offset"), [(2, 0), (8, 0), (64, 1.5), (300, 0.3)])
def test_hash_tables_maintain_recall_across_data_distributions(length, offset):
    rng = np.random.default_rng(4)
    train, held_out = np.split(
        normalize_vectors(rng.normal(size=(2_000, length)) + offset), 2
    )
    codebook = learn_codebook(train, 2_000, threshold=0.9, target_recall=0.99, seed=0)
    (buckets, _), (rotated_buckets, _) = codebook.encode(held_out), codebook.encode(
        rotate_vectors(held_out, 0.9, rng)
    )
    assert (buckets == rotated_buckets).any(axis=1).mean() >= 0.97
