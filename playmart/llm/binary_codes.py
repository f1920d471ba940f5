"""Binary codes for unit vectors, learned by iterative quantisation (ITQ).

Vectors are centred and projected onto their principal axes. A rotation is then fitted to minimise
the quantisation error, which balances the variance across bits (Gong and Lazebnik, "Iterative
Quantization", 2011). A code concatenates the bits from several such rotations. It is split into
substrings, each used as the key of one hash table (Norouzi et al., "Fast Search in Hamming Space
with Multi-Index Hashing", 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MAX_AXES = 128
ITERATIONS = 20
MAX_TABLES = 256
SKETCH_BITS = 128
NUM_PROBES = 4_096

# Capped because centring widens the angles between vectors, without limit if they are all aligned.
MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class Codebook:
    """Hashing hyperplanes (one per bit) and multi-index search parameters.

    Two vectors are a candidate pair if they match on any of ``tables`` substrings of ``table_bits``
    bits, and the Hamming distance between their first ``SKETCH_BITS`` bits is at most ``radius``.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    table_bits: int
    radius: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's bucket in every hash table, and its bit-packed sketch."""
        bits = (vectors - self.centre) @ self.planes > 0
        shape = (len(vectors), self.tables, self.table_bits)
        substrings = bits[:, : self.tables * self.table_bits].reshape(shape)
        keys = substrings @ (1 << np.arange(self.table_bits))
        buckets = keys + (np.arange(self.tables) << self.table_bits)
        return buckets, np.packbits(bits[:, :SKETCH_BITS], axis=1)


def learn_codebook(
    sample: np.ndarray,
    num_vectors: int,
    threshold: float,
    target_recall: float,
    seed: int,
) -> Codebook:
    """Fit codes on half of a sample of unit vectors, and tune the hash tables on the other half.

    The substring length is chosen so that indexing ``num_vectors`` gives about one per bucket.
    Tables are added until ``target_recall`` of the probe pairs, whose cosine similarity equals the
    threshold, collide in at least one table. If ``MAX_TABLES`` is not enough, the substrings are
    shortened until the target is reached.
    """
    rng = np.random.default_rng(seed)
    training = sample[: (len(sample) + 1) // 2]
    held_out = sample[len(sample) // 2 :]
    mean = training.mean(axis=0)
    centre = mean / max(np.linalg.norm(mean) / MAX_CENTRE_NORM, 1)
    centred = training - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -MAX_AXES:]
    projected = centred @ axes
    probes, neighbours = (
        vectors - centre for vectors in _generate_probe_pairs(held_out, threshold, rng)
    )

    planes = np.empty((len(centre), 0))
    flipped = np.empty((NUM_PROBES, 0), bool)
    num_tables = 1
    table_bits = math.ceil(math.log2(num_vectors))
    collided = np.zeros(NUM_PROBES, bool)
    while True:
        while planes.shape[1] < max(num_tables * table_bits, SKETCH_BITS):
            new_planes = axes @ fit_rotation(projected, rng)
            planes = np.hstack([planes, new_planes])
            flipped = np.hstack(
                [flipped, (probes @ new_planes > 0) != (neighbours @ new_planes > 0)]
            )
        collided |= ~flipped[
            :, (num_tables - 1) * table_bits : num_tables * table_bits
        ].any(axis=1)
        if collided.mean() >= target_recall:
            break
        num_tables += 1
        if num_tables > MAX_TABLES:
            num_tables = 1
            table_bits = table_bits - 1
            collided = np.zeros(NUM_PROBES, bool)
    radius = int(flipped[:, :SKETCH_BITS].sum(axis=1).max())
    return Codebook(centre, planes, num_tables, table_bits, radius)


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation from a random start, alternating quantisation and Procrustes steps."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(ITERATIONS):
        codes = np.sign(points @ rotation)
        # The regularisation term preserves the rotation in directions the points do not span.
        u, _, vh = np.linalg.svd(points.T @ codes + 1e-6 * rotation)
        rotation = u @ vh
    return rotation


def _generate_probe_pairs(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample probe vectors and pair each with a synthetic neighbour at the given ``cosine``.

    Each neighbour is its probe rotated roughly towards another sampled vector.
    """
    probes = rng.choice(vectors, NUM_PROBES)
    noise = rng.normal(scale=0.3 / math.sqrt(probes.shape[1]), size=probes.shape)
    orthogonal = rng.choice(vectors, NUM_PROBES) + noise
    orthogonal -= probes * (orthogonal * probes).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return probes, cosine * probes + math.sqrt(1 - cosine**2) * orthogonal
