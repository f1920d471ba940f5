"""Near-duplicate vector detection using Hamming-space retrieval and cosine reranking."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import matrix_to_binary, binary_to_matrix
from playmart.llm.binary_codes import Codebook, learn_codebook
from playmart.llm.links import (
    BLOCK_ROWS,
    ROUNDING_MARGIN,
    build_candidate_groups,
    group_exact_duplicates,
    distinct_nodes,
    verify_groups,
    with_duplicate_classes,
)
from playmart.operators.joins import broadcast_if_small
from playmart.scratch import materialize

# Larger buckets skip the Hamming distance filter; all of their vectors are reranked.
MAX_FILTERED_BUCKET = 128

_ROWS_PER_ENCODING = 2_048


@dataclass(frozen=True)
class CosineMetric:
    """Compares equal-length vectors by cosine similarity; their angle is a distance metric."""

    threshold: float

    def linked(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        vectors, lengths = _to_padded_matrix(payloads)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        return (cosines >= self.threshold) & (lengths[left, None] == lengths[right])

    def centre(self, payloads: pa.Array) -> bytes:
        """Return the component-wise median of the unit vectors, which is robust to outliers."""
        return np.median(
            _to_unit_vectors(payloads, _most_common_length(payloads)), axis=0
        ).tobytes()

    def near(self, payloads: pa.Array, centre: bytes) -> np.ndarray:
        direction = np.frombuffer(centre)
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + ROUNDING_MARGIN
        projections = _to_unit_vectors(payloads, len(direction)) @ direction
        same_length = pc.list_value_length(payloads).to_numpy() == len(direction)
        return same_length & (
            projections > half_angle_cosine * np.linalg.norm(direction)
        )


def deduplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.99,
    sample_size: int = 8_192,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the minimum ``vec_id`` in its connected component) and ``kept``, which is true
    for one row with that id. The codebook is fitted on at most ``sample_size`` distinct vectors,
    but every vector is indexed. Pairs at the threshold are found with probability
    ``target_recall``, and recall is higher for closer pairs. Similarity is computed in double
    precision, and no pair below the threshold is linked. Each task compares blocks of about
    ``block_rows`` by ``block_rows`` vectors at a time.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are pairs of different lengths. Repeated rows are treated as ordinary duplicates, and
    null ids sort last within their component. Other columns are ignored, and empty input returns
    no rows.
    """
    items = group_exact_duplicates(_fingerprint_embeddings(embeddings))
    nodes = distinct_nodes(items)
    codebook = _fit_codebook(nodes, threshold, target_recall, sample_size, seed)
    groups = build_candidate_groups(
        materialize(_find_candidate_entries(nodes, codebook), "close-entries")
    )

    candidates = nodes.join(broadcast_if_small(groups), "node")
    sized = candidates.withColumn("bytes", 8 * F.size("payload"))
    verified = verify_groups(sized, CosineMetric(threshold), block_rows)
    return with_duplicate_classes(items, verified).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        "kept",
    )


def _fingerprint_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    is_valid = is_finite & ((F.array_max(vector) != 0) | (F.array_min(vector) != 0))
    hashes = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    return embeddings.select(
        F.col("vec_id").alias("id"),
        vector.alias("payload"),
        F.when(is_valid, hashes).alias("fingerprint"),
    )


def _fit_codebook(
    nodes: DataFrame,
    threshold: float,
    target_recall: float,
    sample_size: int,
    seed: int,
) -> Codebook:
    num_vectors = max(nodes.count(), 1)
    row_hash = F.xxhash64("fingerprint", F.lit(seed))
    sampled = nodes.filter(
        F.pmod(row_hash, F.lit(num_vectors)) < 2 * sample_size
    ).orderBy(row_hash)
    sample = (
        sampled.select("payload")
        .limit(sample_size)
        .toArrow()["payload"]
        .combine_chunks()
    )
    vectors = (
        _to_unit_vectors(sample, _most_common_length(sample))
        if len(sample)
        else np.ones((1, 1))
    )
    return learn_codebook(vectors, num_vectors, threshold, target_recall, seed)


def _find_candidate_entries(nodes: DataFrame, codebook: Codebook) -> DataFrame:
    """Return the hash table entries that may have a Hamming neighbour in the same ``bucket``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_ENCODING):
                chunk = batch.slice(offset, _ROWS_PER_ENCODING)
                vectors = _to_unit_vectors(chunk["payload"], len(codebook.centre))
                buckets, sketches = codebook.encode(vectors)
                yield pa.record_batch(
                    {
                        "bucket": buckets.ravel(),
                        "node": chunk["node"].to_numpy().repeat(codebook.tables),
                        "sketch": matrix_to_binary(
                            sketches.repeat(codebook.tables, axis=0)
                        ),
                    }
                )

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            sketches = binary_to_matrix(batch["sketch"], "<u8")
            mask = _may_have_neighbour(buckets, sketches, codebook.radius)
            yield batch.select(["bucket", "node"]).filter(mask)

    return (
        nodes.select("node", "payload")
        .mapInArrow(encode, "bucket long, node long, sketch binary")
        .repartitionByRange("bucket", "node")
        .sortWithinPartitions("bucket")
        .mapInArrow(prune, "bucket long, node long")
    )


def _may_have_neighbour(
    buckets: np.ndarray, sketches: np.ndarray, radius: int
) -> np.ndarray:
    """Return a mask of entries that may have a same-bucket neighbour within Hamming ``radius``.

    Entries must be sorted by bucket. Oversized buckets are always kept, as are the first and last
    buckets, which may continue in other batches.
    """
    _, sizes = np.unique(buckets, return_counts=True)
    mask = np.repeat(sizes > MAX_FILTERED_BUCKET, sizes) | np.isin(
        buckets, buckets[[0, -1]]
    )
    indices = np.flatnonzero(~mask)
    for offset in range(1, MAX_FILTERED_BUCKET):
        indices = indices[buckets[indices] == buckets[indices + offset]]
        if not len(indices):
            break
        distances = np.bitwise_count(
            sketches[indices] ^ sketches[indices + offset]
        ).sum(axis=1)
        matches = indices[distances <= radius]
        mask[matches] = mask[matches + offset] = True
    return mask


def _most_common_length(vectors: pa.Array) -> int:
    return pc.mode(pc.list_value_length(vectors))[0]["mode"].as_py()


def _to_padded_matrix(
    vectors: pa.Array, min_length: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as rows of a zero-padded float64 matrix, and their original lengths.

    Each row is scaled by a power of two, which preserves cosine similarity and avoids overflow or
    underflow when squaring.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), min_length)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents), lengths


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert to unit vectors of size ``dim``, folding longer vectors by summing their chunks."""
    matrix, _ = _to_padded_matrix(vectors, dim)
    matrix = np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % dim)])
    folded = matrix.reshape(len(matrix), -1, dim).sum(axis=1)
    return folded / np.maximum(np.linalg.norm(folded, axis=1, keepdims=True), 1e-300)
