"""Near-duplicate detection: an n-gram Jaccard self-join using a MinHash LSH forest.

Each tree is a prefix trie over a separate slice of the signatures (Bawa et al., "LSH Forest:
Self-Tuning Indexes for Similarity Search", 2005). Trees are stored as sorted leaves, so texts with
a common prefix are adjacent and an oversized branch simply spans several partitions. Matching
starts with full labels, and the required prefix is shortened until the target recall is reached
for the corpus's estimated similarity distribution. Candidates that share a prefix are then
verified with exact Jaccard similarity.

Boilerplate shared by many texts puts a fixed fraction of them under one prefix, however different
they are otherwise. Oversized branches are therefore split with ``rare_shingles`` first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import (
    as_list,
    matrix_to_binary,
    binary_to_matrix,
    encode_utf8,
)
from playmart.llm.documents import document_key, replicate_documents
from playmart.llm.links import (
    BLOCK_ROWS,
    ROUNDING_MARGIN,
    build_candidate_groups,
    group_exact_duplicates,
    distinct_nodes,
    compute_intersection_sizes,
    verify_groups,
    with_duplicate_classes,
)
from playmart.llm.minhash import shingle_set, shingle_batches, signatures
from playmart.llm.rare_shingles import rare_shingle_buckets
from playmart.operators.joins import broadcast_if_small, lookup_join
from playmart.scratch import materialize

_DIGIT_BYTES = 2


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters: number of trees, MinHash digits per label, and target recall.

    Branches with more than ``crowded_above`` texts are split, with no loss of recall.
    """

    trees: int = 32
    depth: int = 8
    target_recall: float = 0.99999
    seed: int = 0
    crowded_above: int = 256

    def recall(self, similarity: float, prefix_len: int) -> float:
        """Return the probability that two texts share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    def prefix_for(self, histogram: Mapping[float, int]) -> int:
        """Return the longest prefix length meeting the target recall for a similarity histogram."""
        min_pairs = self.target_recall * sum(histogram.values())
        for prefix_len in range(self.depth, 0, -1):
            if (
                sum(n * self.recall(sim, prefix_len) for sim, n in histogram.items())
                >= min_pairs
            ):
                return prefix_len
        raise ValueError("The forest needs more trees to reach its target recall.")


@dataclass(frozen=True)
class JaccardMetric:
    """Jaccard similarity over shingle sets of UTF-8 texts; 1 - similarity is a distance metric."""

    threshold: float
    shingle_words: int

    def linked(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return (
            _jaccard_similarities(self._sets(payloads), left, right) >= self.threshold
        )

    def centre(self, payloads: pa.Array) -> bytes:
        """Return the serialized set of shingles that occur in more than half of the texts."""
        shingles, doc_freqs = np.unique(
            np.concatenate(self._sets(payloads)), return_counts=True
        )
        return shingles[2 * doc_freqs > len(payloads)].tobytes()

    def near(self, payloads: pa.Array, centre: bytes) -> np.ndarray:
        sets = [np.frombuffer(centre, np.uint64), *self._sets(payloads)]
        (similarities,) = _jaccard_similarities(
            sets, np.arange(1), np.arange(1, len(sets))
        )
        return similarities >= (1 + self.threshold) / 2 + ROUNDING_MARGIN

    def _sets(self, payloads: pa.Array) -> list[np.ndarray]:
        return [shingle_set(text, self.shingle_words) for text in as_list(payloads)]


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LSHForestConfig = LSHForestConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, its ``key``, ``n_links`` (the number of other
    documents directly linked to it), ``class_id`` (the minimum ``doc_id`` in its connected
    component) and ``kept``, which is true for one row with that id. The threshold is inclusive,
    and pairs below it are never linked. Tasks compare blocks of about ``block_rows`` texts per side.

    Null and empty texts are never linked. A text shorter than one shingle links only to texts with
    the same words, and a text with no words only to its exact duplicates. Long texts are not
    truncated. Repeated rows count as ordinary duplicates, and rows with a null id sort last in
    their class. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        document_key().alias("key"), encode_utf8("text").alias("payload")
    )
    items = group_exact_duplicates(_compute_signatures(texts, shingle_words, forest))
    nodes = distinct_nodes(items)

    min_prefix_len = forest.prefix_for({threshold: 1})
    leaves = materialize(
        _find_candidate_leaves(nodes, forest, min_prefix_len), "leaves"
    )
    prefix_len = forest.prefix_for(
        _estimate_similarity_histogram(leaves, items, threshold, forest)
    )
    bucket = F.xxhash64(F.substring("label", 1, _DIGIT_BYTES * (1 + prefix_len)))
    branches = leaves.select(bucket.alias("bucket"), "node")

    metric = JaccardMetric(threshold, shingle_words)
    groups = build_candidate_groups(
        _split_oversized_branches(branches, nodes, texts, metric, forest.crowded_above)
    )
    verified = verify_groups(_with_texts(groups, nodes, texts), metric, block_rows)
    classes = with_duplicate_classes(items.withColumn("id", F.col("key.id")), verified)
    return classes.select(
        F.col("id").alias("doc_id"), "key", "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate documents to one row per ``jaccard_join`` class, preserving all columns."""
    classes = jaccard_join(documents, threshold, shingle_words)
    return replicate_documents(
        documents, classes.filter(F.col("n_links") > 0), F.col("kept").cast("int")
    )


def _jaccard_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    sizes = np.array([len(shingles) for shingles in sets])
    intersection_sizes = compute_intersection_sizes(sets, left, right)
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)


def _compute_signatures(
    texts: DataFrame, shingle_words: int, forest: LSHForestConfig
) -> DataFrame:
    """Compute each text's MinHash ``signature`` and shingle set ``fingerprint`` (null if empty)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_batches(batches, shingle_words):
            fingerprints = [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets]
            digits = signatures(sets, forest.trees * forest.depth, forest.seed)
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "signature": matrix_to_binary(digits),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        hash_batches, f"key {key_type}, fingerprint binary, signature binary"
    )


def _find_candidate_leaves(
    nodes: DataFrame, forest: LSHForestConfig, min_prefix_len: int
) -> DataFrame:
    """Sort the trie leaves and keep those that may share a prefix of ``min_prefix_len`` digits.

    Each ``label`` starts with its tree index. ``matched`` is the length of the common prefix with
    the preceding leaf, ``neighbour``. The first and last rows of a batch are always kept, because
    their neighbours are in other batches.
    """
    width = _DIGIT_BYTES * forest.depth
    labels = [
        F.concat(
            F.lit(n.to_bytes(_DIGIT_BYTES)),
            F.substring("signature", 1 + n * width, width),
        )
        for n in range(forest.trees)
    ]

    def prune_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digits = binary_to_matrix(batch["label"], "<u2")
            node_ids = batch["node"].to_numpy()
            prefix_lens = np.logical_and.accumulate(
                digits[1:] == digits[:-1], axis=1
            ).sum(axis=1)
            matched_digits = np.concatenate([[0], prefix_lens]) - 1
            matches_previous = matched_digits >= min_prefix_len
            keep_mask = matches_previous | np.append(matches_previous[1:], True)
            keep_mask[0] = True
            neighbours = pa.array(np.roll(node_ids, 1), mask=~matches_previous)
            batch = batch.append_column("neighbour", neighbours)
            yield batch.append_column("matched", pa.array(matched_digits)).filter(
                keep_mask
            )

    return (
        nodes.select(F.explode(F.array(*labels)).alias("label"), "node")
        .repartitionByRange("label", "node")
        .sortWithinPartitions("label")
        .mapInArrow(
            prune_leaves, "label binary, node long, neighbour long, matched long"
        )
    )


def _estimate_similarity_histogram(
    leaves: DataFrame, items: DataFrame, threshold: float, forest: LSHForestConfig
) -> Mapping[float, int]:
    """Estimate a conservative similarity histogram for the corpus's near-duplicate pairs.

    Each text is paired with the trie neighbour that shares its shortest prefix. Similarity is
    estimated as the fraction of matching signature digits, minus three standard errors.
    """
    probes = (
        leaves.filter(F.col("neighbour").isNotNull())
        .groupBy(F.col("node").alias("probe"))
        .agg(F.min_by("neighbour", "matched").alias("neighbour"))
        .select("probe", F.explode(F.array("probe", "neighbour")).alias("row"))
    )

    @F.arrow_udf("double")
    def estimate_similarity(pairs: pa.Array) -> pa.Array:
        digits = binary_to_matrix(pairs.flatten(), "<u2")
        return pa.array((digits[::2] == digits[1::2]).mean(axis=1))

    estimates = (
        lookup_join(
            items, broadcast_if_small(materialize(probes, "probes")), ["row"], "inner"
        )
        .groupBy("probe")
        .agg(F.collect_list("signature").alias("pair"))
        .groupBy(estimate_similarity("pair"))
        .count()
    )
    margin = 3 * math.sqrt(threshold * (1 - threshold) / (forest.trees * forest.depth))
    histogram: Counter[float] = Counter()
    for estimate, n_pairs in estimates.collect():
        if estimate + margin >= threshold:
            histogram[max(estimate - margin, threshold)] += n_pairs
    return histogram or {threshold: 1}


def _split_oversized_branches(
    branches: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    metric: JaccardMetric,
    max_size: int,
) -> DataFrame:
    """Rebucket the texts in branches larger than ``max_size`` by their rarest shingles."""
    oversized = (
        branches.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_size)
        .select("bucket")
    )
    oversized = materialize(oversized, "crowded-branches")
    if oversized.isEmpty():
        return branches
    oversized = broadcast_if_small(oversized)
    members = (
        lookup_join(branches, oversized, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )
    members = _with_texts(materialize(members, "crowd"), nodes, texts).select(
        "node", "payload"
    )
    members = materialize(members, "crowd-texts")
    rebucketed = rare_shingle_buckets(members, metric.threshold, metric.shingle_words)
    small_branches = lookup_join(branches, oversized, ["bucket"], "left_anti")
    return small_branches.unionByName(materialize(rebucketed, "rare-shingles"))


def _with_texts(selected: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each ``selected`` node to its text, deduplicating repeated source rows."""
    lookup = nodes.select("key", "node", "copies").join(
        broadcast_if_small(selected), "node"
    )
    joined = lookup_join(
        texts, broadcast_if_small(materialize(lookup, "wanted")), ["key"], "inner"
    )
    return joined.dropDuplicates(["node"]).withColumn("bytes", F.length("payload"))
