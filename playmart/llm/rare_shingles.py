"""Exact prefix filtering for texts that skew a similarity index because they share a passage.

Two texts with Jaccard similarity ``t`` each lack at most a fraction ``1 - t`` of the other's
shingles, so under any global ordering at most that fraction precedes their first common shingle.
With the rarest shingles first, a frequent passage only groups texts that contain little else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.minhash import shingle_batches

# Number of hash bits used to index the counters, which fixes the broadcast at 8 MiB for any corpus.
# Collisions overestimate shingle frequencies but never cause a missed link.
COUNTER_BITS = 20


def rare_shingle_buckets(
    texts: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return (``bucket``, ``node``) rows where any two similar ``payload`` texts share a bucket.

    ``texts`` is scanned twice: once to count shingles and once to select each text's prefix.
    """
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        _count_shingles(texts, shingle_size)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        frequency_order = np.argsort(
            broadcast_counts.value[_counter_indices(shingles)], kind="stable"
        )
        return shingles[
            frequency_order[: len(shingles) - int(threshold * len(shingles)) + 1]
        ]

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, shingle_sets in shingle_batches(batches, shingle_size):
            prefixes = list(map(select_prefix, shingle_sets))
            nodes = chunk["node"].to_numpy().repeat(list(map(len, prefixes)))
            yield pa.record_batch(
                {"bucket": np.concatenate(prefixes).view(np.int64), "node": nodes}
            )

    return texts.select("node", "payload").mapInArrow(
        assign_buckets, "bucket long, node long"
    )


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - COUNTER_BITS)).astype(np.intp)


def _count_shingles(texts: DataFrame, shingle_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for _, shingle_sets in shingle_batches(batches, shingle_size):
            np.add.at(counts, _counter_indices(np.concatenate(shingle_sets)), 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"counter": nonzero_indices, "n": counts[nonzero_indices]}
        )

    partial_counts = texts.select("payload").mapInArrow(
        count_partition, "counter long, n long"
    )
    totals = partial_counts.groupBy("counter").sum("n").toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
