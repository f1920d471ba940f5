"""Compute word shingles and MinHash signatures for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from playmart.llm.batches import as_list, iter_chunk_slices, lengths_to_offsets
from playmart.llm.words import split_words

_CHUNK_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``shingle_size`` words.

    A text with fewer words, or none at all, yields a single shingle unless it is empty.
    """
    words = split_words(text) or [text] * bool(text)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, min(shingle_size, len(words))):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield bounded-size chunks of rows with the ``shingle_set`` of each row's ``payload``."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["payload"], _CHUNK_BYTES):
            chunk = batch[chunk_slice]
            yield chunk, [
                shingle_set(text, shingle_size) for text in as_list(chunk["payload"])
            ]


def signatures(
    sets: Sequence[np.ndarray], n_permutations: int, seed: int
) -> np.ndarray:
    """Return each set's MinHash signature, with one 16-bit value per random permutation."""
    padded_sets = [
        members if len(members) else np.zeros(1, np.uint64) for members in sets
    ]
    offsets = lengths_to_offsets([len(members) for members in padded_sets])[:-1]
    values = (np.concatenate(padded_sets) >> 32).astype(np.uint32) | 1
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=n_permutations, dtype=np.uint32
        )
        | 1
    )
    permuted = np.empty_like(values)
    min_hashes = np.empty((n_permutations, len(sets)), np.uint32)
    for multiplier, minima in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets, out=minima
        )
    return (min_hashes.T * _HASH_MULTIPLIER >> 48).astype("<u2")
