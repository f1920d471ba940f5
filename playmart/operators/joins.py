"""Joins of a large, skewed table with a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000

# Hashes are broadcast as a bounded-size Bloom filter, whose false positive rate is high above this.
MAX_BROADCAST_HASHES = 32 * MAX_BROADCAST_ROWS

_KEY_HASH = "_key_hash"


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within the row limit.

    This avoids shuffling the wide side of a join. Above the limit, Spark shuffles both sides.
    """
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys`` without concentrating a hot key of ``fact_df`` in a single task.

    There is no broadcast hint: Spark broadcasts the lookup only if its estimated or measured
    size is under the session's threshold. Otherwise both sides are shuffled and adaptive query
    execution (AQE) splits skewed partitions. It can do that only when both sides come directly from
    a shuffle and nothing downstream relies on their partitioning, which is not the case when the
    lookup was just aggregated by the same keys, or the result is about to be. Adding a hash of the
    keys to the join keys gives the join its own partitioning, so skew handling still applies.

    Null keys never match.
    """
    fact_types = dict(fact_df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    mismatched = [key for key in keys if fact_types[key] != lookup_types[key]]
    if mismatched:
        raise TypeError(
            f"Join keys must have the same type on both sides: {mismatched}"
        )
    key_hash = F.xxhash64(*keys)
    return (
        fact_df.withColumn(_KEY_HASH, key_hash)
        .join(lookup_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears at least once in ``other``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def unknown_to(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other`` (anti join). Keys with a null never match."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_hash`` may be in ``hashes`` and definite non-matches.

    ``hashes`` is a materialized column of 64-bit integers, broadcast as a Bloom filter to avoid
    shuffling ``df``. Only the first result needs an exact comparison. If there are too many hashes
    to broadcast, it contains all rows.
    """
    if hashes.count() > MAX_BROADCAST_HASHES:
        return df, df.limit(0)
    word_index, bitmask = _bloom_filter_bits(F.col(*hashes.columns))
    bloom_filter = F.broadcast(
        hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    word_index, bitmask = _bloom_filter_bits(key_hash)
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bloom_filter_bits(key_hash: Column) -> tuple[Column, Column]:
    """Map a hash to the index of a 64-bit word and a bitmask with up to three bits set."""
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            shifted_hash.bitwiseAND(63).cast("int"),
        )
        for shifted_hash in (F.shiftright(key_hash, shift) for shift in (46, 52, 58))
    )
    return F.pmod(key_hash, MAX_BROADCAST_ROWS), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
