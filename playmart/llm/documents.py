"""Filter or replicate full documents based on decisions computed on narrow tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import broadcast_if_small, lookup_join
from playmart.scratch import materialize


def document_key() -> Column:
    """Build a join key that handles null or reused ``doc_id`` values. Duplicates share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    )


def replicate_documents(
    documents: DataFrame, decisions: DataFrame, num_copies: Column, *extra_keys: Column
) -> DataFrame:
    """Emit each document ``num_copies`` times, based on the ``decisions`` row with its ``key``.

    Only overrides of the default of one copy are joined, so texts are not shuffled when there are
    few overrides. Copy counts are summed across rows that share a key, unless they differ in
    ``extra_keys``: any other inputs to the decisions, as named expressions valid on both tables.
    """
    totals = decisions.groupBy(F.struct("key", *extra_keys).alias("key")).agg(
        F.count("*").alias("rows"), F.sum(num_copies).alias("times")
    )
    overrides = materialize(
        totals.filter(F.col("rows") != F.col("times")), "exceptions"
    )
    join_key = F.struct(document_key().alias("key"), *extra_keys).alias("key")
    keyed = documents.select(join_key, F.struct("*").alias("document"))
    joined = lookup_join(keyed, broadcast_if_small(overrides), ["key"])
    duplicated = F.coalesce("rows", F.lit(1)) > 1
    if not overrides.filter(duplicated).isEmpty():
        joined = joined.filter(~duplicated).union(
            joined.filter(duplicated).dropDuplicates(["key"])
        )
    copies = F.array_repeat(F.lit(0), F.coalesce("times", F.lit(1)).cast("int"))
    return joined.select("document", F.explode(copies)).select("document.*")
