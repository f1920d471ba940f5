"""Mix sources to target weights by sampling whole documents to fit each source's budget.

Each source is repeated in full as many times as its target allows. Filling the remainder is a
subset-sum problem, solved on a histogram of exact document lengths, which stays small regardless of
source size. A seeded ordering then determines which documents of each length are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.documents import document_key, replicate_documents
from playmart.llm.knapsack import fit_budget
from playmart.operators.joins import lookup_join
from playmart.operators.ordered import rows_before, scan, with_consecutive_id
from playmart.scratch import materialize

_WORD_PATTERN = r"[\x21-\x{10FFFF}\x00-\x08\x0E-\x1F]+"


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document, given a ``weight`` per ``source``.

    The budget is ``budget_share`` of the total ``size``, which defaults to the whitespace-delimited
    word count. Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed to the other sources by weight. Returns one row per document: ``doc_id``, ``key``,
    ``source``, ``size``, ``source_size``, the source's ``target``, ``times`` and ``taken``
    (``times * size``). Each source meets its rounded target to within half its longest document.
    The result is deterministic for a given seed, regardless of row order or partitioning.

    A null source is treated as a regular source. Sources without a positive weight are not sampled,
    and multiple weights for a source are summed. Null and empty texts have size 0 and are not
    sampled; long texts are never truncated. Duplicate rows and rows with a null id are treated as
    regular rows. Other columns are ignored, and empty input produces empty output.
    """
    size = F.regexp_count("text", F.lit(_WORD_PATTERN)) if size is None else size
    doc_sizes = documents.select(
        document_key().alias("key"),
        _source_join_key(),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "key")), "sizes"
    )
    histogram = materialize(doc_sizes.groupBy("origin", "size").count(), "lengths")
    targets = _compute_source_targets(histogram, weights, budget_share, max_repeats)
    quotas = materialize(
        _compute_quotas(histogram.join(targets, "origin"), seed), "quotas"
    )

    ranked = scan(doc_sizes, ["origin", "size"], ["draw"], rank=rows_before())
    n_copies = F.col("passes") + (F.col("rank") < F.col("quota")).cast("long")
    return lookup_join(ranked, quotas, ["origin", "size"]).select(
        F.col("key.id").alias("doc_id"),
        "key",
        "origin.source",
        "size",
        "source_size",
        "target",
        n_copies.alias("times"),
        (n_copies * F.col("size")).alias("taken"),
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample documents according to ``plan_mixture``, preserving all columns."""
    plan = plan_mixture(documents, weights, **options)
    return replicate_documents(documents, plan, F.col("times"), _source_join_key())


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources in code point order, nulls last."""
    sources = documents.select(
        F.col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    numbered = with_consecutive_id(
        materialize(sources, "sources"), "number", sources.columns, -1
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return numbered.select(
        "source", weights[F.col("number") % len(weight_cycle)].alias("weight")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Raise the target per unit weight until the budget is allocated or every source is capped."""
    source_sizes = histogram.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left"), "weighted-sources"
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = max_repeats * F.col("source_size")

    scale = 0.0
    while True:
        is_capped = scale * weight >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = F.least(scale * weight, cap.cast("double"))
            return sources.select("origin", "source_size", target.alias("target"))
        scale = next_scale


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``passes`` and the ``quota`` of extra documents per source and size."""

    def compute_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        sizes = source["size"].to_numpy()
        counts = source["count"].to_numpy()
        source_size = source["source_size"][0].as_py()
        target = source["target"][0].as_py()
        passes, remaining = divmod(round(target), max(source_size, 1))
        non_empty = sizes > 0
        quotas = np.zeros_like(counts)
        if remaining:
            rng = np.random.default_rng([seed, source_size])
            quotas[non_empty] = fit_budget(
                sizes[non_empty], counts[non_empty], remaining, rng
            )
        source = source.append_column("passes", pa.array(passes * non_empty))
        return source.append_column("quota", pa.array(quotas))

    schema = f"{histogram.schema.toDDL()}, passes long, quota long"
    return histogram.groupBy("origin").applyInArrow(compute_source_quotas, schema)
