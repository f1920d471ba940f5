"""Checksums of formatted conversations, used to verify that formatting loses and leaks no text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.llm.chat import parse_turns, extract_loss_text

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "trained"}


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute counts and digests per conversation.

    ``turns_sha256`` covers the role and text of all ``n_turns``, each followed by a newline.
    ``loss_sha256`` covers the ``loss_chars`` code points in the loss spans, after unescaping.
    ``formatted_chars`` is the length of the formatted text. Multi-part conversations are hashed
    incrementally, so they never need to be fully loaded into memory.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = formatted.select(
        "conv_id",
        "part",
        "n_parts",
        parse_turns(F.col("text")).alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    ).withColumns(
        {
            "n_turns": F.size("turns").cast("long"),
            "transcript": F.array_join(lines, ""),
            "loss_chars": F.length("trained").cast("long"),
        }
    )
    single_part = (
        parts.where(F.col("n_parts") == 1)
        .withColumns(
            {name: F.sha2(text_col, 256) for name, text_col in _DIGEST_COLUMNS.items()}
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
        )
    )
    multi_part = parts.where(F.col("n_parts") > 1).drop("turns")
    if multi_part.isEmpty():
        return single_part
    schema = to_arrow_schema(single_part.schema)
    ordered = multi_part.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return single_part.union(
        ordered.mapInArrow(
            lambda batches: _digest_parts(batches, schema), single_part.schema
        )
    )


def _digest_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        digests = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
        for part in conv_parts:
            for name in _COUNT_COLUMNS:
                counts[name] += part[name]
            for name, text_col in _DIGEST_COLUMNS.items():
                digests[name].update(part[text_col].encode())
        row = {
            "conv_id": conv_id,
            **counts,
            **{n: d.hexdigest() for n, d in digests.items()},
        }
        yield pa.RecordBatch.from_pylist([row], schema)
