"""Store a tokenized corpus as entropy-coded binary files that can be decoded in parallel.

A token store is a folder containing:

- ``frequencies.json``: the frequency table shared by all blocks, computed over the whole corpus;
- ``part-*.rans``: shards of independent blocks (see ``token_blocks``), in document order;
- ``manifest``: one checkpoint per block, with its ``file``, ``offset``, ``bytes``, ``documents``
  and ``tokens``, and the ``start`` offset of its tokens within the corpus.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from playmart.filesystem import write_text_atomically, qualify_path, read_text
from playmart.llm.batches import (
    as_list,
    iter_chunk_slices,
    lengths_to_offsets,
    encode_utf8,
)
from playmart.llm.rans import RansCoder, normalise_frequencies
from playmart.llm.storage import (
    create_output_folder,
    commit_manifest,
    create_file,
    new_file_name,
    open_file,
    read_manifest,
)
from playmart.llm.token_blocks import Block, pack_block, unpack_block
from playmart.llm.tokenizing import is_plain_byte_level, worker_encoder
from playmart.operators.ordered import scan, sum_before
from playmart.scratch import materialize

BLOCKS_PER_READING_TASK = 64

_FREQUENCIES_FILE = "frequencies.json"
_CHUNK_BYTES = 1 << 19
_CHECKPOINT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(["offset", "bytes", "documents", "tokens"], pa.int64()),
    }
)
_TOKENIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.binary(), "token": pa.int64(), "count": pa.int64()}
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int = 0,
    block_tokens: int = 1 << 20,
    shard_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and write the token ids by ascending ``doc_id``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. Texts are tokenized once, and only their token
    ids are shuffled. ``folder`` must be new. Returns the manifest.

    A null or empty text produces only the EOS token, and a block grows as needed to fit a long one.
    Null ``doc_id`` values sort last. Rows with a duplicate ``doc_id`` are all written, ordered by a
    hash of their tokens. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    definition = read_text(spark, tokenizer_file)
    vocab_size = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
    folder = create_output_folder(spark, folder)

    tokenized = _tokenize(documents, definition, eos_id, vocab_size, id_type)
    tokenized = materialize(tokenized, "token-ids", compression="zstd")
    totals = (
        tokenized.where(F.col("token").isNotNull())
        .groupBy("token")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[eos_id] = 1
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    frequencies = normalise_frequencies(counts)
    write_text_atomically(
        spark, f"{folder}/{_FREQUENCIES_FILE}", json.dumps(frequencies.tolist())
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tokenization is complete, so release the cached encoder to free memory for the shard.
        worker_encoder.cache_clear()
        blocks = _iter_blocks(batches, id_type, block_tokens)
        if first_block := next(blocks, None):
            yield _write_shard(
                chain([first_block], blocks), folder, RansCoder(frequencies)
            )

    parallelism = min(
        spark.sparkContext.defaultParallelism, counts.sum() / block_tokens
    )
    num_shards = math.ceil(max(counts.sum() / shard_tokens, parallelism))
    sort_keys = [F.col("doc_id").asc_nulls_last(), "ids_hash"]
    checkpoints = (
        tokenized.where(F.col("token").isNull())
        .select(
            "doc_id", "ids", F.xxhash64("ids").alias("ids_hash"), "_metadata.row_index"
        )
        # The row index reduces skew by letting heavily duplicated rows span multiple shards.
        .repartitionByRange(num_shards, *sort_keys, "row_index")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(_CHECKPOINT_SCHEMA))
    )
    checkpoints = materialize(checkpoints, "checkpoints")
    manifest = scan(
        checkpoints, [], ["file", "offset"], start=sum_before(F.col("tokens"))
    )
    return commit_manifest(manifest, folder)


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode and validate every block of a token store in parallel.

    Returns one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens``,
    ``ids_crc32`` (over its token ids as little-endian 32-bit integers) and, optionally, ``ids``.
    """
    folder = qualify_path(spark, folder)
    frequencies = np.array(
        json.loads(read_text(spark, f"{folder}/{_FREQUENCIES_FILE}"))
    )
    schema = (
        _DOCUMENT_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else _DOCUMENT_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for checkpoint in (row for batch in batches for row in batch.to_pylist()):
            with open_file(folder, checkpoint["file"]) as file:
                block = unpack_block(
                    file.read_at(checkpoint["bytes"], checkpoint["offset"]), coder
                )
            offsets = lengths_to_offsets(block.lengths)
            ids = [block.tokens[start:end] for start, end in pairwise(offsets)]
            starts = checkpoint["start"] + offsets[:-1]
            checksums = list(map(zlib.crc32, ids))
            columns = [block.doc_ids, starts, np.diff(offsets), checksums]
            if with_ids:
                columns.append(
                    pa.ListArray.from_arrays(offsets, block.tokens.astype(np.int32))
                )
            yield pa.record_batch(columns, schema=schema)

    manifest = read_manifest(spark, folder)
    num_tasks = max(
        manifest.count() // BLOCKS_PER_READING_TASK,
        spark.sparkContext.defaultParallelism,
    )
    return manifest.repartitionByRange(num_tasks, "start").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _tokenize(
    documents: DataFrame, definition: str, eos_id: int, vocab_size: int, id_type: str
) -> DataFrame:
    """Return (``doc_id``, ``ids``) rows, followed in each partition by (``token``, ``count``) rows."""
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    by_pieces = is_plain_byte_level(definition)
    eos_bytes = np.array([eos_id], id_type).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = worker_encoder(broadcast_definition.value, id_type, by_pieces)
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids = [
                    encoded + eos_bytes
                    for encoded in encoder.encode(as_list(batch["text"][chunk]))
                ]
                np.add.at(counts, np.frombuffer(b"".join(ids), id_type), 1)
                doc_ids = batch["doc_id"][chunk]
                nulls = [None] * len(ids)
                yield pa.record_batch(
                    [doc_ids, ids, nulls, nulls], schema=_TOKENIZED_SCHEMA
                )
        seen_ids = np.flatnonzero(counts)
        nulls = [None] * len(seen_ids)
        yield pa.record_batch(
            [nulls, nulls, seen_ids, counts[seen_ids]], schema=_TOKENIZED_SCHEMA
        )

    texts = documents.select(
        F.col("doc_id").cast("long"),
        encode_utf8(F.make_valid_utf8("text")).alias("text"),
    )
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_TOKENIZED_SCHEMA))


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], id_type: str, block_tokens: int
) -> Iterator[Block]:
    """Group consecutive documents into blocks, closing each once it reaches ``block_tokens``."""
    bytes_per_id = np.dtype(id_type).itemsize
    documents = (
        document
        for batch in batches
        for document in zip(batch["doc_id"].to_pylist(), as_list(batch["ids"]))
    )
    for first_document in documents:
        buffer = [first_document]
        buffered_bytes = len(first_document[1])
        while buffered_bytes < block_tokens * bytes_per_id and (
            document := next(documents, None)
        ):
            buffer.append(document)
            buffered_bytes += len(document[1])
        doc_ids, ids = zip(*buffer)
        lengths = np.array([len(encoded) // bytes_per_id for encoded in ids])
        yield Block(doc_ids, lengths, np.frombuffer(b"".join(ids), id_type))


def _write_shard(
    blocks: Iterator[Block], folder: str, coder: RansCoder
) -> pa.RecordBatch:
    file_name, rows = new_file_name(".rans"), []
    with create_file(folder, file_name) as file:
        for block in blocks:
            packed = pack_block(block, coder)
            rows.append(
                (
                    file_name,
                    file.tell(),
                    len(packed),
                    len(block.doc_ids),
                    len(block.tokens),
                )
            )
            file.write(packed)
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_CHECKPOINT_SCHEMA
    )
