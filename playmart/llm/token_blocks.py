"""Binary format for a block of token ids. A shard file is a sequence of these blocks.

All numbers are little-endian::

    magic "rANS" | documents u32 | body bytes u64 | CRC-32 of body u32 | CRC-32 of ids u32
    body: (doc_id i64, has_id u8, tokens u32) for each document | lane states i64 | words u32

The first checksum detects corruption before decoding. The second is computed over the token ids as
32-bit integers, so it also detects a mismatched frequency table.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from playmart.llm.rans import RansCoder

MAGIC = b"rANS"

_HEADER_FORMAT = "<4sIQII"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])


class Block(NamedTuple):
    """A group of complete documents: their ids, token counts and concatenated tokens."""

    doc_ids: Sequence[int | None]
    lengths: np.ndarray
    tokens: np.ndarray


def pack_block(block: Block, coder: RansCoder) -> bytes:
    entries = [
        (doc_id or 0, doc_id is not None, length)
        for doc_id, length in zip(block.doc_ids, block.lengths)
    ]
    body = np.array(entries, _ENTRY_DTYPE).tobytes() + coder.encode(block.tokens)
    checksums = zlib.crc32(body), zlib.crc32(block.tokens.astype("<u4"))
    return (
        struct.pack(_HEADER_FORMAT, MAGIC, len(entries), len(body), *checksums) + body
    )


def unpack_block(data: bytes, coder: RansCoder) -> Block:
    magic, doc_count, body_bytes, body_checksum, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, data
    )
    body = data[struct.calcsize(_HEADER_FORMAT) :]
    if magic != MAGIC or len(body) != body_bytes or zlib.crc32(body) != body_checksum:
        raise ValueError("A block of token ids is damaged.")
    entries = np.frombuffer(body, _ENTRY_DTYPE, doc_count)
    tokens = coder.decode(body[entries.nbytes :], int(entries["tokens"].sum()))
    if zlib.crc32(tokens) != ids_checksum:
        raise ValueError("A block does not decode to the ids that were written.")
    doc_ids = np.where(entries["has_id"], entries["doc_id"], None).tolist()
    return Block(doc_ids, entries["tokens"], tokens)
