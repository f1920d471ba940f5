"""WARC 1.1 record serialization and the ``.warc.zst`` file layout.

A file starts with a skippable frame that holds a Zstandard dictionary. Each record follows in its
own frame, so it can be read independently while still benefiting from the shared dictionary.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic number of the dictionary frame, from the IIPC proposal for Zstandard in WARC.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
VERSION_LINE = b"WARC/1.1\r\n"
END_OF_BLOCK = b"\r\n\r\n"

MAX_DICTIONARY_BYTES = 110 << 10

_FRAME_HEADER = "<II"
_MIN_TRAINING_SAMPLES = 8


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION_LINE, lines.encode(), b"\r\n", block, END_OF_BLOCK])


def begin_file(
    file: BinaryIO, records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressor:
    """Train a dictionary on ``records``, write its frame, and return a compressor that uses it."""
    size = min(max(sum(map(len, records)) // 32, 1_024), MAX_DICTIONARY_BYTES)
    samples = list(records) * -(-_MIN_TRAINING_SAMPLES // len(records))
    dictionary = zstandard.train_dictionary(
        size, samples, k=200, d=8, split_point=1.0, level=level
    )
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    file.write(
        struct.pack(_FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
    )
    return zstandard.ZstdCompressor(level, dict_data=dictionary, write_checksum=True)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in a file."""
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("The file does not start with a dictionary frame.")
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True), 1 << 16
    )
    while first_line := stream.readline():
        if first_line != VERSION_LINE:
            raise ValueError(f"Not the start of a record: {first_line[:40]!r}")
        headers = {}
        while line := stream.readline().removesuffix(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(len(END_OF_BLOCK)) != END_OF_BLOCK:
            raise ValueError(f"Record {headers['WARC-Record-ID']} is cut off.")
        yield headers, block
