"""Read and write web pages as dictionary-compressed WARC files with deduplicated payloads."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.filesystem import qualify_path
from playmart.llm.batches import iter_chunk_slices, encode_utf8
from playmart.llm.storage import (
    create_output_folder,
    commit_manifest,
    create_file,
    new_file_name,
    open_file,
    read_manifest,
)
from playmart.llm.warc_format import (
    END_OF_BLOCK,
    begin_file,
    format_record,
    read_records,
)
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Each file's compression dictionary is trained on its first records, up to about this many bytes.
TRAINING_BYTES = 2 << 20

_CHUNK_BYTES = 4 << 20
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record and the others become revisits of it. Each task streams its pages into files
    of about ``file_bytes``. Returns the manifest: ``file``, ``records`` and ``bytes``.

    Null HTML becomes an empty payload, and long pages are never truncated. The header for a null id
    or URL is omitted; spaces and control characters in URLs are percent-encoded. Duplicates that
    share their response's id are also responses, and revisits never refer to a page with a null id.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, date)
            for batch in batches
            for chunk in iter_chunk_slices(batch["payload"], _CHUNK_BYTES)
            for page in batch[chunk].to_pylist()
        )
        while training_records := _take_records(records, TRAINING_BYTES):
            file_name = new_file_name(".warc.zst")
            record_count = 0
            with create_file(folder, file_name) as file:
                compressor = begin_file(file, training_records, compression_level)
                for record_count, record in enumerate(
                    chain(training_records, records), 1
                ):
                    file.write(compressor.compress(record))
                    if (
                        record_count >= len(training_records)
                        and file.tell() >= file_bytes
                    ):
                        break
                size = file.tell()
            yield pa.record_batch(
                [[file_name], [record_count], [size]], schema=_MANIFEST_SCHEMA
            )

    captures = _with_originals(pages, min_revisit_bytes)
    return commit_manifest(
        captures.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
        folder,
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``write_warc``, streaming one file per task.

    Returns ``page_id``, ``url``, ``record_id``, ``record_type``, ``payload_digest``, and either the
    ``payload`` or the ``refers_to_record`` that holds it. Fails on a corrupt or truncated file.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            rows, buffered_bytes, count = [], 0, 0
            with open_file(folder, entry["file"]) as file:
                for count, (headers, block) in enumerate(read_records(file), 1):
                    rows.append(_parse_record(headers, block))
                    buffered_bytes += len(block)
                    if buffered_bytes >= _CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            if count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {count} of {entry['records']} records."
                )
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    manifest = read_manifest(spark, folder)
    files = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response record without shuffling payloads.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type`` and, for revisits, the original page id in ``refers_to``.
    """
    records_with_size = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    headers = materialize(records_with_size.drop("url", "payload"), "warc-headers")
    responses = headers.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
    )
    revisits = headers.where(F.col("record_type") == "revisit").drop("payload_bytes")
    return (
        lookup_join(revisits, originals.distinct(), ["refers_to_record"])
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload ``digest`` and, for duplicate payloads, the ``original`` page."""
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        encode_utf8("html").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_ref).alias("original"), F.count("*").alias("captures"))
        .where(F.col("captures") > 1)
        .drop("captures")
    )
    return lookup_join(captures, materialize(originals, "originals"), ["digest"])


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if not is_revisit:
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_headers)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id, so that a revisit can reference a record written by another task."""
    capture_key = f"{page['page_id']} {page['url']!r} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _target_uri(page: dict) -> str | None:
    return page["url"] and _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"]
    )


def _take_records(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    batch = []
    while byte_budget > 0 and (record := next(records, None)):
        batch.append(record)
        byte_budget -= len(record)
    return batch


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = (
        block.partition(END_OF_BLOCK)[2] if headers["WARC-Type"] == "response" else None
    )
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"Record {headers['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers.get("WARC-Target-URI"),
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }
