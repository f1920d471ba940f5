"""Parse CSV export records, preserving their exact text, position and field count.

Fields are comma-delimited and records end with LF or CRLF. A quoted field may contain commas, line
breaks and doubled quotes; an unclosed quote extends to the end of the file. Backslashes, and quotes
inside an unquoted field, are treated as literals.

Spark's CSV reader is unsuitable for these loads for three reasons: it does not distinguish missing
fields from empty ones, it rewrites line breaks inside quotes, and it does not expose a record's
position in its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.rows import evaluate_once
from playmart.schemas import EXPORT_FIELDS
from playmart.sources.files import (
    coalesce_small_files,
    is_archive,
    read_chunks,
    read_files,
)

SHORT_RECORD = "short_record"

MIN_BYTES_PER_TASK = 512 << 10
MAX_BYTES_PER_TASK = 128 << 20

# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"?+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED})?+{_UNQUOTED}"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD}(?:,|\r?\n))*+"{_QUOTED_CONTENT}\z'


def read_export(
    spark: SparkSession,
    source: str,
    max_whole_bytes: int = 32 << 20,
    chunk_lines: int = 20_000,
) -> DataFrame:
    """Read and parse the records of every file in ``source``; see ``parse_export``.

    Small files are coalesced and parsed without a shuffle. Records from files larger than one
    task's share of the input are repartitioned across all tasks. If any file in a directory source
    exceeds ``max_whole_bytes``, the large files are read in chunks, so their size is not limited.
    """
    files_df = read_files(spark, source)
    size = F.col("size")
    sizing_df = files_df if is_archive(source) else coalesce_small_files(files_df)
    total_bytes, max_file_bytes = (
        sizing_df.agg(F.sum(size), F.max(size)).fillna(0).first()
    )
    num_tasks = max(
        total_bytes // MAX_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    size_threshold = min(
        max(total_bytes // num_tasks, MIN_BYTES_PER_TASK), max_whole_bytes
    )

    records_df = split_records(
        files_df.filter(size <= size_threshold).coalesce(num_tasks)
    )
    if max_file_bytes > max_whole_bytes and not is_archive(source):
        chunks_df = read_chunks(spark, source, size_threshold, chunk_lines)
        records_df = records_df.unionByName(_split_chunks(chunks_df))
    elif max_file_bytes > size_threshold:
        large_file_records_df = split_records(files_df.filter(size > size_threshold))
        records_df = records_df.unionByName(
            large_file_records_df.repartition(num_tasks, "path", "position")
        )
    return parse_export(records_df)


def split_records(files_df: DataFrame) -> DataFrame:
    """Split each ``body`` into records with ``path``, ``position`` and ``raw_text``.

    The header and blank lines are skipped.
    """
    records = F.regexp_extract_all("body", F.lit(_RECORD), 0)
    return files_df.select(
        "path", F.posexplode(records).alias("position", "raw_text")
    ).filter(F.col("position") > 0)


def parse_export(records_df: DataFrame) -> DataFrame:
    """Parse records into ``EXPORT_FIELDS`` without trimming or casting, ignoring extra fields.

    ``reason`` and ``raw_text`` are populated only for records with too few fields.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "raw_text"), F.lit(f",({_FIELD})")
    )
    is_short = F.size("fields") < len(EXPORT_FIELDS)
    return records_df.withColumn("fields", evaluate_once(fields)).select(
        "path",
        "position",
        F.when(is_short, SHORT_RECORD).alias("reason"),
        F.when(is_short, F.col("raw_text")).alias("raw_text"),
        *(
            _unquote(F.get("fields", index)).alias(name)
            for index, name in enumerate(EXPORT_FIELDS)
        ),
    )


def count_records(files_df: DataFrame) -> DataFrame:
    """Add per-file counts of ``records``, ``short_records`` and ``plays``.

    A play is a complete record with a non-empty first field, so counting requires neither a
    shuffle nor field extraction.
    """
    complete_pattern = rf"\A(?:{_FIELD},){{{len(EXPORT_FIELDS) - 1}}}"
    records_with_header = F.regexp_extract_all("body", F.lit(_RECORD), 0)
    records = F.filter(records_with_header, lambda _, position: position > 0)
    complete_records = F.filter(
        "_records", lambda record: record.rlike(complete_pattern)
    )
    plays = F.filter("_complete", lambda record: ~record.rlike(r'\A(?:"")?,'))
    return (
        files_df.withColumn("_records", records)
        .withColumn("_complete", complete_records)
        .select(
            *files_df.columns,
            F.size("_records").cast("bigint").alias("records"),
            (F.size("_records") - F.size("_complete"))
            .cast("bigint")
            .alias("short_records"),
            F.size(plays).cast("bigint").alias("plays"),
        )
    )


def _split_chunks(chunks_df: DataFrame) -> DataFrame:
    """Split chunks into records, reassembling any that span chunks to match a whole-file read."""
    continuation_offset = F.col("starts_open").cast("int")
    index = F.col("index")
    segments_df = (
        lookup_join(chunks_df, _chunk_states(chunks_df), ["path", "chunk"])
        .select(
            "*",
            F.posexplode(_extract_record_fragments(F.col("starts_open"))).alias(
                "index", "piece"
            ),
        )
        .select(
            "path",
            "chunk",
            (F.col("first_position") + index - continuation_offset).alias("position"),
            F.substr(
                "piece", F.when(index < continuation_offset, 2).otherwise(1)
            ).alias("raw_text"),
            ((index < continuation_offset) | (index == F.col("open_index"))).alias(
                "is_fragment"
            ),
        )
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("chunk", "raw_text")))
    reassembled_df = (
        segments_df.filter("is_fragment")
        .groupBy("path", "position")
        .agg(F.array_join(sorted_fragments["raw_text"], "").alias("raw_text"))
    )
    unsplit_df = segments_df.filter(~F.col("is_fragment")).select(
        *reassembled_df.columns
    )
    return unsplit_df.unionByName(reassembled_df).filter(F.col("position") > 0)


def _chunk_states(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's initial quote state, first record position and unclosed fragment index.

    A task cannot know whether its chunk starts inside quotes, so it parses both cases. If they end
    in the same state, the end state is resolved; otherwise the chunk preserves or flips its initial
    state. The state after any chunk is the last resolved state with all later flips applied.
    """
    parse_results = {
        name: F.struct(
            _chunk_text(F.lit(starts_open)).rlike(_ENDS_IN_QUOTES).alias("ends_open"),
            F.size(_extract_record_fragments(F.lit(starts_open))).alias("pieces"),
        )
        for name, starts_open in {"outside": False, "inside": True}.items()
    }
    file_window = Window.partitionBy("path").orderBy("chunk")
    outside = F.col("outside.ends_open")
    inside = F.col("inside.ends_open")
    resolved_state = F.last(
        F.when(outside == inside, outside != F.col("flipped")), ignorenulls=True
    )
    num_fragments = F.when(F.col("starts_open"), F.col("inside.pieces")).otherwise(
        F.col("outside.pieces")
    )
    num_new_records = num_fragments - F.col("starts_open").cast("int")
    return (
        chunks_df.select(
            "path",
            "chunk",
            *(value.alias(name) for name, value in parse_results.items()),
        )
        .withColumn("flipped", F.count_if(outside & ~inside).over(file_window) % 2 == 1)
        .withColumn(
            "ends_open",
            resolved_state.over(file_window).eqNullSafe(True) != F.col("flipped"),
        )
        .withColumn("starts_open", F.lag("ends_open", default=False).over(file_window))
        .select(
            "path",
            "chunk",
            "starts_open",
            (F.sum(num_new_records).over(file_window) - num_new_records).alias(
                "first_position"
            ),
            F.when(F.col("ends_open"), num_fragments - 1)
            .otherwise(-1)
            .alias("open_index"),
        )
    )


def _chunk_text(starts_open: Column) -> Column:
    """Return the chunk text, prefixed with a quote if it starts inside a quoted field."""
    return F.concat(F.when(starts_open, '"').otherwise(""), "text")


def _extract_record_fragments(starts_open: Column) -> Column:
    return F.regexp_extract_all(_chunk_text(starts_open), F.lit(_RECORD), 0)


def _unquote(field: Column) -> Column:
    quoted_content = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT})', 1)
    trailing_text = F.regexp_replace(field, rf"\A{_QUOTED}", "")
    unquoted = F.concat(
        F.replace(quoted_content, F.lit('""'), F.lit('"')), trailing_text
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
