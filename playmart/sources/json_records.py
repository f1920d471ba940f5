"""Strict parsing of JSON log lines and song files into declared columns.

A record is valid if it is exactly one JSON object whose numeric fields hold null or numbers that
fit their type. Keys are case-sensitive; missing keys yield null and unknown keys are ignored.
"""

from __future__ import annotations

import json
import math
import re
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.filesystem import read_text
from playmart.operators.rows import evaluate_once
from playmart.schemas import EVENT_FIELDS, LOG_JSON_PATHS, SONG_FIELDS, source_name
from playmart.sources.files import is_archive, read_tiny_files

BLANK = "blank"
NOT_OBJECT = "not_object"
BAD_NUMBER = "bad_number"

LOG_KEYS = {column: source_name(column) for column in EVENT_FIELDS}
SONG_KEYS = {column: column for column in SONG_FIELDS}

_TOP_LEVEL_KEY = re.compile(r"\$\['([^']*)'\]")
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Randomized so that an input record cannot spoof the sentinel.
_ENVELOPE = f"_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mistyped",
}


def read_songs(
    spark: SparkSession, source: str, suffix: str = "", prefix: str = ""
) -> DataFrame:
    """Read and parse the song files in ``source`` whose paths match ``prefix`` and ``suffix``."""
    return parse_song_files(read_tiny_files(spark, source, suffix, prefix))


def parse_log_lines(
    lines: DataFrame, keys: Mapping[str, str] = LOG_KEYS, keep_blank: bool = False
) -> DataFrame:
    """Parse the ``line`` column into the staged event columns; see ``parse_records``."""
    return parse_records(lines, "line", EVENT_FIELDS, keys, keep_blank)


def parse_song_files(files: DataFrame) -> DataFrame:
    """Parse the ``body`` column into the staged song columns; see ``parse_records``."""
    return parse_records(files, "body", SONG_FIELDS, SONG_KEYS)


def parse_records(
    records: DataFrame,
    text_column: str,
    column_types: Mapping[str, str],
    keys: Mapping[str, str],
    keep_blank: bool = False,
) -> DataFrame:
    """Parse JSON into typed columns, using ``keys`` to map each column to a top-level JSON key.

    The added ``reason`` column is null for valid records. Otherwise it names the error, ``raw_text``
    keeps the record for repair, and the typed columns are undefined. ``text_column`` is dropped.
    """
    raw = F.col(text_column)
    parsed = records if keep_blank else records.filter(~is_blank(raw))

    values = dict.fromkeys(column_types, F.lit(None))
    has_bad_number = F.lit(False)
    for index, group in enumerate(_split_into_unique_key_groups(keys)):
        envelope = f"_envelope_{index}"
        parsed = parsed.withColumn(
            envelope, evaluate_once(_parse_enveloped(raw, group, column_types))
        )
        values |= {
            column: F.expr(f"get({envelope}.items, 0).{column}") for column in group
        }
        has_bad_number |= F.col(f"{envelope}.mistyped").isNotNull()
    for column in keys:
        if _get_parse_type(column_types[column]) == "double":
            has_bad_number |= _overflows(values[column], column_types[column])

    items = F.col("_envelope_0.items")
    is_single_object = (
        (F.size(items) == 2) & F.get(items, 0).isNotNull() & F.get(items, 1)[_ENVELOPE]
    )
    # Spark reports an invalid string escape the same way as a type mismatch, so recheck the syntax.
    error_reason = F.when(F.json_object_keys(raw).isNull(), NOT_OBJECT).otherwise(
        BAD_NUMBER
    )
    reason = (
        F.when(is_single_object, F.when(has_bad_number, error_reason))
        .when(is_blank(raw), BLANK)
        .otherwise(NOT_OBJECT)
    )
    typed_columns = (
        values[name].try_cast(data_type).alias(name)
        for name, data_type in column_types.items()
    )
    validated = parsed.select(*records.columns, reason.alias("reason"), *typed_columns)
    return validated.withColumn(
        "raw_text", F.when(F.col("reason").isNotNull(), raw)
    ).drop(text_column)


def is_blank(text: Column) -> Column:
    """Check whether a record is empty or whitespace-only. Loads skip such records silently."""
    return ~text.rlike(r"\S")


def read_log_keys(spark: SparkSession, json_paths: str) -> dict[str, str]:
    """Map event columns to log keys from a positional list of paths such as ``$['firstName']``.

    The list is a JSON document ``{"jsonpaths": [...]}``, or a Parquet table of ``ordinal`` and
    ``json_path``. Columns whose path is missing or in any other format are omitted.
    """
    if is_archive(json_paths):
        paths_df = spark.read.schema(LOG_JSON_PATHS.ddl).parquet(json_paths)
        paths = dict(
            paths_df.filter(F.col("ordinal").between(1, len(EVENT_FIELDS))).collect()
        )
    else:
        paths = dict(
            enumerate(json.loads(read_text(spark, json_paths))["jsonpaths"], start=1)
        )
    return {
        column: match[1]
        for ordinal, column in enumerate(EVENT_FIELDS, start=1)
        if (match := _TOP_LEVEL_KEY.fullmatch(paths.get(ordinal) or ""))
    }


def _parse_enveloped(
    raw: Column, keys: Mapping[str, str], column_types: Mapping[str, str]
) -> Column:
    """Parse a record as the first element of a JSON array whose second element is a sentinel.

    Spark's parser stops after the first value and ignores trailing content. Inside the array,
    trailing content either causes a syntax error or displaces the sentinel.
    """
    raw = _quote_numbers(
        raw, [key for name, key in keys.items() if column_types[name] == "string"]
    )
    wrapped = F.concat(
        F.lit(f'{{"{_ENVELOPE}":['), raw, F.lit(f',{{"{_ENVELOPE}":true}}]}}')
    )

    def build_schema(array_name: str, field_names: Mapping[str, str]) -> str:
        fields = "".join(
            f"`{name.replace('`', '``')}`: {_get_parse_type(column_types[column])}, "
            for column, name in field_names.items()
        )
        array_type = f"array<struct<{fields}{_ENVELOPE}: boolean>>"
        return f"struct<{array_name}: {array_type}, mistyped: string>"

    output_schema = build_schema("items", {column: column for column in keys})
    return F.from_json(
        wrapped, build_schema(_ENVELOPE, keys), _STRICT_JSON_OPTIONS
    ).cast(output_schema)


def _quote_numbers(raw: Column, string_keys: list[str]) -> Column:
    """Quote numbers in string fields to keep them verbatim; Spark would turn 0.0001 into 1.0E-4."""
    if not string_keys:
        return raw
    key_pattern = "|".join(
        re.escape(json.dumps(key, ensure_ascii=False)[1:-1]) for key in string_keys
    )
    field_pattern = rf'([{{,]\s*+"(?:{key_pattern})"\s*+:\s*+)({_NUMBER})(?=\s*+[,}}])'
    return F.regexp_replace(raw, field_pattern, '$1"$2"')


def _get_parse_type(data_type: str) -> str:
    """Map decimal types to double for parsing, since Spark accepts quoted digits as a decimal."""
    return "double" if data_type.startswith("decimal") else data_type


def _overflows(value: Column, data_type: str) -> Column:
    is_out_of_range = value.isNotNull() & value.try_cast(data_type).isNull()
    return is_out_of_range | (F.abs(value) == math.inf)


def _split_into_unique_key_groups(keys: Mapping[str, str]) -> list[dict[str, str]]:
    """Split the columns into groups with no duplicate JSON keys. Usually there is one group."""
    groups: list[dict[str, str]] = [{}]
    for column, key in keys.items():
        if key in groups[-1].values():
            groups.append({})
        groups[-1][column] = key
    return groups
