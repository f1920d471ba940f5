"""Word tokenization for the corpus operators, as a Spark expression and for use inside tasks.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased, so
the result is independent of locale and Unicode version.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expects lowercased text. Java matches this about 3x as fast as the negated character class.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def word_list(text: Column | str) -> Column:
    """Split text into an array of words. Null input returns an empty array."""
    text = F.coalesce(text, F.lit(""))
    # On pure ASCII, lower() gives the same result as translate() and is much faster.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 encoded text into words."""
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()
