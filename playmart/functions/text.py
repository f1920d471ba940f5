"""Text normalization for artist names and song titles, from conservative to aggressive."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_FEATURED_ARTIST_SUFFIX = r"(?is)[ (\[](feat|ft|featuring)\.? .*"
_EDITION_SUFFIX = r"(?s)(?<=\S)\s*+([(\[]|(?<=\s)- ).*"

# Latin, Greek and Cyrillic letters that decompose into a base letter and accents.
_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, range(0xC0, 0x500))
    if letter.islower() and len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}

# Maps Windows-1252 characters to the Latin-1 control codes with the same byte values.
_WINDOWS_CHARACTERS = {
    character: chr(code)
    for code in range(0x80, 0xA0)
    if (character := bytes([code]).decode("cp1252", errors="ignore"))
}


def clean_name(text: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces. Accents are preserved."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def repair_encoding(text: Column) -> Column:
    """Fix UTF-8 decoded as Latin-1 or Windows-1252 ('TraorÃ©'); other text is unchanged."""
    latin1_text = _translate(text, _WINDOWS_CHARACTERS)
    original_bytes = F.encode(
        F.when(~latin1_text.rlike(r"[^\x00-\xFF]"), latin1_text), "ISO-8859-1"
    )
    repaired = F.when(
        ~_is_ascii(text), F.try_validate_utf8(original_bytes.cast("string"))
    )
    return F.coalesce(repaired, text)


def without_case_and_accents(text: Column) -> Column:
    """Lowercase the text and strip both composed and decomposed accents."""
    unaccented = F.regexp_replace(
        _translate(F.lower(text), _BASE_LETTERS), r"\p{M}+", ""
    )
    return F.when(_is_ascii(text), F.lower(text)).otherwise(unaccented)


def only_words(text: Column) -> Column:
    """Keep only alphanumeric words and pictographs, separated by single spaces."""
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}\p{So}]+", " "))


def without_guests(artist: Column) -> Column:
    """The lead artist of a credit such as 'Nova feat. Tide'."""
    return F.regexp_replace(artist, _FEATURED_ARTIST_SUFFIX, "")


def without_edition(title: Column) -> Column:
    """Strip an edition suffix such as '(Live)' or '- Radio Edit' from a title."""
    return F.regexp_replace(title, _EDITION_SUFFIX, "")


def _is_ascii(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)


def _translate(text: Column, char_map: dict[str, str]) -> Column:
    return F.translate(text, "".join(char_map), "".join(char_map.values()))
