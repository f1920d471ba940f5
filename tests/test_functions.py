import unicodedata
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from playmart.functions import text
from playmart.functions.calendar import calendar_parts
from tests.support import collect_tuples

# The mojibake names are synthetic test data.
TEXT_CASES = {
    text.repair_encoding: {
        "Traoré 🎵".encode().decode("latin-1"): "Traoré 🎵",
        "Don’t Åsk".encode().decode("cp1252"): "Don’t Åsk",
        **{
            unchanged: unchanged
            for unchanged in ("Traoré", "Don’t", "Баба", "plain", "", None)
        },
    },
    text.without_case_and_accents: {
        "BJÖRK Й": "bjork и",
        unicodedata.normalize("NFD", "BJÖRK Й"): "bjork и",
        "Plain": "plain",
    },
    text.only_words: {" AC/DC  & Co. ": "AC DC Co", "?!": "", "🎵!": "🎵"},
    text.without_guests: {
        "Nova feat. Tide": "Nova",
        "Nova FT Tide": "Nova",
        "Left Us": "Left Us",
    },
    text.without_edition: {
        "Echo (Live)": "Echo",
        "Echo - Edit": "Echo",
        "(I) Go-Go": "(I) Go-Go",
    },
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_normalisation(spark, function):
    df = spark.createDataFrame(
        [(value,) for value in TEXT_CASES[function]], "value string"
    )
    assert (
        dict(collect_tuples(df.withColumn("form", function(F.col("value")))))
        == TEXT_CASES[function]
    )


@pytest.mark.parametrize(("first_weekday", "monday"), [("monday", 0), ("sunday", 1)])
def test_calendar_parts_match_stdlib_datetime(spark, first_weekday, monday):
    timestamps = spark.range(-4 * 10**11 - 1, 2 * 10**12, 431_999_999)
    for millis, *parts in collect_tuples(
        timestamps, "id", *calendar_parts(F.col("id"), first_weekday)
    ):
        dt = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=millis)
        weekday = (dt.weekday() + monday) % 7
        assert parts == [
            dt.hour,
            dt.day,
            dt.isocalendar().week,
            dt.month,
            dt.year,
            weekday,
        ]
