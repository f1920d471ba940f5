"""Reference parsers built on the Python standard library, used to verify the Spark readers."""

from __future__ import annotations

import csv
import io
import json
import math
from collections.abc import Mapping
from decimal import ROUND_HALF_UP, Decimal

_INTEGER_BITS = {"int": 31, "bigint": 63}


class _FloatLiteral(Decimal):
    """A JSON number with a decimal point or exponent that preserves its source text."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number

    def __str__(self) -> str:
        return self.text


def parse_json(
    text: str, columns: Mapping[str, str], json_keys: Mapping[str, str]
) -> dict | str:
    """Parse a JSON record into typed column values, or return the rejection reason."""
    if not text.strip(" \t\r\n"):
        return "blank"
    try:
        document = json.loads(text, parse_float=_FloatLiteral, parse_constant=int)
    except ValueError:
        return "not_object"
    if not isinstance(document, dict):
        return "not_object"
    try:
        return {
            name: _cast_value(document.get(json_keys.get(name)), dtype)
            for name, dtype in columns.items()
        }
    except ArithmeticError:
        return "bad_number"


def _cast_value(value, dtype: str):
    if value is None:
        return None
    if dtype == "string":
        return str(value)
    if type(value) is int and dtype in _INTEGER_BITS:
        if -(2 ** _INTEGER_BITS[dtype]) <= value < 2 ** _INTEGER_BITS[dtype]:
            return value
    elif (
        type(value) in (int, _FloatLiteral)
        and dtype == "double"
        and math.isfinite(value)
    ):
        return float(value)
    elif type(value) in (int, _FloatLiteral) and dtype.startswith("decimal"):
        rounded = Decimal(value).quantize(Decimal("0.00001"), ROUND_HALF_UP)
        if abs(rounded) < 100_000:
            return rounded
    raise ArithmeticError(value)


def parse_csv(body: str) -> list[list[str]]:
    """Parse CSV text into records, skipping the header and empty lines."""
    return [record for record in csv.reader(io.StringIO(body, newline="")) if record][
        1:
    ]
