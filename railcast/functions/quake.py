"""Typed fields of seismic reports: packed hypocentre coordinates, magnitude
text and origin-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A signed number in a packed coordinate: sign, digits, optional dot and digits.
SIGNED_NUMBER = r"[+-]\d+\.?\d*"

#: Pattern capturing the first number anywhere, the second of the first two
#: adjacent numbers, and the third of the first three adjacent numbers.
COORDINATE_PART_PATTERNS = {
    "latitude": rf"({SIGNED_NUMBER})",
    "longitude": rf"{SIGNED_NUMBER}({SIGNED_NUMBER})",
    "depth": rf"{SIGNED_NUMBER}{SIGNED_NUMBER}({SIGNED_NUMBER})",
}

#: Text that spells a decimal number, after surrounding white space is removed.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate_part(coordinate, part: str) -> Column:
    """One part of a packed coordinate such as ``+32.3+130.4-10000/`` as a
    double (degrees or metres, sign kept, no unit conversion); NULL when the
    part is missing.  ``part`` is latitude, longitude or depth."""
    text = F.regexp_extract(_col(coordinate), COORDINATE_PART_PATTERNS[part], 1)
    return F.when(text != "", text).cast("double")


def parse_coordinate(coordinate) -> list[Column]:
    """latitude, longitude and depth columns of a packed coordinate."""
    return [coordinate_part(coordinate, p).alias(p) for p in COORDINATE_PART_PATTERNS]


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def cast_magnitude(text) -> Column:
    """Magnitude text to double: a decimal number as its value, ``NaN`` as
    NaN, anything else (empty, ``unknown``…) as NULL."""
    t = _strip(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double")).when(
        t == "NaN", F.lit(float("nan"))
    )


def cast_instant(text) -> Column:
    """ISO-8601 text to a timestamp with its UTC offset applied; text without
    an offset is read in the session zone (UTC); text without a full date and
    other unparseable text is NULL."""
    t = _strip(_col(text))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(t))
