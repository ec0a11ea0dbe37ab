"""Strict parsers for the raw reading cells.

Both return null for text that is not exactly of the accepted form, instead of the
lenient casts (which accept `1d`, `0x1p3` or surrounding blanks) or ANSI errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, a space or T, HH:MM:SS and an optional fraction of 1 to 6 digits.
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# A decimal number (digits with an optional fraction, or a leading point, and an optional
# exponent) or inf or infinity in any case, each with an optional sign.
NUMBER_FORM = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\z"


def parse_timestamp(col: Column | str) -> Column:
    """Wall-clock `timestamp_ntz` of an ISO date-time text, null unless it is valid.

    The form is checked first; the cast then rejects dates and times that do not
    exist (February 30, hour 25, second 60).  Year 0000 is not a calendar year.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(TIMESTAMP_FORM) & (F.substring(c, 1, 4) != F.lit("0000")),
        c.try_cast("timestamp_ntz"),
    )


def parse_sensor(col: Column | str) -> Column:
    """The double nearest the decimal number written, +-inf for infinity, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_FORM), c.try_cast("double"))
