"""Fixed-width time grids on wall-clock (`timestamp_ntz`) values.

Arithmetic is done on microseconds since 1970-01-01 00:00 so that it never depends
on the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_DAY = 86_400_000_000


def width_micros(width: timedelta | int) -> int:
    """A bucket width in microseconds; integers are taken as minutes."""
    if isinstance(width, int):
        width = timedelta(minutes=width)
    us = width // timedelta(microseconds=1)
    if us <= 0:
        raise ValueError(f"bucket width must be positive, got {width!r}")
    return us


def epoch_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp.

    Built from the date and clock fields, which for `timestamp_ntz` never consult the
    session time zone (a zoned difference would move times inside a DST gap).
    """
    c = F.col(col) if isinstance(col, str) else col
    days = F.unix_date(F.to_date(c)).cast("long")
    clock = F.hour(c).cast("long") * 3_600_000_000 + F.minute(c).cast("long") * 60_000_000
    seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * MICROS_PER_DAY + clock + seconds


def from_epoch_micros(col: Column) -> Column:
    """The wall-clock timestamp that many microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", col, F.expr(_EPOCH))


def floor_to_grid(col: Column | str, width_us: int, origin_us: Column | int = 0) -> Column:
    """Start of the `[start, start + width)` bucket holding the timestamp.

    The grid runs through `origin_us` (microseconds since the epoch); the default is
    the epoch, which gives the clock grid for any width dividing a day.
    """
    us = epoch_micros(col)
    origin = origin_us if isinstance(origin_us, Column) else F.lit(origin_us)
    offset = us - origin
    start = origin + (offset - F.pmod(offset, F.lit(width_us)))
    return from_epoch_micros(start)


def midnight_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of midnight of the timestamp's date."""
    us = epoch_micros(col)
    return us - F.pmod(us, F.lit(MICROS_PER_DAY))
