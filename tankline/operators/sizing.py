"""Joins whose small side is broadcast only after its size has been checked.

Lookup sides such as the rejected files or the per-tank grid origins grow with the
data, so a broadcast hint is only safe once the side has been counted.  Above the
limit the join is left to the planner (a shuffle join, or AQE's own conversion).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may hold and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_side(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`small` with a broadcast hint when it has at most `max_rows` rows, else unchanged.

    Count once and reuse the result when the same side joins several times.
    """
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """`big.join(small, on, how)`, broadcasting `small` only when it has at most `max_rows` rows.

    `small` is counted once; callers pass a side that is cheap to compute (a
    manifest projection or an aggregate), and should cache it if it is not.
    """
    return big.join(checked_side(small, max_rows), on, how)
