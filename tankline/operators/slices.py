"""Time slices that bring along the rows before them.

A window over all rows of one key is a single task.  Where keys have very many rows, each key is
cut into slices of time instead.  Every slice also gets copies of the last few rows before it, so
that a window over (key, slice) sees what a window over the whole key would see.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tankline.functions.timegrid import epoch_micros, width_micros

SLICE = "_time_slice"
EARLIER = "_from_earlier_slice"
#: Widths from this one on give at most 525,600 rows a year for each key, which one task can order.
COARSE_WIDTH = timedelta(minutes=1)
ROWS_PER_SLICE = 100_000


def slice_micros(width: timedelta | int) -> int | None:
    """The slice length for rows `width` apart, or None where whole keys are small enough."""
    us = width_micros(width)
    return us * ROWS_PER_SLICE if us < width_micros(COARSE_WIDTH) else None


def with_earlier_rows(df: DataFrame, key: str, time: str, rows: int, slice_us: int) -> DataFrame:
    """`df` with its slice in `SLICE`, and up to `rows` copies before each slice, marked by `EARLIER`.

    Slices without rows do not exist: the copies come from however far back.
    """
    us = epoch_micros(time)
    sliced = df.withColumn(SLICE, us - F.pmod(us, F.lit(slice_us)))
    newest = F.row_number().over(Window.partitionBy(key, SLICE).orderBy(F.desc(time)))
    last = sliced.withColumn("_newest", newest).where(F.col("_newest") <= rows)
    values = F.struct(time, *[c for c in df.columns if c not in (key, time)])
    # At most `rows` rows per slice; a slice has at least one, so `rows` slices back are enough.
    tails = last.groupBy(key, SLICE).agg(F.collect_list(F.struct(-F.col("_newest"), values.alias("row"))).alias("tail"))
    tails = tails.withColumn("tail", F.transform(F.array_sort("tail"), lambda t: t["row"]))
    back = Window.partitionBy(key).orderBy(SLICE).rowsBetween(-rows, -1)
    before = F.flatten(F.collect_list("tail").over(back))
    tails = tails.select(key, SLICE, before.alias("before"))
    kept = F.slice("before", F.greatest(F.size("before") - rows + 1, F.lit(1)), F.lit(rows))
    copies = tails.select(key, SLICE, F.inline(kept)).withColumn(EARLIER, F.lit(True))
    return sliced.withColumn(EARLIER, F.lit(False)).unionByName(copies)


def own_rows(df: DataFrame) -> DataFrame:
    """The rows of `with_earlier_rows` without the copies."""
    return df.where(~F.col(EARLIER)).drop(SLICE, EARLIER)
