"""Gapless positions within groups, without putting a whole group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ROWS_PER_SLICE = 50_000


def with_slots(rows: DataFrame, group: str, order: list[str], total: int, slot: str = "slot") -> DataFrame:
    """Number the rows of each `group` 0, 1, 2, ... in a new column `slot`.

    Rows are cut into hash slices of about ROWS_PER_SLICE; each (group, slice) is
    numbered on its own and then moved up by the sizes of the slices before it.  The
    sizes are one row per (group, slice).  `total` is the row count, which sets how
    many slices there are.  Rows that are equal in `order` get neighbouring numbers in
    any order.
    """
    slices = max(1, -(-total // ROWS_PER_SLICE))
    cut = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    sizes = cut.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = W.partitionBy(group).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = W.partitionBy(group, "_slice").orderBy(*order)
    numbered = cut.withColumn("_row", F.row_number().over(within) - 1)
    return (
        numbered.join(starts, [group, "_slice"])
        .withColumn(slot, (F.col("_start") + F.col("_row")).cast("long"))
        .drop("_slice", "_row", "_start")
    )
