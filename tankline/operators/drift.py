"""How far the values of columns differ between two groups of rows.

Equal values are counted first.  The counts are then range-partitioned by column and value, and
running totals inside the partitions are raised by those of earlier partitions, so that no task
ever orders all values of a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _median(total: str, running: str) -> Column:
    """The mean of the two middle values, which are the same one if the number is odd."""
    n = F.col(total)
    lower, upper = (F.min(F.when(F.col(running) >= at, F.col("value"))) for at in (F.ceil(n / 2), F.floor(n / 2) + 1))
    return (lower + upper) / 2


def distribution_shift(rows: DataFrame, columns: list[str], side: str, digits: int = 9) -> DataFrame:
    """Per column: rows and median where the boolean `side` is true and where it is false, and `distance`.

    The distance is that of Kolmogorov and Smirnov: the largest difference, over all values x,
    between the two shares of rows whose value is at most x.  Values are rounded to `digits`
    decimals first; null values do not count.  Every column has its row, even without values.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.round(c, digits).alias("value")) for c in columns])
    counts = rows.select(side, F.inline(cells)).where("value is not null").groupBy("column", "value").agg(
        F.count_if(F.col(side)).alias("_true"), F.count_if(~F.col(side)).alias("_false")
    )
    placed = counts.repartitionByRange("column", "value").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sums = placed.groupBy("column", "_part").agg(*[F.sum(s).alias(s) for s in ("_true", "_false")])
    earlier = Window.partitionBy("column").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column")
    # One row per column and partition it lies in: broadcastable at any size of the input.
    offsets = sums.select(
        "column", "_part",
        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in ("_true", "_false")],
        *[F.sum(s).over(whole).alias(f"{s}_rows") for s in ("_true", "_false")],
    )
    inside = Window.partitionBy("column", "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.select("*", *[F.sum(s).over(inside).alias(f"{s}_inside") for s in ("_true", "_false")])
    running = running.join(F.broadcast(offsets), ["column", "_part"]).withColumns(
        {f"{s}_upto": F.col(f"{s}_before") + F.col(f"{s}_inside") for s in ("_true", "_false")}
    )
    shares = [F.try_divide(F.col(f"{s}_upto"), F.col(f"{s}_rows")) for s in ("_true", "_false")]
    found = running.groupBy("column", "_true_rows", "_false_rows").agg(
        F.max(F.abs(shares[0] - shares[1])).alias("distance"),
        _median("_true_rows", "_true_upto").alias("true_median"),
        _median("_false_rows", "_false_upto").alias("false_median"),
    )
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(found, "column", "left").select(
        "column", F.coalesce("_true_rows", F.lit(0)).alias("true_rows"), F.coalesce("_false_rows", F.lit(0)).alias("false_rows"),
        "distance", F.when(F.col("_true_rows") > 0, F.col("true_median")).alias("true_median"),
        F.when(F.col("_false_rows") > 0, F.col("false_median")).alias("false_median"),
    )
