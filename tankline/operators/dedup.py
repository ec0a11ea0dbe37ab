"""Keep-latest de-duplication of readings per series key and time.

A reading may arrive several times (same file, a backfill, a resend).  The copy with
the largest arrival sequence wins; ties cannot occur because the sequence is unique.
The window is partitioned by (key, time) -- or by (key, bucket, time) when the caller
has already clustered the lines by bucket -- so a hot series key is spread over all
its timestamps and never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tankline.spec import DEFAULT_SPEC, SeriesSpec


def arrival_window(spec: SeriesSpec = DEFAULT_SPEC, cluster: list[str] | None = None):
    """Window over the copies of one reading, latest arrival first."""
    keys = [*(cluster or []), spec.key, spec.time]
    return Window.partitionBy(*keys).orderBy(F.col(spec.order).desc())


def rank_arrivals(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cluster: list[str] | None = None) -> DataFrame:
    """Add `arrival_rank` (1 = latest copy) and `copies` per (key, time)."""
    w = arrival_window(spec, cluster)
    return df.withColumns(
        {
            "arrival_rank": F.row_number().over(w),
            "copies": F.count(F.lit(1)).over(Window.partitionBy(spec.key, *(cluster or []), spec.time)),
        }
    )


def keep_latest(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cluster: list[str] | None = None) -> DataFrame:
    """One row per (key, time): the one with the largest arrival sequence."""
    w = arrival_window(spec, cluster)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_latest_counted(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """`keep_latest` plus `replaced`: how many other copies the kept row displaced."""
    ranked = rank_arrivals(df, spec)
    return (
        ranked.where(F.col("arrival_rank") == 1)
        .withColumn("replaced", F.col("copies") - 1)
        .drop("arrival_rank", "copies")
    )
