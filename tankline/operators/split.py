"""Chronological train/test split per series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankline.spec import DEFAULT_SPEC, SeriesSpec

DEFAULT_TEST_RATIO = 0.2


def train_share(test_ratio: float) -> float:
    """`1 - r` as a binary double, checked to lie in [0, 1].

    Computed here rather than in SQL so that the cut uses double arithmetic
    (a decimal `1 - 0.3` would give 63 training rows of 90 instead of 62).
    """
    if not 0.0 <= test_ratio <= 1.0:
        raise ValueError(f"test ratio must lie in [0, 1], got {test_ratio}")
    return 1.0 - float(test_ratio)


def train_rows(rows: Column, test_ratio: float = DEFAULT_TEST_RATIO) -> Column:
    """How many of a key's `rows` train: `max(floor(n * (1 - r)), 1)`."""
    return F.greatest(F.floor(rows * F.lit(train_share(test_ratio))), F.lit(1))


def time_split(ml: DataFrame, test_ratio: float = DEFAULT_TEST_RATIO, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Add `row_in_tank`, `rows_in_tank` and `is_train`.

    The earliest `max(floor(n * (1 - r)), 1)` rows of each key train; the rest test.
    A one-row key is all training.
    """
    ordered = Window.partitionBy(spec.key).orderBy(spec.time)
    whole = Window.partitionBy(spec.key)
    df = ml.withColumns(
        {
            "row_in_tank": F.row_number().over(ordered).cast("long"),
            "rows_in_tank": F.count(F.lit(1)).over(whole),
        }
    )
    return df.withColumn("is_train", F.col("row_in_tank") <= train_rows(F.col("rows_in_tank"), test_ratio))
