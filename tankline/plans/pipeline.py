"""The cleaning and feature pipelines as DataFrame transformations.

    raw lines --validate--> valid lines --normalise--> keep latest --> clean readings
    clean readings --resample--> labelled buckets --features--> drop warm-up --> ML table

`ml_table` fuses de-duplication into the resampling partitioning, so raw lines are
shuffled once (by tank and bucket) and only the bucket table is shuffled again (by
tank) for the ordered steps.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankline.operators.dedup import keep_latest
from tankline.operators.features import add_trailing_features, drop_warmup
from tankline.operators.resample import ANCHOR_EPOCH, DEFAULT_WIDTH, as_series, grid_anchor, resample
from tankline.operators.slices import slice_micros
from tankline.operators.validate import normalize_labels, valid_lines
from tankline.spec import DEFAULT_SPEC, SeriesSpec


def clean_columns(spec: SeriesSpec = DEFAULT_SPEC) -> list[str]:
    """Column order of the clean readings table."""
    return [spec.time, spec.key, *spec.sensors, *spec.labels, *spec.extras, spec.order]


def valid_normalized(readings: DataFrame, uploads: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Valid lines of accepted files with both labels normalised (not yet de-duplicated)."""
    return normalize_labels(valid_lines(readings, uploads, spec), spec)


def clean_readings(readings: DataFrame, uploads: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed, validated readings, one per (tank, time): the latest valid arrival."""
    return latest_readings(valid_normalized(readings, uploads, spec), spec)


def latest_readings(valid: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean readings among valid, label-normalised lines."""
    return as_clean(keep_latest(valid, spec), spec)


def as_clean(valid: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Valid, label-normalised lines with the columns of the clean readings."""
    extras = [F.col(e) if e in valid.columns else F.lit(None).cast("string").alias(e) for e in spec.extras]
    return valid.select(spec.time, spec.key, *spec.sensors, *spec.labels, *extras, spec.order)


def series_from_lines(
    lines: DataFrame,
    width: timedelta | int = DEFAULT_WIDTH,
    spec: SeriesSpec = DEFAULT_SPEC,
    regular_rule: bool = True,
    anchor: str = ANCHOR_EPOCH,
    deduplicated: bool = True,
) -> DataFrame:
    """Labelled, complete buckets in series layout (time, key, sensors, labels)."""
    return as_series(resample(lines, width, spec, regular_rule, anchor, deduplicated), spec)


def ml_from_series(
    series: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, width: timedelta | int = DEFAULT_WIDTH
) -> DataFrame:
    """Trailing features over rows resampled to `width`, warm-up rows removed."""
    return drop_warmup(add_trailing_features(series, spec, slice_micros(width)), spec)


def ml_table(
    readings: DataFrame,
    uploads: DataFrame,
    width: timedelta | int = DEFAULT_WIDTH,
    spec: SeriesSpec = DEFAULT_SPEC,
    regular_rule: bool = True,
    anchor: str | None = None,
) -> DataFrame:
    """The labelled feature table both classifiers learn from, built from raw lines.

    `anchor` names the bucket grid; by default it follows from the width.
    """
    lines = valid_normalized(readings, uploads, spec)
    series = series_from_lines(lines, width, spec, regular_rule, anchor or grid_anchor(width), deduplicated=False)
    return ml_from_series(series, spec, width)


def ml_table_from_clean(
    clean: DataFrame,
    width: timedelta | int = DEFAULT_WIDTH,
    spec: SeriesSpec = DEFAULT_SPEC,
    regular_rule: bool = True,
    anchor: str | None = None,
) -> DataFrame:
    """The ML table from readings that are already clean (one per tank and time)."""
    anchor = anchor or grid_anchor(width)
    return ml_from_series(series_from_lines(clean, width, spec, regular_rule, anchor, deduplicated=True), spec, width)
