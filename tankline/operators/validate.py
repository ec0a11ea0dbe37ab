"""Typing and validation of raw reading lines.

Every line is parsed once into typed columns and given the first reason, if any,
that keeps it out of the clean readings.  Keeping the reason on the row (rather than
filtering straight away) lets the clean table, the quarantine table and the audit
share one scan and one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tankline.functions.parse import parse_sensor, parse_timestamp
from tankline.functions.text import normalize_label, null_missing
from tankline.operators.sizing import join_checked
from tankline.sources.landed import rejected_files
from tankline.spec import DEFAULT_SPEC, SeriesSpec

# Reasons a raw line is set aside, in the order they are tested.
REJECTED_FILE = "rejected_file"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_TANK_ID = "missing_tank_id"
BAD_SENSOR = "bad_sensor"
MISSING_LABEL = "missing_label"
SUPERSEDED = "superseded"
REASONS = (REJECTED_FILE, BAD_TIMESTAMP, MISSING_TANK_ID, BAD_SENSOR, MISSING_LABEL, SUPERSEDED)


RAW_PREFIX = "raw_"


def typed_lines(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, keep_raw: bool = False) -> DataFrame:
    """Raw lines with the time and sensors parsed and missing-value tokens nulled.

    A time column that already holds timestamps is kept as it is.

    Columns: the arrival order, `upload_id`, `line_no`, the parsed time, key, sensors,
    labels (raw text, unnormalised) and the extra columns present in the input; with
    `keep_raw`, also the untouched required cells as `raw_<name>`.
    """
    extras = [c for c in spec.extras if c in readings.columns]
    raw = [F.col(c).alias(RAW_PREFIX + c) for c in spec.required] if keep_raw else []
    is_text = isinstance(readings.schema[spec.time].dataType, StringType)
    return readings.select(
        *raw,
        F.col(spec.order),
        F.col("upload_id"),
        F.col("line_no"),
        (parse_timestamp(spec.time) if is_text else F.col(spec.time)).alias(spec.time),
        null_missing(spec.key).alias(spec.key),
        *[parse_sensor(s).alias(s) for s in spec.sensors],
        *[null_missing(lab).alias(lab) for lab in spec.labels],
        *[null_missing(e).alias(e) for e in extras],
    )


def first_failure(spec: SeriesSpec = DEFAULT_SPEC, rejected_col: str = "_rejected"):
    """The first reason a typed line fails, or null for a valid line."""
    sensors_ok = F.lit(True)
    for s in spec.sensors:
        sensors_ok = sensors_ok & F.col(s).isNotNull()
    labels_ok = F.lit(True)
    for lab in spec.labels:
        labels_ok = labels_ok & F.col(lab).isNotNull()
    return (
        F.when(F.col(rejected_col), F.lit(REJECTED_FILE))
        .when(F.col(spec.time).isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col(spec.key).isNull(), F.lit(MISSING_TANK_ID))
        .when(~sensors_ok, F.lit(BAD_SENSOR))
        .when(~labels_ok, F.lit(MISSING_LABEL))
    )


def assess_lines(
    readings: DataFrame, uploads: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, keep_raw: bool = False
) -> DataFrame:
    """Typed lines with `reason`: why the line is invalid, null when it is valid.

    The rejected files are a projection of the manifest; they are broadcast when
    their count allows it, and shuffle-joined on `upload_id` otherwise.
    """
    typed = typed_lines(readings, spec, keep_raw)
    rejected = rejected_files(uploads, spec).withColumn("_rejected", F.lit(True))
    joined = join_checked(typed, rejected, "upload_id", "left")
    flagged = joined.withColumn("_rejected", F.coalesce(F.col("_rejected"), F.lit(False)))
    return flagged.withColumn("reason", first_failure(spec)).drop("_rejected")


def valid_lines(readings: DataFrame, uploads: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Lines of accepted files whose required values are all present and parse."""
    return assess_lines(readings, uploads, spec).where(F.col("reason").isNull()).drop("reason")


def normalize_labels(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Both labels stripped of surrounding Unicode white space and upper-cased."""
    return df.withColumns({lab: normalize_label(lab) for lab in spec.labels})
