"""Resampling of each series onto a fixed time grid, with labels as of each bucket start.

Semantics (per series key):

* A reading at `t` lies in the bucket `[start, start + width)`; empty buckets never
  appear and nothing is interpolated.
* Each sensor is averaged over the bucket.
* The labels of a bucket are those of the latest reading at or before its start,
  however old: the reading exactly on the start if there is one, else the last
  reading of the previous occupied bucket.  A series' first bucket therefore has no
  label unless its first reading lies on the grid.
* Regular series -- at least 3 readings, every consecutive gap exactly one width --
  are instead labelled by each bucket's own reading (each bucket holds exactly one),
  so their first bucket survives even off the grid.

Plan: readings are aggregated per (key, bucket) -- a hash-partitioned, map-side
combinable step that spreads even the hottest series over its buckets -- and only
the bucket table, whose size per key is bounded by the time span, is ordered per
key -- in slices of time where buckets are so narrow that one key has very many.
Regularity is decided from bucket aggregates (count, span and the common
residue of all times modulo the width), never by ordering raw readings per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankline.functions.timegrid import epoch_micros, from_epoch_micros, midnight_micros, width_micros
from tankline.operators.dedup import keep_latest
from tankline.operators.sizing import join_checked
from tankline.operators.slices import SLICE, own_rows, slice_micros, with_earlier_rows
from tankline.spec import DEFAULT_SPEC, SeriesSpec

DEFAULT_WIDTH = timedelta(minutes=15)

# Grid anchors: the epoch (the clock grid for widths dividing a day), midnight of
# each series' first reading day, or calendar months (the width is then ignored).
ANCHOR_EPOCH = "epoch"
ANCHOR_FIRST_DAY = "first_day"
ANCHOR_MONTH = "month"

# Calendar grids stamped with the period's last day at 00:00.  The whole last day belongs
# to the period, so readings may be later than the stamp; labels are as of the stamp.
ANCHOR_WEEK_END = "week_end"  # weeks ending on Sunday
ANCHOR_MONTH_END = "month_end"
ANCHOR_QUARTER_END = "quarter_end"
ANCHOR_YEAR_END = "year_end"
PERIOD_END = (ANCHOR_WEEK_END, ANCHOR_MONTH_END, ANCHOR_QUARTER_END, ANCHOR_YEAR_END)
CALENDAR = (ANCHOR_MONTH, *PERIOD_END)


def period_end_stamp(col: str, anchor: str) -> Column:
    """Midnight at the start of the last day of the period that holds the timestamp."""
    d = F.to_date(F.col(col))
    if anchor == ANCHOR_WEEK_END:
        end = F.next_day(F.date_sub(d, 1), "Sun")
    elif anchor == ANCHOR_MONTH_END:
        end = F.last_day(d)
    elif anchor == ANCHOR_QUARTER_END:
        end = F.last_day(F.make_date(F.year(d), F.quarter(d) * 3, F.lit(1)))
    elif anchor == ANCHOR_YEAR_END:
        end = F.make_date(F.year(d), F.lit(12), F.lit(31))
    else:
        raise ValueError(f"not a period-end calendar grid: {anchor!r}")
    return F.make_timestamp_ntz(F.year(end), F.month(end), F.dayofmonth(end), F.lit(0), F.lit(0), F.lit(0))


def grid_anchor(width: timedelta | int) -> str:
    """The clock grid for widths that divide a day, else each series' first midnight."""
    return ANCHOR_EPOCH if 86_400_000_000 % width_micros(width) == 0 else ANCHOR_FIRST_DAY


def _labels_struct(spec: SeriesSpec) -> Column:
    return F.struct(*[F.col(lab) for lab in spec.labels])


def with_bucket(
    lines: DataFrame,
    width: timedelta | int = DEFAULT_WIDTH,
    spec: SeriesSpec = DEFAULT_SPEC,
    anchor: str = ANCHOR_EPOCH,
    bucket_col: str = "bucket_start",
) -> DataFrame:
    """Add `_us` (time in epoch microseconds) and the bucket start of every line.

    With `anchor="first_day"` each series' grid starts at midnight of the date of its
    earliest line; the per-key origins are joined back with a size-checked broadcast.
    """
    w_us = width_micros(width)
    df = lines.withColumn("_us", epoch_micros(spec.time))
    if anchor in PERIOD_END:
        df = df.withColumn(bucket_col, period_end_stamp(spec.time, anchor))
        return df.withColumn("_start_us", epoch_micros(bucket_col))
    if anchor == ANCHOR_MONTH:
        t = F.col(spec.time)
        month_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        df = df.withColumn(bucket_col, month_start)
        return df.withColumn("_start_us", epoch_micros(bucket_col))
    if anchor == ANCHOR_EPOCH:
        origin: Column | int = 0
    elif anchor == ANCHOR_FIRST_DAY:
        origins = df.groupBy(spec.key).agg(F.min(spec.time).alias("_first"))
        origins = origins.select(spec.key, midnight_micros("_first").alias("_origin"))
        df = join_checked(df, origins, spec.key, "inner")
        origin = F.col("_origin")
    else:
        raise ValueError(f"unknown grid anchor {anchor!r}")
    o = origin if isinstance(origin, Column) else F.lit(origin)
    offset = F.col("_us") - o
    start_us = o + (offset - F.pmod(offset, F.lit(w_us)))
    df = df.withColumn(bucket_col, from_epoch_micros(start_us)).withColumn("_start_us", start_us)
    return df.drop("_origin") if anchor == ANCHOR_FIRST_DAY else df


def bucket_stats(
    bucketed: DataFrame,
    width: timedelta | int = DEFAULT_WIDTH,
    spec: SeriesSpec = DEFAULT_SPEC,
    bucket_col: str = "bucket_start",
    within: Sequence[str] = (),
) -> DataFrame:
    """One row per (key, bucket) holding at least one reading.

    Columns `within`, each fixed by key and bucket, are kept; rows that lie together by them stay in place.

    Columns: sensor means (NaN, from +inf and -inf together, becomes null), `readings`,
    `_last` (labels of the bucket's latest reading), `_edge` (labels of its latest reading
    at or before the stamp, if any) and the aggregates used to decide regularity.
    """
    w_us = width_micros(width)
    residue = F.pmod(F.col("_us"), F.lit(w_us))
    means = []
    for s in spec.sensors:
        m = F.avg(s)
        means.append(F.when(~F.isnan(m), m).alias(s))
    return bucketed.groupBy(*within, spec.key, bucket_col).agg(
        *means,
        F.count(F.lit(1)).alias("readings"),
        F.max_by(_labels_struct(spec), F.col("_us")).alias("_last"),
        F.max_by(_labels_struct(spec), F.when(F.col("_us") <= F.col("_start_us"), F.col("_us"))).alias("_edge"),
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.min(residue).alias("_res_lo"),
        F.max(residue).alias("_res_hi"),
    )


def regular_series(width: timedelta | int = DEFAULT_WIDTH, over: Callable[[Column], Column] = lambda total: total) -> Column:
    """Whether the readings behind all buckets of a series are exactly one width apart.

    An aggregate over the columns of `bucket_stats`; `over` may turn its parts into windows.
    """
    n = over(F.sum("readings"))
    span = over(F.max("_last_us")) - over(F.min("_first_us"))
    same_residue = over(F.min("_res_lo")) == over(F.max("_res_hi"))
    return (n >= 3) & (span == (n - 1) * F.lit(width_micros(width))) & same_residue


def label_buckets(
    stats: DataFrame,
    width: timedelta | int = DEFAULT_WIDTH,
    spec: SeriesSpec = DEFAULT_SPEC,
    regular_rule: bool = True,
    bucket_col: str = "bucket_start",
    stamp_day: bool = False,
    slice_us: int | None = None,
) -> DataFrame:
    """Attach as-of labels (and, with `regular_rule`, the regular-series exception).

    Adds `is_regular` and `_asof` (labels as of the bucket start); the labels
    themselves are written to the label columns.  Buckets without a label keep nulls.
    With `stamp_day` a regular series must also have its readings on the stamps' days.
    If `stats` holds only part of each series, it brings `is_regular` along.  With `slice_us`
    each series is cut into slices of that length, which are worked on apart.
    """
    if slice_us:
        regular = stats.groupBy(spec.key).agg(regular_series(width).alias("is_regular"))
        known = with_earlier_rows(stats, spec.key, bucket_col, 1, slice_us).join(regular, spec.key)
        by_slice = Window.partitionBy(spec.key, SLICE).orderBy(bucket_col)
        return own_rows(_with_labels(known, by_slice, F.col("is_regular"), regular_rule, spec))
    ordered = Window.partitionBy(spec.key).orderBy(bucket_col)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = "is_regular" in stats.columns
    is_regular = F.col("is_regular") if known else regular_series(width, lambda total: total.over(whole))
    if stamp_day:
        late = F.max(F.to_date(from_epoch_micros(F.col("_last_us"))) != F.to_date(bucket_col)).over(whole)
        is_regular = is_regular & ~late
    return _with_labels(stats, ordered, is_regular, regular_rule, spec)


def _with_labels(stats: DataFrame, ordered, is_regular: Column, regular_rule: bool, spec: SeriesSpec) -> DataFrame:
    asof = F.coalesce(F.col("_edge"), F.lag("_last", 1).over(ordered))
    df = stats.withColumns({"is_regular": is_regular, "_asof": asof})
    chosen = F.when(F.col("is_regular"), F.col("_last")).otherwise(F.col("_asof")) if regular_rule else F.col("_asof")
    df = df.withColumn("_labels", chosen)
    return df.withColumns({lab: F.col(f"_labels.{lab}") for lab in spec.labels}).drop("_labels")


def complete_buckets(labelled: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Buckets whose means and labels are all present; nothing is filled in."""
    cond = F.lit(True)
    for c in (*spec.sensors, *spec.labels):
        cond = cond & F.col(c).isNotNull()
    return labelled.where(cond)


# Raw lines are clustered by (key, bucket, slice of this many microseconds): a hot
# series is spread over every minute it logs, and a reading's (key, time) never
# crosses slices, so keep-latest de-duplication stays exact within a slice.
HOT_SLICE_US = 60_000_000


def cluster_by_slice(bucketed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, bucket_col: str = "bucket_start") -> DataFrame:
    """Hash-partition lines by (key, bucket, minute slice) for de-duplication.

    The bucket aggregation that follows is then computed partially per partition
    (pre-aggregated, at most one partial per slice) before the partials, not the
    raw lines, are exchanged by (key, bucket).
    """
    sliced = bucketed.withColumn("_slice", F.col("_us") - F.pmod(F.col("_us"), F.lit(HOT_SLICE_US)))
    return sliced.repartition(spec.key, bucket_col, "_slice")


def resample(
    lines: DataFrame,
    width: timedelta | int = DEFAULT_WIDTH,
    spec: SeriesSpec = DEFAULT_SPEC,
    regular_rule: bool = True,
    anchor: str = ANCHOR_EPOCH,
    deduplicated: bool = True,
    keep_all: bool = False,
) -> DataFrame:
    """Resample valid, label-normalised lines into labelled buckets.

    `deduplicated=False` runs keep-latest de-duplication inside the same
    (key, bucket) partitioning.  Returns one row per occupied bucket with columns
    key, `bucket_start`, sensor means, `readings`, labels and `is_regular`; with
    `keep_all=False` only complete buckets are kept.
    """
    bucketed = with_bucket(lines, width, spec, anchor)
    if not deduplicated:
        bucketed = keep_latest(cluster_by_slice(bucketed, spec), spec, cluster=["bucket_start", "_slice"])
    weekly = anchor == ANCHOR_WEEK_END
    step = timedelta(days=7) if weekly else width
    # Calendar buckets other than weeks have no single width, so no series is regular on them.
    regular_rule = regular_rule and (weekly or anchor not in CALENDAR)
    slice_us = None if anchor in CALENDAR else slice_micros(width)
    stats = bucket_stats(bucketed, step, spec)
    labelled = label_buckets(stats, step, spec, regular_rule, stamp_day=weekly, slice_us=slice_us)
    if anchor in CALENDAR and not weekly:
        labelled = labelled.withColumn("is_regular", F.lit(False))
    cols = [spec.key, "bucket_start", *spec.sensors, "readings", *spec.labels, "is_regular"]
    out = labelled.select(*cols)
    return out if keep_all else complete_buckets(out, spec)


def as_series(buckets: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Resampled buckets in the series layout: time (bucket start), key, sensors, labels."""
    return buckets.select(
        F.col("bucket_start").alias(spec.time), spec.key, *spec.sensors, *spec.labels
    )


#: Gaps are found day by day: a minute mostly holds one reading, so minutes would not shorten a key's series.
GAP_SLICE_US = 86_400_000_000


def slice_gaps(lines: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, slice_us: int = GAP_SLICE_US) -> DataFrame:
    """Per key and occupied time slice: readings, first and last time, and the smallest and largest gap inside."""
    us = epoch_micros(spec.time)
    sliced = lines.select(spec.key, us.alias("_us")).withColumn("_slice", F.col("_us") - F.pmod(F.col("_us"), F.lit(slice_us)))
    inner_w = Window.partitionBy(spec.key, "_slice").orderBy("_us")
    inner = sliced.withColumn("_gap", F.col("_us") - F.lag("_us").over(inner_w))
    return inner.groupBy(spec.key, "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_gap").alias("_gmin"),
        F.max("_gap").alias("_gmax"),
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
    )


def gap_stats(lines: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, slice_us: int = GAP_SLICE_US) -> DataFrame:
    """Per key: reading count and the smallest and largest gap (seconds) between
    consecutive readings of de-duplicated lines.

    Gaps inside a time slice come from a window partitioned by (key, slice); gaps
    across slices from the slice table (one row per occupied slice) ordered per key.
    No window ever holds all of one key's raw readings.
    """
    outer_w = Window.partitionBy(spec.key).orderBy("_slice")
    per_slice = slice_gaps(lines, spec, slice_us).withColumn("_across", F.col("_first") - F.lag("_last").over(outer_w))
    lo = F.least(F.min("_gmin"), F.min("_across"))
    hi = F.greatest(F.max("_gmax"), F.max("_across"))
    return per_slice.groupBy(spec.key).agg(
        F.sum("_n").alias("readings"),
        (lo / F.lit(1e6)).alias("min_gap_s"),
        (hi / F.lit(1e6)).alias("max_gap_s"),
    )
