"""Trailing per-series features over resampled rows.

Rows are taken per key in time order; the previous row is the key's preceding
resampled row however far back (empty buckets do not exist, so frames reach across
gaps).  Frames must be full: a partial frame yields null, as does any non-finite
input of a mean or a standard deviation.  The lag forms below are exact closed forms
of the two- and four-row statistics and stay in whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankline.operators.slices import SLICE, own_rows, with_earlier_rows
from tankline.spec import DEFAULT_SPEC, SeriesSpec

#: Rows before the current one that the features look at.
ROWS_BACK = 3
_INF = float("inf")


def _finite(c: Column) -> Column:
    """True for a non-null finite double (null and +-inf give false, never null)."""
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def feature_exprs(x: str, window) -> dict[str, Column]:
    """The four trailing features of sensor `x` over `window`."""
    cur = F.col(x)
    l1 = F.lag(x, 1).over(window)
    l2 = F.lag(x, 2).over(window)
    l3 = F.lag(x, 3).over(window)
    ok2 = _finite(cur) & _finite(l1)
    ok4 = ok2 & _finite(l2) & _finite(l3)
    diff2 = cur - l2
    return {
        f"{x}_rm2": F.when(ok2, (l1 + cur) / F.lit(2.0)),
        f"{x}_rm4": F.when(ok4, (l3 + l2 + l1 + cur) / F.lit(4.0)),
        f"{x}_rs2": F.when(ok2, F.abs(cur - l1) / F.lit(math.sqrt(2.0))),
        f"{x}_d2": F.when(~F.isnan(diff2), diff2),
    }


def add_trailing_features(series: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, slice_us: int | None = None) -> DataFrame:
    """All 16 trailing features; warm-up rows keep their nulls.

    With `slice_us` each series is cut into slices of that length, which are worked on apart.
    """
    if slice_us:
        sliced = with_earlier_rows(series, spec.key, spec.time, ROWS_BACK, slice_us)
        return own_rows(_with_features(sliced, Window.partitionBy(spec.key, SLICE).orderBy(spec.time), spec))
    return _with_features(series, Window.partitionBy(spec.key).orderBy(spec.time), spec)


def _with_features(series: DataFrame, w, spec: SeriesSpec) -> DataFrame:
    exprs: dict[str, Column] = {}
    for s in spec.sensors:
        exprs.update(feature_exprs(s, w))
    return series.withColumns(exprs)


def is_learnable(spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """Whether a row's features and labels are all present."""
    cond = F.lit(True)
    for c in (*spec.feature_columns, *spec.labels):
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_warmup(features: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose features and labels are all present: the rows a model learns from."""
    return features.where(is_learnable(spec))


def feature_vector(ml: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, name: str = "features") -> Column:
    """The 20 features as `array<double>` in model order."""
    return F.array(*[F.col(c) for c in spec.feature_columns]).alias(name)
