"""Series cut into time slices give the same labels and features as whole ones."""

from __future__ import annotations

from datetime import timedelta

import pytest

from conftest import assert_same_rows
from tankline.operators import slices
from tankline.operators.resample import bucket_stats, gap_stats, label_buckets, slice_gaps, with_bucket
from tankline.plans.pipeline import ml_table_from_clean
from tankline.plans.series import written_clean

SECOND = timedelta(seconds=1)


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return written_clean(spark, sf001)


@pytest.mark.parametrize("rows_per_slice", [50, 1_000, 100_000])
def test_one_second_buckets(spark, clean, monkeypatch, rows_per_slice):
    monkeypatch.setattr(slices, "COARSE_WIDTH", SECOND)
    whole = ml_table_from_clean(clean, SECOND).collect()
    monkeypatch.undo()
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", rows_per_slice)
    assert len(whole) > 1_000
    assert_same_rows(ml_table_from_clean(clean, SECOND), whole)


def test_no_window_over_the_buckets_spans_a_whole_tank(clean):
    stats = bucket_stats(with_bucket(clean, SECOND), SECOND)
    sliced = label_buckets(stats, SECOND, slice_us=slices.slice_micros(SECOND))
    plan = sliced._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # The only window by tank alone is over one row per slice.
    assert windows and all(slices.SLICE in line for line in windows)
    assert slices.slice_micros(timedelta(minutes=15)) is None


def test_gaps_leave_one_row_a_day_to_order_by_tank(spark):
    minutes = spark.sql("select 'T' as tank_id, explode(sequence(timestamp_ntz'2024-01-01', timestamp_ntz'2024-01-03 23:59:00', interval 1 minute)) as timestamp")
    assert slice_gaps(minutes).count() == 3
    assert gap_stats(minutes).collect() == [("T", 3 * 1440, 60.0, 60.0)]
