"""Small hand-built cases with expected results worked out by reading the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tankline.operators.features import add_trailing_features
from tankline.operators.metrics import confusion_table, pair_counts, per_class, report_table
from tankline.operators.split import time_split
from tankline.plans.holdout import class_index_table, class_weight_table
from tankline.plans.pipeline import clean_readings, series_from_lines
from tankline.operators.resample import ANCHOR_FIRST_DAY, with_bucket
from tankline.sources.landed import required_column_check

READING_COLS = ["src_seq", "upload_id", "line_no", "timestamp", "tank_id", "ph", "temp_c", "turb_ntu", "ec",
                "water_status_label", "algae_label", "probe_fw", "note"]
READING_SCHEMA = ", ".join(f"{c} {'bigint' if c in ('src_seq', 'upload_id') else 'int' if c == 'line_no' else 'string'}" for c in READING_COLS)
UPLOAD_SCHEMA = "upload_id bigint, file_name string, logger_id string, source string, received_at timestamp, header_text string"

# a dirty logger file (made-up values); the last field is the row number.
F1_LINES = [
    ("2024-01-01 00:15:00", "A", "6.5", "21", "2", "1.5", " warning ", "low"),
    ("2024-01-01 00:00:00", "A", "6.0", "20", "1", "1.0", "normal", "low"),
    ("2024-01-01 00:00:00", "A", "6.25", "20", "1", "1.0", "Normal", "High"),
    ("2024-01-01 00:00:00", "A", "oops", "20", "1", "1.0", "critical", "low"),
    ("not a time", "A", "6.0", "20", "1", "1.0", "normal", "low"),
    ("2024-01-01 00:30:00", "", "6.0", "20", "1", "1.0", "normal", "low"),
    ("2024-01-01 00:30:00", "A", "6.0", "20", "1", "1.0", "normal", "None"),
    ("2024-01-01 00:45:00", "A", "6.0", "20", "1", "1.0", "normal", "none"),
    ("2024-01-01 00:00:00", "B", "99", "20", "1", "1.0", " ", "low"),
    ("2024-01-01 00:15:00", "B", "1d", "20", "1", "1.0", "normal", "low"),
]


def _readings(spark, lines, upload_id=1):
    rows = [(i + 1, upload_id, i + 1, *cells, None, None) for i, cells in enumerate(lines)]
    return spark.createDataFrame(rows, READING_SCHEMA)


def _uploads(spark, header, upload_id=1):
    return spark.createDataFrame(
        [(upload_id, "f.csv", None, "logger", dt.datetime(2024, 1, 2), header)], UPLOAD_SCHEMA
    )


def test_f1_dirty_csv(spark):
    header = " timestamp ,tank_id, ph ,temp_c,turb_ntu,ec,water_status_label,algae_label,row"
    clean = clean_readings(_readings(spark, F1_LINES), _uploads(spark, header))
    got = sorted((r.src_seq, r.tank_id, r.timestamp.strftime("%H:%M"), r.ph, r.water_status_label, r.algae_label)
                 for r in clean.collect())
    assert got == [
        (1, "A", "00:15", 6.5, "WARNING", "LOW"),
        (3, "A", "00:00", 6.25, "NORMAL", "HIGH"),
        (8, "A", "00:45", 6.0, "NORMAL", "NONE"),
        (9, "B", "00:00", 99.0, "", "LOW"),
    ]


def test_f2_missing_columns(spark):
    header = "timestamp,tank_id,PH,temp_c,turb_ntu,water_status_label,algae_label"
    row = required_column_check(_uploads(spark, header)).first()
    assert row.missing == ["ph", "ec"] and row.accepted is False
    clean = clean_readings(_readings(spark, F1_LINES[:3]), _uploads(spark, header))
    assert clean.count() == 0


def _series_input(spark, points, day=dt.datetime(2024, 1, 1), tank="T"):
    rows = [(day + dt.timedelta(minutes=m), tank, float(ph), 20.0, 1.0, 1.0, lab, "LOW") for m, ph, lab in points]
    return spark.createDataFrame(
        rows, "timestamp timestamp_ntz, tank_id string, ph double, temp_c double, turb_ntu double, ec double, "
              "water_status_label string, algae_label string")


def _resampled(spark, points, width=dt.timedelta(minutes=15), day=dt.datetime(2024, 1, 1), **kw):
    out = series_from_lines(_series_input(spark, points, day), width, **kw).collect()
    return sorted((int((r.timestamp - day).total_seconds() // 60), r.ph, r.water_status_label) for r in out)


@pytest.mark.parametrize(
    "points, expected",
    [
        ([(2, 6, "A"), (10, 7, "B"), (17, 8, "C"), (30, 5, "D"), (40, 6, "E"), (80, 9, "F")],
         [(15, 8.0, "B"), (30, 5.5, "D"), (75, 9.0, "E")]),
        ([(7, 1, "A"), (22, 2, "B"), (37, 3, "C")], [(0, 1.0, "A"), (15, 2.0, "B"), (30, 3.0, "C")]),
        ([(7, 1, "A"), (22, 2, "B"), (37, 3, "C"), (67, 4, "D")], [(15, 2.0, "A"), (30, 3.0, "B"), (60, 4.0, "C")]),
        ([(7, 1, "A"), (22, 2, "B")], [(15, 2.0, "A")]),
    ],
)
def test_f3_resampling(spark, points, expected):
    assert _resampled(spark, points) == expected


def test_f3_width_not_dividing_the_day(spark):
    day = dt.datetime(2024, 1, 2)
    got = _resampled(spark, [(0, 1, "A"), (8, 2, "B")], dt.timedelta(minutes=7), day, anchor=ANCHOR_FIRST_DAY)
    assert got == [(0, 1.0, "A"), (7, 2.0, "A")]


def test_f3_pure_asof_drops_first_regular_bucket(spark):
    got = _resampled(spark, [(7, 1, "A"), (22, 2, "B"), (37, 3, "C")], regular_rule=False)
    assert got == [(15, 2.0, "A"), (30, 3.0, "B")]


def test_f4_features_reach_across_gaps(spark):
    xs = [1, 2, 4, 8, 8, 3]
    gaps = [0, 15, 60 * 24, 15, 60 * 48, 15]
    minutes, t = [], 0
    for g in gaps:
        t += g
        minutes.append(t)
    df = _series_input(spark, [(m, x, "A") for m, x in zip(minutes, xs)])
    got = [(r.ph_rm2, r.ph_rm4, r.ph_rs2, r.ph_d2) for r in add_trailing_features(df).orderBy("timestamp").collect()]
    expected = [(None, None, None, None), (1.5, None, 0.707107, None), (3.0, None, 1.414214, 3.0),
                (6.0, 3.75, 2.828427, 6.0), (8.0, 5.5, 0.0, 4.0), (5.5, 5.75, 3.535534, -5.0)]
    for g, e in zip(got, expected):
        assert all((a is None and b is None) or abs(a - b) < 1e-6 for a, b in zip(g, e)), (g, e)


def test_f4_non_finite_inputs_null_the_statistics(spark):
    df = _series_input(spark, [(0, 1, "A"), (15, float("inf"), "A"), (30, 2, "A"), (45, 3, "A"), (60, 4, "A"), (75, 5, "A")])
    rows = add_trailing_features(df).orderBy("timestamp").collect()
    assert rows[1].ph_rm2 is None and rows[2].ph_rs2 is None and rows[4].ph_rm4 is None
    assert rows[5].ph_rm4 == 3.5 and rows[3].ph_d2 == float("-inf")


@pytest.mark.parametrize(
    "n, ratio, train",
    [(1, 0.2, 1), (2, 0.2, 1), (4, 0.2, 3), (5, 0.2, 4), (6, 0.2, 4), (10, 0.2, 8), (11, 0.2, 8), (90, 0.3, 62)],
)
def test_f5_split(spark, n, ratio, train):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * i), "T") for i in range(n)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, tank_id string")
    got = time_split(df, ratio).agg(F.count_if("is_train"), F.count_if(~F.col("is_train"))).first()
    assert (got[0], got[1]) == (train, n - train)


def test_split_rejects_bad_ratio(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), "T")], "timestamp timestamp_ntz, tank_id string")
    with pytest.raises(ValueError):
        time_split(df, 1.5)


F6_PAIRS = [("A", "A")] * 3 + [("A", "B"), ("A", "D"), ("B", "B"), ("B", "A"), ("C", "B")]


def test_f6_metrics(spark):
    scored = spark.createDataFrame([("t", a, b) for a, b in F6_PAIRS], "target string, label string, prediction string")
    pairs = pair_counts(scored)
    report = {r["class"]: r for r in report_table(per_class(pairs)).collect()}
    assert report["A"].precision == pytest.approx(0.75) and report["A"].recall == pytest.approx(0.6)
    assert report["B"].f1 == pytest.approx(0.4) and report["C"].f1 == 0.0 and report["D"].support == 0
    assert report["accuracy"].f1 == pytest.approx(0.5)
    assert report["macro avg"].f1 == pytest.approx(0.266667, abs=1e-6)
    assert report["macro avg"].precision == pytest.approx(0.270833, abs=1e-6)
    assert report["weighted avg"].f1 == pytest.approx(0.516667, abs=1e-6)
    matrix = {(r.true_class, r.predicted_class): r["count"] for r in confusion_table(pairs).collect()}
    assert len(matrix) == 16 and [matrix[("A", c)] for c in "ABCD"] == [3, 1, 0, 1]
    assert all(matrix[("D", c)] == 0 for c in "ABCD") and all(matrix[(c, "C")] == 0 for c in "ABCD")


def test_f7_class_order_and_weights(spark):
    labels = ["NORMAL"] * 6 + ["WARNING"] * 3 + ["CRITICAL"]
    rows = [("T", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), lab, "LOW", True) for i, lab in enumerate(labels)]
    split = spark.createDataFrame(rows, "tank_id string, timestamp timestamp_ntz, water_status_label string, algae_label string, is_train boolean")
    idx = [(r["class"], r.class_id) for r in class_index_table(split).where("target = 'water_status_label'").orderBy("class_id").collect()]
    assert idx == [("CRITICAL", 0), ("NORMAL", 1), ("WARNING", 2)]
    w = {r["class"]: r.weight for r in class_weight_table(split).where("target = 'water_status_label'").collect()}
    assert w == pytest.approx({"CRITICAL": 10 / 3, "NORMAL": 10 / 18, "WARNING": 10 / 9})


@pytest.mark.parametrize(
    "anchor, stamps",
    [
        ("month_end", ["2024-01-31", "2024-01-31", "2024-01-31", "2024-03-31"]),
        ("week_end", ["2024-01-28", "2024-02-04", "2024-02-04", "2024-03-03"]),
        ("quarter_end", ["2024-03-31", "2024-03-31", "2024-03-31", "2024-03-31"]),
        ("year_end", ["2024-12-31", "2024-12-31", "2024-12-31", "2024-12-31"]),
    ],
)
def test_period_end_calendar_grids(spark, anchor, stamps):
    times = [dt.datetime(2024, 1, 28, 12), dt.datetime(2024, 1, 31, 0), dt.datetime(2024, 1, 31, 0, 0, 1),
             dt.datetime(2024, 3, 3, 0)]
    df = spark.createDataFrame([(t,) for t in times], "timestamp timestamp_ntz")
    got = [r.bucket_start.strftime("%Y-%m-%d") for r in with_bucket(df, anchor=anchor).orderBy("timestamp").collect()]
    assert got == stamps


def test_month_end_labels_are_those_at_the_stamp(spark):
    day = dt.datetime(2024, 1, 30)
    got = series_from_lines(_series_input(spark, [(0, 1, "A"), (60, 3, "B"), (60 * 24, 5, "C"), (60 * 25, 7, "D")], day),
                            anchor="month_end").orderBy("timestamp").collect()
    assert [(r.timestamp.strftime("%m-%d"), r.ph, r.water_status_label) for r in got] == [("01-31", 4.0, "C")]


def test_regularity_from_aggregates_agrees_with_gap_statistics(spark, sf001):
    from tankline.operators.resample import resample
    from tankline.plans.series import regular_series_tanks_from_tables
    from tankline.sources.landed import read_landed

    t = read_landed(spark, sf001)
    clean = clean_readings(t.readings, t.uploads)
    from_gaps = {r.tank_id: r.is_regular for r in regular_series_tanks_from_tables(spark, sf001).collect()}
    from_buckets = {r.tank_id: r.is_regular for r in resample(clean, keep_all=True).select("tank_id", "is_regular").distinct().collect()}
    assert from_gaps == from_buckets
