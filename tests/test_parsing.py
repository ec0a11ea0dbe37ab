"""Strict parsing of raw cells and label normalisation."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tankline.functions import normalize_label, null_missing, parse_sensor, parse_timestamp
from tankline.spec import MISSING_TOKENS


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_timestamps_strict(spark):
    values = [
        "2024-03-01 10:00:00", "2024-03-01T10:00:00", "2024-03-01 10:00:00.5", "2024-03-01T10:00:00.123456",
        "2024-02-30 10:00:00", "2024-03-05 25:61:00", "0000-00-00 00:00:00", "2024-03-01 10:00:60",
        "2024-03-01 24:00:00", "2024/04/11 08:30", "24/03/2024 10:15", " 2024-03-01 10:00:00",
        "2024-03-01 10:00:00.1234567", "not a time", "NA", None,
    ]
    got = _one_col(spark, values, parse_timestamp)
    assert got[:4] == [
        dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 10),
        dt.datetime(2024, 3, 1, 10, 0, 0, 500000), dt.datetime(2024, 3, 1, 10, 0, 0, 123456),
    ]
    assert got[4:] == [None] * (len(values) - 4)


def test_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one_col(spark, ["2024-03-10 02:30:00"], parse_timestamp)
        assert got == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sensors_strict(spark):
    values = ["6.5", "-1", "99", ".5", "5.", "1e3", "-1E-2", "inf", "-Infinity", "+INF",
              "1d", "12f", "6,5", "0x1p3", "1.2.3", "NaN", "nan", " 6", "", None, "oops"]
    got = _one_col(spark, values, parse_sensor)
    assert got[:10] == [6.5, -1.0, 99.0, 0.5, 5.0, 1000.0, -0.01, float("inf"), float("-inf"), float("inf")]
    assert got[10:] == [None] * (len(values) - 10)


def test_missing_tokens(spark):
    got = _one_col(spark, [*MISSING_TOKENS, "none", "  ", "x"], null_missing)
    assert got == [None] * len(MISSING_TOKENS) + ["none", "  ", "x"]


def test_label_normalisation(spark):
    got = _one_col(spark, [" warning ", "\tlow", " HIGH ", "  ", "none", "Mod erate"], normalize_label)
    assert got == ["WARNING", "LOW", "HIGH", "", "NONE", "MOD ERATE"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" \t abcXYZ-", max_size=8), min_size=1, max_size=8))
def test_normalisation_is_idempotent_and_folds_case(spark, labels):
    df = spark.createDataFrame([(v,) for v in labels], "s string")
    once = df.select(normalize_label("s").alias("n"))
    twice = once.select(normalize_label("n").alias("n2"), "n").collect()
    assert all(r["n"] == r["n2"] for r in twice)
    folded = df.select(normalize_label(F.lower("s")).alias("a"), normalize_label(F.concat(F.lit(" "), "s")).alias("b"),
                       normalize_label("s").alias("c")).collect()
    assert all(r["a"] == r["b"] == r["c"] for r in folded)


def test_nothing_may_follow_a_value(spark):
    df = spark.createDataFrame([("6.5\n", "2024-01-01 00:00:00\n"), ("inf\n", "2024-01-01 00:00:00 ")], "n string, t string")
    assert [tuple(r) for r in df.select(parse_sensor("n"), parse_timestamp("t")).collect()] == [(None, None)] * 2
