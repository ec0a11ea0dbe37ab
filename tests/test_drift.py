"""Shift of feature distributions between two groups of rows."""

from __future__ import annotations

import random
from statistics import median

import pytest

from conftest import assert_same_rows, duck_rows
from tankline.operators.drift import distribution_shift
from tankline.plans.holdout import FEATURE_DRIFT_SQL, feature_drift_from_tables


def test_feature_drift_matches_reference_sql(spark, sf001):
    assert_same_rows(feature_drift_from_tables(spark, sf001), duck_rows(sf001, FEATURE_DRIFT_SQL))


def test_against_a_direct_count(spark):
    rng = random.Random(3)
    rows = [(rng.random() < 0.3, float(rng.randrange(40)), rng.choice([None, 0.0, -0.0, 1e-12])) for _ in range(501)]
    df = spark.createDataFrame(rows, "side boolean, x double, y double")
    got = {r.column: r for r in distribution_shift(df, ["x", "y"], "side").collect()}
    sides = [[x for s, x, _ in rows if s == side] for side in (True, False)]
    share = lambda values, at: sum(v <= at for v in values) / len(values)
    assert got["x"].distance == pytest.approx(max(abs(share(sides[0], v) - share(sides[1], v)) for v in range(40)))
    assert (got["x"].true_median, got["x"].false_median) == tuple(map(median, sides))
    assert got["y"].distance == 0 and got["y"].true_rows + got["y"].false_rows == sum(y is not None for *_, y in rows)
    swapped = {r.column: r for r in distribution_shift(df.withColumn("side", ~df.side), ["x"], "side").collect()}
    assert swapped["x"].distance == got["x"].distance


def test_one_sided_and_empty_input_keep_all_columns(spark):
    df = spark.createDataFrame([(True, 1.0), (True, 2.0)], "side boolean, x double")
    assert [tuple(r) for r in distribution_shift(df, ["x"], "side").collect()] == [("x", 2, 0, None, 1.5, None)]
    assert [tuple(r) for r in distribution_shift(df.where("false"), ["x"], "side").collect()] == [("x", 0, 0, None, None, None)]
