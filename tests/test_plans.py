"""Physical plan shape: JVM-side expressions, bounded exchanges, pruned scans."""

from __future__ import annotations

from tankline.plans.pipeline import clean_readings, ml_table
from tankline.sources.landed import read_landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ml_table_plan(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        t = read_landed(spark, sf001)
        plan = _plan(ml_table(t.readings, t.uploads))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Raw lines are exchanged once, by (tank, bucket, minute slice); then only partial
    # bucket aggregates by (tank, bucket) and the bucket table by tank.  The fourth
    # exchange de-duplicates the small manifest.
    keys = sorted(
        line.split("hashpartitioning(")[1].split(")")[0].split(", ")[:-1]
        for line in plan.splitlines() if "Exchange hashpartitioning" in line
    )
    names = [[k.split("#")[0] for k in ks] for ks in keys]
    assert sorted(names) == sorted([["tank_id"], ["tank_id", "bucket_start"], ["tank_id", "bucket_start", "_slice"], ["upload_id"]]), plan
    assert "PartialAggregate" in plan or "partial_avg" in plan
    # The note column (kilobytes of diagnostics) is never read for the ML table.
    assert "note" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_clean_readings_windows_are_keyed(spark, sf001):
    t = read_landed(spark, sf001)
    plan = _plan(clean_readings(t.readings, t.uploads))
    assert "SinglePartition" not in plan
    # Superseded copies are dropped map-side, before the (tank, time) exchange.
    lines = plan.splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(tank_id" in line)
    assert exchange < partial
