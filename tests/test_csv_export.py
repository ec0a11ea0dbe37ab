"""A single CSV file in many splits; its lines are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest
from tankline.sources.csv_export import read_csv_export
from tankline.spec import DEFAULT_SPEC

NAMES = (*DEFAULT_SPEC.required, *DEFAULT_SPEC.extras)


@pytest.fixture
def splits(spark):
    """Makes Spark read files in splits of so many bytes."""
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {key: spark.conf.get(key) for key in keys}

    def set_size(size):
        spark.conf.set(keys[0], size)
        spark.conf.set(keys[1], 0)

    yield set_size
    for key, value in before.items():
        spark.conf.set(key, value)


def _lines(count=200):
    """Lines with repeated times, invalid later copies and notes with quotes and line breaks."""
    rng = random.Random(3)
    notes = ["", "NA", "plain", 'says "hi"', "two\nlines", "a,b\r\nc\n\n\nd", '"', "\n" * 40, "x" * 950 + "\n" + "y" * 1900]
    return [
        [f"2024-05-01 10:{rng.randrange(20):02}:00", f"T{rng.randrange(3)}", rng.choice(["6.5", "7", "bad"]), str(i), "1", "1.5",
         " ok ", "low", "fw1", rng.choice(notes) if i % 5 == 0 else ""]
        for i in range(count)
    ]


def _write(path, lines, end="\n"):
    with open(path, "w", newline="") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow([f" {name} " for name in NAMES])
        out.writerows(lines)
    return str(path)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("size", [900, 1 << 27])
def test_records_do_not_depend_on_the_splits(spark, tmp_path, splits, size, end):
    lines = _lines()
    path = _write(tmp_path / "export.csv", lines, end)
    splits(size)
    found = read_csv_export(spark, path, NAMES).orderBy("position")
    assert [list(r)[:-1] for r in found.collect()] == [[c or None for c in line] for line in lines]


def test_a_large_file_is_read_by_several_tasks_without_python(spark, tmp_path, splits):
    path = _write(tmp_path / "export.csv", [line[:9] + [""] for line in _lines()])
    splits(2000)
    found = read_csv_export(spark, path, NAMES)
    assert found.rdd.getNumPartitions() > 5
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
