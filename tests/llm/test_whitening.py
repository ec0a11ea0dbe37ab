"""Spectra, whitened values and exact deviations against direct computation."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tankline.llm import whitening as wh
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<float>, label int, n int, x string"


@pytest.mark.parametrize("size", [1, 2, 7, 33])
@pytest.mark.parametrize("kind", ["whole", "mixed sizes", "flat"])
def test_rank_one_updates_keep_the_spectrum(size, kind):
    rng = np.random.default_rng(size)
    values, basis, total = np.zeros(size), np.eye(size), np.zeros((size, size))
    for _ in range(80):
        vector = np.round(2 * rng.normal(size=size)) if kind == "whole" else rng.normal(size=size)
        if kind == "mixed sizes":
            vector *= 10.0 ** rng.integers(-3, 3)
        if kind == "flat":
            vector[size // 2 :] = 0
        values, basis = wh.add_rank_one(values, basis, vector)
        total += np.outer(vector, vector)
    largest = max(np.linalg.eigvalsh(total)[-1], 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(total)).max() <= 1e-12 * largest
    assert np.abs(basis.T @ basis - np.eye(size)).max() < 1e-10
    assert np.abs(basis * values @ basis.T - total).max() <= 1e-10 * largest


def plain_rows(rows, components=4):
    """The expected result of rows (vec_id, embedding), computed in one place."""
    kept = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    size = max(len(x) for _, x in kept)
    kept = [(i, x + [0] * (size - len(x))) for i, x in kept]
    fit = np.array(sorted({tuple(x) for _, x in kept}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centre = np.array([s / n for s in sums])
    centred = fit.astype(float) - centre
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    found = {}
    for row, (i, x) in enumerate(kept):
        deviation = sum((n * a - b) ** 2 for a, b in zip(x, sums))
        for c in range(1, components + 1):
            white = (np.array(x, dtype=float) - centre) @ vectors[:, -c] / math.sqrt(values[-c])
            found[row, i, c] = (n, deviation, abs(white), values[-c] / values.sum())
    return sorted((i, c, *v) for (_, i, c), v in found.items())


def check(df, rows):
    got = df.collect()
    assert all(r.identity_error < 1e-6 for r in got)
    ours = sorted((r.vec_id, r.component, r.n, r.deviation, abs(r.whitened), r.explained) for r in got)
    expected = plain_rows(rows)
    assert [r[:4] for r in ours] == [r[:4] for r in expected]
    assert np.allclose([r[4:] for r in ours], [r[4:] for r in expected], rtol=1e-7, atol=1e-7)


def test_rows_match_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    spread = np.array([3, 2, 1.4, 1, 0.5, 0.1])
    rows = [(i, (rng.normal(size=6) * spread).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(200)]  # copies count once in the fit
    rows += [(2000, [1.0, 2.0]), (2001, None), (2002, [1.0, None] * 3), (2003, [float("nan")] * 6),
             (2004, [float("inf")] * 6), (7, rows[7][1])]
    df = spark.createDataFrame([(i, v, 0, 1, "own") for i, v in rows], SCHEMA).repartition(7)
    check(wh.whitened_embeddings(df), rows)


def test_stored_embeddings(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check(wh.whitened_embeddings_from_tables(spark, folder), rows)


def test_without_variance_there_are_no_components(spark):
    for rows in ([], [(1, [0.5, 0.5], 0, 1, "")] * 3, [(1, None, 0, 1, ""), (2, [], 0, 1, "")]):
        assert wh.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 1.0], 0, 1, "") for i in range(5)], SCHEMA)
    assert {r.component for r in wh.whitened_embeddings(line).collect()} == {1}


def test_deviations_stay_exact_beyond_doubles():
    fitted = wh.Whitening(3, [2**40 + 1, 5], np.eye(2), np.ones(2), np.ones(2))
    rows = np.array([[2**29, 1], [2**61, 0]])
    assert fitted.deviations(rows) == [None, None]
    fitted.sums = [2**31 + 1, 5]
    assert fitted.deviations(rows[:1]) == [(3 * 2**29 - 2**31 - 1) ** 2 + 4]
