"""Whitening of embeddings by an eigendecomposition that is built up vector by vector.

Every partition keeps the spectrum of the vectors it has seen and changes it by rank-one
updates: the new eigenvalues are the roots of a secular equation, found between the old ones,
after parts that an update leaves alone have been set aside (deflation).  Spectra of two sets
of vectors are joined by the same updates.  The joined basis is then refined by one more pass
over all vectors, a Rayleigh-Ritz step with the exact mean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.tables import read_table, written

#: Whole numbers per unit of an embedding's entries, and components returned.
STEPS = 256
COMPONENTS = 4
#: Vectors whose triangular factor enters a spectrum at once, and spectra joined by one task.
BLOCK_ROWS = 4096
FAN_IN = 16
HALVINGS = 90
_SPECTRUM = "n long, mean array<double>, values array<double>, basis array<double>"


def _deflate_equal(values: np.ndarray, basis: np.ndarray, z: np.ndarray, least: float) -> None:
    """Turn the basis within groups of equal eigenvalues so that an update touches one vector of each."""
    ends = np.flatnonzero(np.append(np.diff(values) > least, True)) + 1
    for start, end in zip(np.append(0, ends[:-1]), ends):
        part = z[start:end]
        length = np.linalg.norm(part)
        if end - start < 2 or not length:
            continue
        mirror = part.copy()
        mirror[-1] += np.copysign(length, part[-1])
        mirror /= np.linalg.norm(mirror)
        basis[:, start:end] -= 2 * np.outer(basis[:, start:end] @ mirror, mirror)
        sign = -np.copysign(1.0, part[-1])
        part[:] = 0
        part[-1] = sign * length


def _secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(squares / (poles - x)), and every pole minus every root.

    Each root is bisected as a distance from the nearer pole, which keeps small distances exact.
    """
    width = np.append(np.diff(poles), squares.sum())
    middle = poles + width / 2
    in_left = 1 + (squares[:, None] / (poles[:, None] - middle)).sum(axis=0) >= 0
    in_left[-1] = True
    origin = np.where(in_left, poles, np.append(poles[1:], poles[-1]))
    low = np.where(in_left, 0.0, -width / 2)
    high = np.where(in_left, width / 2, 0.0)
    high[-1] = width[-1]
    apart = poles[:, None] - origin
    for _ in range(HALVINGS):
        at = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (squares[:, None] / (apart - at)).sum(axis=0) >= 0
        high, low = np.where(above, at, high), np.where(above, low, at)
    shift = np.where(in_left, high, low)
    return origin + shift, apart - shift


def add_rank_one(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of `basis @ diag(values) @ basis.T + outer(vector, vector)`, values rising."""
    z = basis.T @ vector
    size = z @ z
    if not size:
        return values, basis
    values, basis = values.copy(), basis.copy()
    least = 8 * np.finfo(float).eps * max(values[-1], size)
    _deflate_equal(values, basis, z, least)
    moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > least)
    if not len(moved):
        return values, basis
    poles = values[moved]
    roots, gaps = _secular_roots(poles, z[moved] ** 2)
    # The update that has exactly these roots; its vectors are orthogonal even for close roots.
    below = np.tril(np.ones(gaps.shape, dtype=bool), -1)
    others = poles[:, None] - np.where(below, poles, np.append(poles[1:], np.inf))
    others[:, -1] = -1.0
    weights = np.sqrt(np.abs(np.prod(gaps / others, axis=1)))
    turn = np.copysign(weights, z[moved])[:, None] / gaps
    basis[:, moved] = basis[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
    values[moved] = roots
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter (as eigenvalues and eigenvectors) of a set of vectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, n: int, mean: np.ndarray, updates: np.ndarray) -> None:
        """Join `n` vectors whose scatter about their `mean` is the sum of the outer squares of `updates`."""
        total = self.n + n
        shift = (mean - self.mean) * np.sqrt(self.n * n / total)
        for vector in (*updates, shift):
            self.values, self.basis = add_rank_one(self.values, self.basis, vector)
        self.mean = self.mean + (mean - self.mean) * (n / total)
        self.n = total

    def row(self) -> pa.RecordBatch:
        parts = [[self.n], [self.mean], [self.values], [self.basis.ravel()]]
        return pa.RecordBatch.from_arrays([pa.array(p) for p in parts], names=["n", "mean", "values", "basis"])


def as_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """A list column as rows of `size` numbers; shorter lists end in zeros."""
    flat, lengths = vectors.flatten().to_numpy(zero_copy_only=False), np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), size), dtype=flat.dtype)
    matrix[np.arange(size) < lengths[:, None]] = flat
    return matrix


def _decompose(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            rows = as_matrix(batch.column("x"), size).astype(float)
            for start in range(0, len(rows), BLOCK_ROWS):
                block = rows[start : start + BLOCK_ROWS]
                mean = block.mean(axis=0)
                centred = block - mean
                # The triangular factor has the block's scatter in no more rows than dimensions.
                spectrum.add(len(block), mean, centred if len(block) <= size else np.linalg.qr(centred, mode="r"))
        if spectrum.n:
            yield spectrum.row()

    return run


def _join_spectra(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = Spectrum.empty(size)
        for batch in batches:
            for row in batch.to_pylist():
                basis = np.array(row["basis"]).reshape(size, size)
                joined.add(row["n"], np.array(row["mean"]), (basis * np.sqrt(np.maximum(row["values"], 0))).T)
        if joined.n:
            yield joined.row()

    return run


def incremental_spectrum(fit: DataFrame, size: int) -> np.ndarray:
    """An orthonormal basis close to the eigenvectors of the scatter of `fit`'s vectors `x`."""
    parts = written(fit.mapInArrow(_decompose(size), _SPECTRUM), "spectra")
    while (count := parts.count()) > 1:
        parts = written(parts.repartition(-(-count // FAN_IN)).mapInArrow(_join_spectra(size), _SPECTRUM), "spectra")
    return np.linalg.qr(np.array(parts.first()["basis"]).reshape(size, size))[0]


def _scatter(fit: DataFrame, size: int, project: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of outer squares of all projected vectors, added up cell by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = project(as_matrix(batch.column("x"), size))
            total += rows.T @ rows
        cells = pa.array(np.arange(width * width, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([cells, pa.array(total.ravel())], names=["cell", "value"])

    sums = fit.mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("cell").collect()]).reshape(width, width)


@dataclass
class Whitening:
    """A fitted whitening: x is centred by `sums / n` and projected on the columns of `axes`."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def centre(self, rows: np.ndarray) -> np.ndarray:
        return rows - np.array([s / self.n for s in self.sums])

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centre(rows) @ self.axes / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """The exact squared length of n * x - sums; null where it does not fit in a long."""
        largest = self.n * float(np.abs(rows).max(initial=0)) + max(map(abs, self.sums))
        if largest**2 * len(self.sums) < 2**62:
            return ((self.n * rows - np.array(self.sums)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * rows.astype(object) - np.array(self.sums, dtype=object)) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in exact]


def whole_vectors(embedding: str | Column, steps: int = STEPS) -> Column:
    """Entries as whole multiples of 1 / `steps`, rounded down; null if an entry is missing or not finite."""
    entries = F.col(embedding).cast("array<double>") if isinstance(embedding, str) else embedding
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * steps).cast("long")))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to each different vector `x` (array of long) once; None if there is none with an entry.

    Components without variance are left out, so fewer than `components` may come back.
    """
    fit = written(vectors.select("x").where(F.size("x") > 0).distinct(), "distinct-vectors")
    n, size = fit.agg(F.count("x"), F.max(F.size("x"))).first()
    if not n:
        return None
    summed = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"))
    sums = [int(r["s"]) for r in summed.orderBy("pos").collect()]
    basis = incremental_spectrum(fit, size)
    centre = np.array([s / n for s in sums])
    inner = _scatter(fit, size, lambda rows: (rows - centre) @ basis, size) / n
    variances, turn = np.linalg.eigh(inner)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > np.finfo(float).eps * size * max(variances[-1], np.square(centre).max())]
    found = Whitening(n, sums, basis @ turn[:, order], variances[order], variances[order] / np.trace(inner))
    if len(order):
        unit = _scatter(fit, size, found.whiten, len(order)) / n
        found.identity_error = float(np.abs(unit - np.eye(len(order))).max())
    return found


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """`vec_id` and, for each component from 1, its `whitened` value and the fit's figures.

    Rows whose `embedding` is null or holds a missing or non-finite entry are dropped.  Vectors
    shorter than the longest count as ending in zeros.  Repeated vectors count once in the fit
    but every row is returned, also with a null or repeated id.  Without any variance, as in an
    empty table or one of equal vectors, there are no components and so no rows.  Further
    columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), whole_vectors("embedding").alias("x"))
    rows = rows.where("x is not null")
    fitted = fit_whitening(rows, components)
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if fitted is None or not len(fitted.variances):
        return embeddings.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(fitted.variances)
        for batch in batches:
            x = as_matrix(batch.column("x"), len(fitted.sums))
            each = pa.array(np.repeat(np.arange(len(x)), width))
            columns = [
                batch.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), fitted.n)),
                pa.array(fitted.deviations(x), pa.int64()).take(each),
                pa.array(fitted.whiten(x).ravel()),
                pa.array(np.tile(fitted.explained, len(x))),
                pa.array(np.full(len(each), fitted.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            )

    return rows.mapInArrow(run, schema)


def whitened_embeddings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened components of every embedding."""
    return whitened_embeddings(read_table(spark, tables_dir, "embeddings"))
