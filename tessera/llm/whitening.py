"""Whitened embeddings: leading principal components found one by one, with proof of their numbers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import written

# Steps of an embedding's whole numbers in 1.0.
STEPS = 256
# Eigenvalues below this share of the largest one are rounding, not variance.
_NOTHING = 1e-12


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law of inertia, as many as ``D`` has positive entries where
    ``matrix - shift I = L D L^T``.
    """
    left = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(left).max(), np.finfo(float).tiny)
    above = 0
    for k in range(len(left)):
        pivot = left[k, k] if abs(left[k, k]) > tiny else -tiny
        above += pivot > 0
        column = left[k + 1:, k]
        left[k + 1:, k + 1:] -= np.outer(column, column / pivot)
    return above


def _iterate(matrix: np.ndarray, value: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``value`` and its vector, orthogonal to ``found``, by Rayleigh quotient iteration."""
    size, scale = len(matrix), np.abs(matrix).max()
    vector = np.random.default_rng(seed).normal(size=size)
    for step in range(60):
        shifted = matrix - value * np.eye(size)
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(shifted + np.finfo(float).eps * scale * np.eye(size), vector)
        for _ in range(2):  # the second time removes what rounding left
            vector /= np.linalg.norm(vector)
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step < 2:  # two steps of plain inverse iteration first, so that the start doesn't choose the eigenvalue
            continue
        value = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - value * vector) <= 8 * np.finfo(float).eps * scale * size ** 0.5:
            break
    return float(value), vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Inertia counts halve an interval until it holds the wanted eigenvalue
    alone; Rayleigh quotients then converge to it cubically, and if they leave
    the interval, it is halved further.  Counts just below and above the
    result certify its number.  Equal eigenvalues can't be parted: each gets a vector orthogonal
    to those before it.  Eigenvalues that are zero but for rounding are left out.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    values, vectors = [], np.zeros((0, size))
    for number in range(1, min(count, size) + 1 if top else 1):
        low, high = -top * 1e-9, top
        while True:
            alone = eigenvalues_above(matrix, low) == number and eigenvalues_above(matrix, high) == number - 1
            close = high - low <= 1e-13 * top
            if alone or close:
                value, vector = _iterate(matrix, (low + high) / 2, vectors, number)
                error = 1e-12 * top
                if close or low <= value <= high and (
                        eigenvalues_above(matrix, value - error) >= number > eigenvalues_above(matrix, value + error)):
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
        if value <= _NOTHING * top:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """What turns vectors of whole numbers into whitened components."""

    rows: int  # different vectors that it was learned from
    sums: tuple[int, ...]  # of each dimension, over them
    values: np.ndarray  # eigenvalues of their covariance, falling
    vectors: np.ndarray  # and unit vectors, as rows
    variance: float  # of all dimensions together

    def project(self, x: np.ndarray) -> np.ndarray:
        centred = x - np.array([total / max(1, self.rows) for total in self.sums])
        return centred @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum over dimensions of ``(rows * x - sums)^2`` for each row."""
        most = max(self.rows * int(np.abs(x).max(initial=0)), 0) + max(map(abs, self.sums), default=0)
        kind = np.int64 if len(self.sums) * most ** 2 < 1 << 62 else object
        return ((x.astype(kind) * self.rows - np.array(self.sums, kind)) ** 2).sum(axis=1).tolist()


def whole_numbers(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, x``: each entry times 256, rounded down; vectors that are null, empty or hold a null or non-finite entry go."""
    usable = F.forall("values", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("values")).filter(
        (F.size("values") > 0) & usable).select("vec_id", F.transform("values", lambda c: F.floor(c * STEPS)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_of_products(fit: DataFrame, rows_of) -> np.ndarray:
    """The sum of ``y y^T`` over the rows ``y`` that ``rows_of`` makes of each batch of vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                y = rows_of(_matrix(batch.column("x")))
                total = total + y.T @ y
        if not np.isscalar(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (i.ravel(), j.ravel(), total.ravel()))), ["i", "j", "part"])

    cells = fit.select("x").mapInArrow(products, "i bigint, j bigint, part double").groupBy("i", "j").agg(
        F.sum("part").alias("total")).collect()
    size = max((cell.i for cell in cells), default=-1) + 1
    found = np.zeros((size, size))
    for cell in cells:
        found[cell.i, cell.j] = cell.total
    return (found + found.T) / 2


def fit_whitening(vectors: DataFrame, components: int = 4) -> tuple[Whitening, float]:
    """The whitening of ``whole_numbers`` vectors, and how far the whitened covariance is from the identity at most.

    Equal vectors count once.  All must have the same length.  Only sums and
    the covariance, whose size depends on the length of a vector, come to the driver.
    """
    fit = written(vectors.select("x").distinct())
    sums = fit.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count("*").alias("rows")).orderBy("place").collect()
    rows = sums[0].rows if sums else 0
    if any(row.rows != rows for row in sums) or fit.filter(F.size("x") != len(sums)).limit(1).count():
        raise ValueError("the vectors differ in length")
    means = np.array([int(row.total) / rows for row in sums])
    covariance = _sum_of_products(fit, lambda x: x - means) / max(1, rows)
    values, axes = leading_components(covariance, components)
    model = Whitening(rows, tuple(int(row.total) for row in sums), values, axes, float(np.trace(covariance)))
    error = np.abs(_sum_of_products(fit, model.project) / max(1, rows) - np.eye(len(values))).max(initial=0) if len(values) else 0.0
    return model, float(error)


def whiten_embeddings(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                      components: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and leading component.

    Entries become whole numbers of 1/256, and the components are the unit
    eigenvectors of the covariance of all different vectors, numbered from 1
    by falling variance.  ``whitened`` has mean 0 and variance 1 over them, ``explained`` is the component's
    share of the variance, ``deviation`` the exact squared distance of ``n`` times the vector from the sum of all.

    Vectors that are null, empty or hold a null or non-finite entry are left out; repeated rows all stay.
    There are fewer components where the vectors vary in fewer directions,
    and no rows where they don't vary or there are none.  Vectors of different lengths are an error.
    """
    whole = whole_numbers(vectors, vec_id, embedding)
    model, error = fit_whitening(whole, components)
    count = len(model.values)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not count or not batch.num_rows:
                continue
            x, times = _matrix(batch.column("x")), np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(times)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array([str(value) for value in model.deviations(x)]).take(pa.array(times)),
                pa.array(model.project(x).ravel()),
                pa.array(np.tile(model.values / model.variance, batch.num_rows) if count else [])],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    return whole.mapInArrow(whiten, f"vec_id {kind}, component int, deviation string, whitened double, explained double").select(
        "vec_id", "component", F.lit(model.rows).cast("bigint").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened", "explained", F.lit(error).alias("identity_error"))
