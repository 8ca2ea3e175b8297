"""Quality scores: a kernel model over document statistics."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import bounded_sample, saved

# The model learns from about so many labelled documents; a fifth of them calibrates the scores.
SAMPLE_DOCUMENTS = 20_000
RANDOM_FEATURES = 300
_WIDTH, _RIDGE, _SEED = 2.5, 1e-3, 7
_TASKS = 16


def _kinds() -> np.ndarray:
    """A row for each kind of byte: upper case, lower case, digits, white space, .,;:'"?!-(), and other symbols."""
    kinds = np.zeros((6, 256), np.int64)
    for b in range(128):
        c = chr(b)
        k = 0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 3 if c.isspace() else 4 if c in \
            ".,;:'\"?!-()" else 5
        kinds[k, b] = 1
    return kinds


_KINDS = _kinds()


def text_statistics(text: str) -> list[float]:
    """Statistics of a whole text; all are defined for an empty one."""
    data = np.frombuffer(text.encode(), np.uint8)
    upper, lower, digits, spaces, points, symbols = (_KINDS @ np.bincount(data, minlength=256)).tolist()
    words, lines, size = text.split(), text.split("\n"), max(1, len(data))
    distinct = len(set(words))
    return [math.log1p(len(text)), math.log1p(len(words)), (len(text) - spaces) / max(1, len(words)),
            upper / max(1, upper + lower), digits / size, spaces / size, points / size, math.sqrt(symbols / size),
            math.log1p(distinct) / math.log(len(words) + 2), distinct / max(1, len(words)),
            len(set(lines)) / len(lines)]


def _statistics(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def statistics(column: pa.Array) -> pa.Array:
        return pa.array([text_statistics(value.as_py() or "") for value in column], pa.list_(pa.float64()))

    return statistics(text)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve that fits ``labels`` over ``scores`` best, by pooling neighbours."""
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []  # sum of labels, rows, sum of scores
    for x, y in zip(scores[order].tolist(), labels[order].tolist()):
        pools.append([y, 1, x])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            y, n, x = pools.pop()
            pools[-1] = [pools[-1][0] + y, pools[-1][1] + n, pools[-1][2] + x]
    return np.array([x / n for _, n, x in pools]), np.array([y / n for y, n, _ in pools])


@dataclass
class QualityModel:
    """Random Fourier features of standardised statistics, their weights, and a calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel, and a constant."""
        random = np.random.default_rng(_SEED)
        turns = random.normal(0, 1 / _WIDTH, (len(self.mean), RANDOM_FEATURES))
        shift = random.uniform(0, 2 * np.pi, RANDOM_FEATURES)
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.cos(scaled @ turns + shift) * math.sqrt(2 / RANDOM_FEATURES),
                                np.ones(len(statistics))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, text: Column) -> Column:
        """The probability (0 to 1) that a text is of good quality; null and empty texts get one too."""
        @F.arrow_udf("double")
        def score(column: pa.Array) -> pa.Array:
            found = np.array([text_statistics(value.as_py() or "") for value in column]).reshape(-1, len(self.mean))
            return pa.array(np.interp(self.raw(found), *self.curve))

        return score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel:
    """Learn from a bounded sample of ``labels`` (``doc_id`` and a 0/1 column) and the texts of ``docs``.

    Every task adds up the normal equations of its rows, and the sums of a
    fixed number of tasks are solved as a ridge regression.  Null labels and
    labels without a document teach nothing.  If no label is left, every
    text scores 0.5.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")).filter(
        F.col("label").isin(0.0, 1.0))
    sample = bounded_sample(known, "doc_id", SAMPLE_DOCUMENTS).dropDuplicates(["doc_id"])
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(
        F.broadcast(sample), "doc_id").select(  # bounded by SAMPLE_DOCUMENTS
        "label", _statistics(F.col("text")).alias("statistics"),
        (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0).alias("calibrates")))
    size = len(text_statistics(""))
    columns = [F.col("statistics")[k] for k in range(size)]
    summary = rows.agg(*map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if summary[0] is None:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(RANDOM_FEATURES + 1),
                            (np.array([0.0]), np.array([0.5])))
    model = QualityModel(np.array(summary[:size]), np.maximum(np.array(summary[size:]), 1e-6), np.zeros(0),
                         (np.zeros(0), np.zeros(0)))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((RANDOM_FEATURES + 1, RANDOM_FEATURES + 2))
        for batch in batches:
            z = model.features(np.array(batch.column(1).to_pylist()).reshape(-1, size))
            total += z.T @ np.column_stack([z, batch.column(0).to_numpy()])
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    fitting = rows.filter("not calibrates").select("label", "statistics").coalesce(_TASKS)
    total = sum(np.frombuffer(row[0]).reshape(RANDOM_FEATURES + 1, -1)
                for row in fitting.mapInArrow(equations, "total binary").collect())
    ridge = _RIDGE * max(1.0, total[-1, -2]) / RANDOM_FEATURES * np.eye(RANDOM_FEATURES + 1)
    model.weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])
    judged = rows.filter("calibrates").select("label", "statistics").collect() or rows.select(
        "label", "statistics").collect()
    model.curve = isotonic(model.raw(np.array([row[1] for row in judged])), np.array([row[0] for row in judged]))
    return model
