"""Seeded sampling and splitting that keep every chosen row whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def poisson_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Repeat each row k times, k drawn from Poisson(``fraction``)."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def split_column(df: DataFrame, weights: Sequence[float], seed: int, out: str = "split") -> DataFrame:
    """Tag every row with a part number drawn by ``weights``.

    One pass and one random draw per row, so the parts are disjoint and
    together hold every row; the same seed and layout give the same parts.
    """
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative and not all zero")
    u = F.rand(seed)
    expr = F.lit(len(weights) - 1)
    bound = 0.0
    bounds = []
    for w in weights[:-1]:
        bound += w / total
        bounds.append(bound)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < bounds[i], F.lit(i)).otherwise(expr)
    return df.withColumn(out, expr.cast("int"))
