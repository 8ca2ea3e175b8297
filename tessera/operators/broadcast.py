"""Joins against a side that is usually small, broadcast only after a check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

# Largest number of rows broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is small.

    ``small`` is checkpointed (written once to the shared checkpoint folder,
    so it is computed once, survives the loss of an executor, and is never
    confused with an earlier result of the same plan) and counted up to
    ``row_limit + 1`` rows.  Within the limit it is broadcast, so the large
    side is not shuffled; beyond it the join is left to Spark (sort-merge,
    with adaptive skew splitting).
    """
    checkpoint_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    if small.limit(row_limit + 1).count() <= row_limit:
        small = F.broadcast(small)
    return big.join(small, on, how)
