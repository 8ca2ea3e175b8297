"""Shards by rendezvous hashing: a record's key and the shards' weights alone decide where it goes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import written

# Bits of a hash that become a number between 0 and 1; half a step more still fits a double exactly.
_BITS = 52


def rendezvous(keys: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins a record of these keys.

    Each shard draws an exponential waiting time from the hash of the keys and
    its own number, divided by its weight, and the shortest one wins.  So a
    shard gets records in proportion to its weight, and as no draw depends on
    the other shards, a new or heavier shard takes records only into itself,
    and the records of a removed or lighter one spread over the rest.  A
    shard of weight 0 gets nothing.  Null keys are a key like any other.
    """
    if not any(weight > 0 for weight in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    missing = [F.col(key).isNull() if isinstance(key, str) else key.isNull() for key in keys]
    draw = lambda shard: (F.shiftrightunsigned(F.xxhash64(*keys, *missing, F.lit(shard)), 64 - _BITS) + F.lit(0.5)) / F.lit(
        float(1 << _BITS))
    waits = [F.struct((-F.log(draw(shard)) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))
             for shard, weight in enumerate(weights) if weight > 0]
    return F.array_min(F.array(*waits))["shard"]


def assign_shards(records: DataFrame, keys: Sequence[str], weights: Sequence[float],
                  next_weight: float = 1.0) -> DataFrame:
    """``row, shard, slot, grown_shard`` for every row of ``records``.

    ``row`` holds all columns, so that none can clash with ours.  ``slot``
    numbers the rows of a shard from 0 without gaps.  ``grown_shard`` is where
    the row would go if one more shard of weight ``next_weight`` were added.

    Repeated rows each get a slot of their own in one shard; no rows give no
    rows.  Rows are numbered within the partition they were read in, and one
    count for each shard and partition puts these runs in line, so no task
    ever holds a shard, however many rows share a key.
    """
    placed = written(records.select(
        F.struct("*").alias("row"), rendezvous(keys, weights).alias("shard"),
        rendezvous(keys, [*weights, next_weight]).alias("grown_shard"), F.spark_partition_id().alias("run")))
    order = [F.col("row")[key] for key in keys]
    local = placed.withColumn("place", F.row_number().over(Window.partitionBy("shard", "run").orderBy(*order)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return local.join(runs, ["shard", "run"]).select(
        "row", "shard", (F.col("before") + F.col("place") - 1).alias("slot"), "grown_shard")


def write_shards(assigned: DataFrame, folder: str, rows_per_file: int = 1_000_000, name: str = "shard") -> None:
    """Write the rows of ``assign_shards`` as Parquet below ``folder``, in a folder ``shard=N`` for each shard.

    A file holds ``rows_per_file`` rows, in order of their slots; only the last
    one of a shard can hold fewer.  ``name`` is the column that the folders
    stand for; choose another where the rows have a column ``shard``.
    """
    file = F.floor(F.col("slot") / rows_per_file)
    assigned.select("row", "shard", "slot", file.alias("file")).repartition("shard", "file").sortWithinPartitions(
        "shard", "slot").select("row.*", F.col("shard").alias(name)).write.option(
        "maxRecordsPerFile", rows_per_file).partitionBy(name).parquet(folder)
