"""Running counts of words over a stream whose lines can be late.

Tokens are kept in slices of event time, each with its counts from the start of
its slice, next to the totals of every word and slice.  A micro-batch counts
only the slices of its own tokens again.  A token's count is then its stored
one plus the totals of earlier slices: reading the result sorts nothing, and a late token corrects all later counts by changing one total.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.broadcast import join_small
from tessera.operators.ordered import ordered_scan, range_segments
from tessera.streaming.slices import SliceLog
from tessera.streaming.window_join import TOKENS_DDL, new_tokens

_TOKEN = ["seq", "ts", "side", "pos", "word"]


def _logs(folder: str, counts: Mapping[str, Column]) -> tuple[SliceLog, SliceLog]:
    numbers = ", ".join(f"{name} bigint" for name in counts)
    return (SliceLog(f"{folder}/tokens", ["seq", "pos"], "ts", f"{TOKENS_DDL}, {numbers}"),
            SliceLog(f"{folder}/totals", ["word", "since"], "since", f"word string, since timestamp, {numbers}"))


def count_tokens(folder: str, counts: Mapping[str, Column]) -> Callable[[DataFrame, int], None]:
    """The step for each micro-batch of lines; ``counts`` says how much each token adds to which running count."""
    tokens, totals = _logs(folder, counts)
    since = F.timestamp_micros(tokens.slice_of() * F.lit(tokens.seconds * 1_000_000))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tokens.merge(spark, batch_id)
        totals.merge(spark, batch_id)
        new, before, slices = new_tokens(batch, batch_id, tokens)
        rows = before.select(*_TOKEN).unionByName(new).withColumn("since", since)
        order = [F.col("ts").asc(), F.col("seq").asc(), F.col("pos").asc()]
        counted = ordered_scan(
            range_segments(rows, ["since", "word"], order), ["since", "word"], order=order,
            segments={"_t": F.col("_seg")}, segment_order=[F.col("_t")], cumulative=counts)
        tokens.write(counted.select(*_TOKEN, *counts), batch_id, whole=True)
        counted = tokens.read(spark, slices, before=batch_id + 1)
        totals.write(counted.groupBy("word", since.alias("since")).agg(*[F.max(name).alias(name) for name in counts]),
                     batch_id, whole=True)

    return step


def counted_tokens(spark: SparkSession, folder: str, counts: Mapping[str, Column]) -> DataFrame:
    """Every token with its running counts in (ts, seq, pos) order."""
    tokens, totals = _logs(folder, counts)
    earlier = Window.partitionBy("word").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.read(spark, with_slice=True).select(
        "word", "_slice", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in counts])
    rows = join_small(tokens.read(spark, with_slice=True), before, ["word", "_slice"])
    return rows.select(*_TOKEN, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in counts])
