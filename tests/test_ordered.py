"""The segmented scans equal plain window functions, whatever the skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordered import global_positions, ordered_scan, range_segments, sequence_block


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        if i % 3 == 0:
            key, ts = "hot", 5  # a third of all rows: one key, one timestamp
        else:
            key = rnd.choice(["a", "b", None, "c"])
            ts = rnd.randint(0, 40)
        val = rnd.choice([None, rnd.randint(-5, 50)])
        rows.append((i * 7 + rnd.randint(0, 6), key, ts, val))
    return rows


def _plain_windows(df):
    w = Window.partitionBy("k").orderBy("ts", "seq")
    whole = Window.partitionBy("k")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return df.select(
        "seq", F.lag("v").over(w).alias("prev"), F.lead("v").over(w).alias("next"),
        F.coalesce(F.sum("v").over(upto), F.lit(0)).alias("cum"),
        F.coalesce(F.sum("v").over(rest), F.lit(0)).alias("rem"),
        F.row_number().over(w).cast("long").alias("pos"), F.count(F.lit(1)).over(whole).alias("size"),
        F.last("v").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last"))


@pytest.mark.parametrize("how", ["blocks", "ranges"])
@pytest.mark.parametrize("seed", [1, 2])
def test_ordered_scan_equals_windows(spark, how, seed):
    df = spark.createDataFrame(_rows(seed), "seq long, k string, ts int, v int")
    order = [F.col("ts").asc(), F.col("seq").asc()]
    if how == "blocks":
        # The segment must not decrease along the order: (ts, seq block of 16).
        src, segs = df, {"_a": F.col("ts"), "_b": sequence_block("seq", 16)}
        seg_order = [F.col("_a"), F.col("_b")]
    else:
        src = range_segments(df, ["k"], order, ranges=13)
        segs, seg_order = {"_a": F.col("_seg")}, [F.col("_a")]
    got = ordered_scan(src, ["k"], order, segs, seg_order, lag={"prev": "v"}, lead={"next": "v"},
                       cumulative={"cum": F.col("v")}, remaining={"rem": F.col("v")}, position="pos",
                       key_size="size", key_last={"last": "v"})
    cols = ["seq", "prev", "next", "cum", "rem", "pos", "size", "last"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in _plain_windows(df).select(*cols).collect())
    if how == "ranges":
        assert src.where(F.col("k") == "hot").select("_seg").distinct().count() > 1


def test_global_positions_with_ties(spark):
    rows = [(i, 1 if i % 3 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = global_positions(df, [F.col("v").asc_nulls_first(), F.col("id").desc()], "pos", ranges=7)
    want = df.select("id", F.row_number().over(Window.orderBy(F.col("v").asc_nulls_first(), F.col("id").desc()))
                     .cast("long").alias("pos"))
    assert sorted(tuple(r) for r in got.select("id", "pos").collect()) == sorted(tuple(r) for r in want.collect())
