"""Ordered scans that stay balanced when one key holds much of the data.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  When a single account, word or student holds a large share of the
rows, that task holds that share of the whole table.  The scans here split
each key into *segments*: contiguous runs of the key's order, such as a
block of sequence numbers or a time bucket.  Work happens in three steps:

1. within each (key, segment): the usual window functions, one shuffle;
2. one summary row per (key, segment): row count, sums, first and last row;
   a window over these few rows per key yields what each segment inherits
   from the segments before and after it;
3. the summary joins back on (key, segment), which is how the rows are
   already partitioned, so the large side is not shuffled again.

A segment expression must never decrease along the order within a key;
``segment_order`` orders the segment values the same way.  A block of a
unique sequence number bounds a segment's size by construction; for other
orders ``range_segments`` cuts the order by sampled ranges, so no segment
can grow large whatever the distribution of keys and timestamps.

``global_positions`` numbers rows in one total order with no key at all,
using range partitions in place of segments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_root

# Rows per segment when a unique sequence number cuts the order into blocks.
SEQUENCE_BLOCK = 1 << 16


def sequence_block(col: str | Column, block: int = SEQUENCE_BLOCK) -> Column:
    """Segment a unique, ordered sequence column into blocks of ``block`` values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(block)).cast("long")


def time_bucket(col: str | Column, seconds: int) -> Column:
    """Segment a timestamp order into buckets of ``seconds`` (epoch aligned)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def _zero(dt: T.DataType):
    if isinstance(dt, T.StringType):
        return ""
    if isinstance(dt, T.BooleanType):
        return False
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast(dt)
    return 0


def null_safe_keys(df: DataFrame, keys: Sequence[str], prefix: str = "_k") -> tuple[DataFrame, list[str]]:
    """Add plain-equality stand-ins for possibly-NULL key columns.

    NULL is a group of its own.  Joining and partitioning on a filled value
    plus an is-NULL flag keeps every equality a plain one, so a join on these
    columns reuses the partitioning of a window on them.
    """
    cols = {}
    names = []
    for i, k in enumerate(keys):
        dt = df.schema[k].dataType
        z = _zero(dt)
        fill = z if isinstance(z, Column) else F.lit(z)
        cols[f"{prefix}{i}"] = F.coalesce(F.col(k), fill)
        cols[f"{prefix}{i}n"] = F.col(k).isNull()
        names += [f"{prefix}{i}", f"{prefix}{i}n"]
    return df.withColumns(cols), names


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    segments: Mapping[str, Column],
    segment_order: Sequence[Column],
    *,
    lag: Mapping[str, str] | None = None,
    lead: Mapping[str, str] | None = None,
    cumulative: Mapping[str, Column] | None = None,
    remaining: Mapping[str, Column] | None = None,
    position: str | None = None,
    key_size: str | None = None,
    key_last: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per-key ordered values computed segment by segment.

    keys        grouping columns; NULL is a group of its own.
    order       total order of rows within a key (sort expressions).
    segments    name -> expression cutting the order into contiguous runs.
    lag/lead    output name -> column: the value on the previous/next row.
    cumulative  output name -> numeric expression: sum from the key's first
                row up to and including this row (NULL counts as 0).
    remaining   output name -> numeric expression: sum from this row to the
                key's last row.
    position    output name for the 1-based row number within the key.
    key_size    output name for the number of rows of the key.
    key_last    output name -> column: the value on the key's last row.
    """
    lag, lead = dict(lag or {}), dict(lead or {})
    cumulative, remaining = dict(cumulative or {}), dict(remaining or {})
    key_last = dict(key_last or {})
    base, kcols = null_safe_keys(df, keys)
    seg_names = list(segments)
    base = base.withColumns(dict(segments))
    base, seg_keys = null_safe_keys(base, seg_names, "_s")
    values = {f"_v{j}": F.coalesce(e, F.lit(0)) for j, e in enumerate([*cumulative.values(), *remaining.values()])}
    vnames = list(values)
    cum_v = dict(zip(cumulative, vnames[: len(cumulative)]))
    rem_v = dict(zip(remaining, vnames[len(cumulative):]))
    base = base.withColumns(values)

    part = kcols + seg_keys
    w = Window.partitionBy(*part).orderBy(*order)
    local_cols = {"_i": F.row_number().over(w)}
    for out, src in lag.items():
        local_cols[f"_lag_{out}"] = F.lag(src).over(w)
    for out, src in lead.items():
        local_cols[f"_lead_{out}"] = F.lead(src).over(w)
    for v in vnames:
        local_cols[f"_c{v}"] = F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = base.withColumns(local_cols)

    first_src = sorted(set(lead.values()))
    last_src = sorted(set(lag.values()) | set(key_last.values()))
    aggs = [F.count(F.lit(1)).alias("_cnt")] + [F.first(s).alias(s) for s in seg_names]
    if first_src:
        aggs.append(F.min_by(F.struct(*first_src), F.col("_i")).alias("_first"))
    if last_src:
        aggs.append(F.max_by(F.struct(*last_src), F.col("_i")).alias("_last"))
    aggs += [F.sum(v).alias(f"_s{v}") for v in vnames]
    summary = local.groupBy(*part).agg(*aggs)

    ws = Window.partitionBy(*kcols).orderBy(*segment_order)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*kcols)
    seg_cols = {"_off": F.coalesce(F.sum("_cnt").over(before), F.lit(0))}
    if last_src:
        seg_cols["_prev_last"] = F.lag("_last").over(ws)
    if first_src:
        seg_cols["_next_first"] = F.lead("_first").over(ws)
    if key_last:
        seg_cols["_key_last"] = F.last("_last").over(
            ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    for v in vnames:
        seg_cols[f"_o{v}"] = F.coalesce(F.sum(f"_s{v}").over(before), F.lit(0))
    if key_size:
        seg_cols["_ktot"] = F.sum("_cnt").over(whole)
    for v in rem_v.values():
        seg_cols[f"_t{v}"] = F.sum(f"_s{v}").over(whole)
    summary = summary.withColumns(seg_cols).drop("_first", "_last", *[f"_s{v}" for v in vnames])

    joined = local.join(summary, on=part, how="inner")
    out = {}
    if position:
        out[position] = (F.col("_i") + F.col("_off")).cast("long")
    if key_size:
        out[key_size] = F.col("_ktot").cast("long")
    for name, src in lag.items():
        out[name] = F.when(F.col("_i") == 1, F.col("_prev_last")[src]).otherwise(F.col(f"_lag_{name}"))
    for name, src in lead.items():
        out[name] = F.when(F.col("_i") == F.col("_cnt"), F.col("_next_first")[src]).otherwise(F.col(f"_lead_{name}"))
    for name, src in key_last.items():
        out[name] = F.col("_key_last")[src]
    for name, v in cum_v.items():
        out[name] = F.col(f"_c{v}") + F.col(f"_o{v}")
    for name, v in rem_v.items():
        out[name] = F.col(f"_t{v}") - (F.col(f"_c{v}") + F.col(f"_o{v}")) + F.col(v)
    internal = set(joined.columns) - set(df.columns)
    return joined.withColumns(out).drop(*internal)


def range_segments(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "_seg",
                   ranges: int | None = None) -> DataFrame:
    """Add ``out``: a segment id cutting the (keys, order) sequence into
    contiguous runs of about equal size.

    Range partitioning samples the whole composite key, so a hot key, a hot
    time bucket or a long run of equal timestamps is split like any other
    stretch of rows (the order must be total).  Segment ids rise along the
    order.  The cut rows are checkpointed, so every later use sees the same
    bounds.  Use ``F.col(out)`` as the segment and its ascending order as the
    segment order of ``ordered_scan``.
    """
    spark = df.sparkSession
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    cut = df.repartitionByRange(n, *sort).withColumn(out, F.spark_partition_id().cast("long"))
    checkpoint_root(spark)
    return cut.checkpoint(eager=True)


def global_positions(df: DataFrame, order: Sequence[Column], out: str,
                     ranges: int | None = None) -> DataFrame:
    """Number rows 1..N in one total order without a single-partition window.

    Rows are range-partitioned on the order (the sampled bounds split even a
    heavily repeated leading value, as long as the order is total) and sorted
    and numbered there, so they are shuffled once.  They are checkpointed so
    that every later branch sees the same bounds, and a running sum of the range
    sizes (one row per range, so its size is bounded by ``ranges``) is
    broadcast to offset the local numbers.
    """
    spark = df.sparkSession
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # Sorted ranges number their own rows: the id counts rows in its lower 33 bits and has the range above them.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True).withColumn("_r", F.shiftright("_id", 33))
    sizes = ranged.groupBy("_r").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.select(
        "_r",
        F.coalesce(F.sum("_c").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (ranged.join(F.broadcast(offsets), "_r")
            .withColumn(out, (F.col("_off") + place).cast("long"))
            .drop("_r", "_id", "_off"))
