"""Starting, finishing and reading back stream jobs."""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.session import job_folder
from tessera.streaming.slices import SliceLog

# Default trigger: run everything available now, then stop.
AVAILABLE_NOW = {"availableNow": True}
# Trigger for a long-running job: checkpoint progress and state every 10 s.
EVERY_10_SECONDS = {"processingTime": "10 seconds"}


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream job keeps its checkpoint and writes its output."""

    checkpoint: str
    output: str

    @staticmethod
    def under(folder: str) -> "StreamPaths":
        return StreamPaths(os.path.join(folder, "checkpoint"), os.path.join(folder, "output"))

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamPaths":
        return StreamPaths.under(job_folder(spark, name))


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start stream queries with ``n`` state partitions.

    A stateful query keeps the partition count it first started with (the
    checkpoint records it), and adaptive execution does not coalesce stateful
    stages, so the count is chosen per job: many for a large stream, few for a
    small one.  The query copies the session's settings when it starts, so the
    previous value is restored right after.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _start(writer, spark: SparkSession, partitions: int | None) -> StreamingQuery:
    with state_partitions(spark, partitions):
        return writer.start()


def start_append(df: DataFrame, paths: StreamPaths, trigger: dict | None = None,
                 name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Append rows to Parquet files; each micro-batch is committed exactly once."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", paths.output).option("checkpointLocation", paths.checkpoint)
         .trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        w = w.queryName(name)
    return _start(w, df.sparkSession, partitions)


def start_result(df: DataFrame, log: SliceLog, paths: StreamPaths, trigger: dict | None = None,
                 name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Run an aggregate in update mode; the changed rows of every micro-batch go to ``log``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.merge(batch.sparkSession, batch_id)
        log.write(batch, batch_id)

    w = (df.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", paths.checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        w = w.queryName(name)
    return _start(w, df.sparkSession, partitions)


def start_batches(df: DataFrame, paths: StreamPaths, process: Callable[[DataFrame, int], None],
                  trigger: dict | None = None, name: str | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Hand every micro-batch of new rows to ``process`` (which must be idempotent per batch id)."""
    w = (df.writeStream.outputMode("append").foreachBatch(process)
         .option("checkpointLocation", paths.checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        w = w.queryName(name)
    return _start(w, df.sparkSession, partitions)


def finish(query: StreamingQuery) -> None:
    """Wait for a query to stop and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream job failed: {exc}")


def read_appended(spark: SparkSession, output: str, schema: str | None = None) -> DataFrame:
    """Rows committed by an append job."""
    if not has_data(output):
        if schema is None:
            raise FileNotFoundError(output)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(output)


def has_data(path: str) -> bool:
    """True when ``path`` holds at least one Parquet file (any filesystem pyarrow opens)."""
    from pyarrow import fs as pafs
    filesystem, base = pafs.FileSystem.from_uri(path if "://" in path else f"file://{os.path.abspath(path)}")
    info = filesystem.get_file_info(base)
    if info.type == pafs.FileType.NotFound:
        return False
    entries = filesystem.get_file_info(pafs.FileSelector(base, recursive=True))
    return any(e.type == pafs.FileType.File and e.path.endswith(".parquet") for e in entries)
