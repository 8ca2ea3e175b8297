"""The 5-second word count as a long-running, restartable job.

The job checkpoints progress and state every 10 s (its trigger interval),
writes versions to an output folder, and can be cancelled at any point: the
checkpoint stays, and a restart with the same paths continues from the
first unread file with exactly-once output.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession

from tessera.session import job_folder
from tessera.sources.tables import read_table
from tessera.streaming.jobs import feed_stream, start_word_window_counts, word_counts_view
from tessera.streaming.runner import AVAILABLE_NOW, EVERY_10_SECONDS, StreamPaths, finish


def start_word_counts(spark: SparkSession, folder: str, paths: StreamPaths, trigger: dict | None = None,
                      max_files: int | None = None):
    """Start (or resume) the job; it runs until stopped."""
    return start_word_window_counts(feed_stream(spark, folder, max_files), paths, trigger or EVERY_10_SECONDS)


def stop_after(query, batches: int, timeout_s: float = 600.0) -> int:
    """Cancel ``query`` once it has committed ``batches`` micro-batches (or it ends)."""
    deadline = time.monotonic() + timeout_s
    done = 0
    while time.monotonic() < deadline and query.isActive:
        done = sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)
        if done >= batches:
            break
        time.sleep(0.2)
    query.stop()
    return done


def resumable_word_window_count(spark: SparkSession, folder: str, paths: StreamPaths,
                                stop_after_batches: int = 1, max_files: int = 1) -> DataFrame:
    """Run the job with at most ``max_files`` new files per batch, cancel it
    after some batches, restart it from its checkpoint (reading the rest
    without a per-batch cap) until all input is read, and return the counts
    in the output."""
    query = start_word_counts(spark, folder, paths, EVERY_10_SECONDS, max_files)
    stop_after(query, stop_after_batches)
    finish(start_word_counts(spark, folder, paths, AVAILABLE_NOW))
    return word_counts_view(spark, paths)


def word_window_count_resumable(spark: SparkSession, folder: str) -> DataFrame:
    """The restartable count over the feed table, landed in arrival order as one file for each part Spark reads.

    At least two files are landed, so that there is a batch to stop after.
    """
    lines = read_table(spark, folder, "feed_lines")
    landing = job_folder(spark, "landed_feed")
    lines.repartitionByRange(max(2, lines.rdd.getNumPartitions()), "seq").write.parquet(
        os.path.join(landing, "feed_lines.parquet"))
    return resumable_word_window_count(spark, landing, StreamPaths.fresh(spark, "word_counts_resumable"))
