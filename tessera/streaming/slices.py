"""Results and rows of stream jobs, kept by slices of event time.

Every micro-batch adds a *piece*: its rows, divided by slices of their event
time.  Pieces of a slice are merged when there are several, the small new ones first,
so each row is rewritten a number of times that grows with the logarithm of
its slice, and a slice that gets no rows is never touched again.  A job that
needs earlier rows reads the slices around its new ones, so what a batch reads
follows the rows' times and not the job's age.

A piece covers the batches ``first`` to ``upto`` and lies in
``first=A/upto=B/_slice=S``.  Of pieces that overlap, the one that covers more
counts, so a crash between any two steps leaves a whole result, and a replayed batch rewrites only its own piece.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR = 3600
# A slice is read as so many pieces at most, or one more while its batch runs.
MOST_PIECES = 6


@dataclass(frozen=True)
class Piece:
    first: int
    upto: int
    slice: int
    path: str
    size: int


def newest_per_key(versions: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    values = [c for c in versions.columns if c not in (*keys, version)]
    if not values:
        return versions.select(*keys).distinct()
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), version).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


@dataclass
class SliceLog:
    """A table in ``folder`` with one current row for each of ``keys``, in slices of the column ``time``.

    A key must always have the same slice.  ``columns`` is the table's schema
    in DDL form.  Where ``unique`` is set, no key comes twice and pieces need no merge by key when read.
    """

    folder: str
    keys: Sequence[str]
    time: str
    columns: str
    seconds: int = HOUR
    unique: bool = False
    # A task of a write gets about so many compressed bytes; in memory they take several times as much.
    task_bytes: int = 16 << 20
    # Folders that this run wrote, of which alone any are removed, and pieces found replaced at the last merge.
    written: set[str] = field(default_factory=set)
    replaced: list[str] = field(default_factory=list)

    def slice_of(self, time: str | None = None):
        at = F.floor(F.unix_micros(time or self.time) / F.lit(self.seconds * 1_000_000)).cast("long")
        return F.coalesce(at, F.lit(0))

    def touched(self, rows: DataFrame, seconds_before: int = 0, seconds_after: int = 0) -> list[int]:
        """The slices within some seconds of ``rows``: as many as their time spans, whatever their number."""
        shifted = F.explode(F.array(*[
            F.floor((F.unix_micros(self.time) + F.lit(shift * 1_000_000)) / F.lit(self.seconds * 1_000_000)).cast("long")
            for shift in {-seconds_before, 0, seconds_after}]))
        return sorted(row[0] for row in rows.select(shifted).distinct().collect() if row[0] is not None)

    def _files(self) -> tuple[pafs.FileSystem, str]:
        return pafs.FileSystem.from_uri(self.folder if "://" in self.folder else f"file://{os.path.abspath(self.folder)}")

    def _sorted_out(self, before: int | None = None) -> tuple[dict[int, list[Piece]], list[str]]:
        """The pieces that count, oldest first, for each slice, and the folders of those that others replace."""
        files, base = self._files()
        sizes: dict[tuple[int, int, int], int] = defaultdict(int)
        done = set()
        for entry in files.get_file_info(pafs.FileSelector(base, allow_not_found=True, recursive=True)):
            parts = dict(part.split("=", 1) for part in entry.path[len(base):].strip("/").split("/") if "=" in part)
            if entry.base_name == "_SUCCESS":
                done.add((int(parts["first"]), int(parts["upto"])))
            elif entry.base_name.endswith(".parquet") and "_slice" in parts:
                sizes[int(parts["first"]), int(parts["upto"]), int(parts["_slice"])] += entry.size
        found: dict[int, list[Piece]] = defaultdict(list)
        dead = []
        # The latest first, and of those that end together the one that covers most.
        for (first, upto, at), size in sorted(sizes.items(), key=lambda item: (-item[0][1], item[0][0])):
            if (first, upto) in done and (before is None or upto < before):
                piece = Piece(first, upto, at, f"first={first}/upto={upto}/_slice={at}", size)
                if not found[at] or upto < found[at][-1].first:
                    found[at].append(piece)
                else:
                    dead.append(piece.path)
        return {at: pieces[::-1] for at, pieces in found.items()}, dead

    def pieces(self, slices: Sequence[int] | None = None, before: int | None = None) -> dict[int, list[Piece]]:
        """The pieces that count, oldest first, for each slice; of batches below ``before`` if given."""
        wanted = None if slices is None else set(slices)
        return {at: pieces for at, pieces in self._sorted_out(before)[0].items() if wanted is None or at in wanted}

    def write(self, rows: DataFrame, batch_id: int, whole: bool = False) -> None:
        """Keep the rows of a batch; with ``whole`` they replace all earlier rows of their slices."""
        self._write(rows.withColumn("_slice", self.slice_of()), 0 if whole else batch_id, batch_id)

    def _write(self, rows: DataFrame, first: int, upto: int) -> None:
        folder = f"first={first}/upto={upto}"
        # One file for a slice in a small job; more tasks share a slice the more partitions the session works with, and
        # adaptive execution divides what is still too much for one task, so that none has more to sort as slices grow.
        conf, size = rows.sparkSession.conf, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        share = F.pmod(F.xxhash64(*self.keys), F.lit(int(conf.get("spark.sql.shuffle.partitions")) // 64 + 1))
        before = conf.get(size, None)
        conf.set(size, str(self.task_bytes))
        try:
            rows.withColumn("_share", share).hint("rebalance", "_slice", "_share").drop("_share").sortWithinPartitions(
                "_slice", self.time).write.mode("overwrite").partitionBy("_slice").parquet(f"{self.folder}/{folder}")
        finally:
            conf.unset(size) if before is None else conf.set(size, before)
        self.written.add(folder)

    def _read(self, spark: SparkSession, pieces: Sequence[Piece]) -> DataFrame:
        return spark.read.schema(f"{self.columns}, first bigint, upto bigint, _slice bigint").option(
            "basePath", self.folder).parquet(*[f"{self.folder}/{piece.path}" for piece in pieces]).drop("first")

    def read(self, spark: SparkSession, slices: Sequence[int] | None = None, before: int | None = None,
             with_slice: bool = False) -> DataFrame:
        """The current rows, or those of some slices, or as they were before a batch.

        A slice in one piece is read as it lies; only the others are merged by key.
        """
        found = self.pieces(slices, before).values()
        whole = lambda pieces: self.unique or len(pieces) == 1
        single, several = ([piece for pieces in found if whole(pieces) == as_they_lie for piece in pieces]
                           for as_they_lie in (True, False))
        parts = [self._read(spark, single).drop("upto")] if single else []
        if several:
            parts.append(newest_per_key(self._read(spark, several), self.keys, "upto").select(
                *(parts[0].columns if parts else self._read(spark, several[:1]).drop("upto").columns)))
        if not parts:
            parts = [spark.createDataFrame([], f"{self.columns}, _slice bigint")]
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows if with_slice else rows.drop("_slice")

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that a batch wrote, as long as they are not merged."""
        own = [piece for pieces in self.pieces(before=batch_id + 1).values() for piece in pieces
               if piece.first == piece.upto == batch_id]
        return self._read(spark, own).drop("upto", "_slice") if own else spark.createDataFrame([], self.columns)

    def merge(self, spark: SparkSession, batch_id: int) -> int:
        """Merge slices in too many pieces, of batches below ``batch_id``, and remove old ones; the number of slices merged.

        Call it when batch ``batch_id`` begins: all earlier ones are committed by then, so no replay needs them apart.
        """
        runs: dict[tuple[int, int], list[Piece]] = defaultdict(list)
        current, dead = self._sorted_out(before=batch_id)
        # A reader may still be at what was replaced since the last call, but not at what was replaced before it.
        self._remove([path for path in self.replaced if path in dead])
        self.replaced = dead
        for pieces in current.values():
            if len(pieces) < MOST_PIECES:
                continue
            start, size = len(pieces), 0
            # The new half at least, and older ones while they are no larger than what joins them.
            while start and (len(pieces) - start < MOST_PIECES // 2 or pieces[start - 1].size <= size):
                start -= 1
                size += pieces[start].size
            runs[pieces[start].first, pieces[-1].upto] += pieces[start:]
        for (first, upto), run in runs.items():
            rows = self._read(spark, run)
            self._write(rows.drop("upto") if self.unique else newest_per_key(rows, self.keys, "upto"), first, upto)
        return len({piece.slice for run in runs.values() for piece in run})

    def _remove(self, paths: Sequence[str]) -> None:
        files, base = self._files()
        for path in paths:
            folder = path.rsplit("/", 1)[0]
            if folder in self.written:
                files.delete_dir(f"{base}/{path}")
                if not any("_slice=" in entry.path for entry in files.get_file_info(pafs.FileSelector(f"{base}/{folder}"))):
                    files.delete_dir(f"{base}/{folder}")
                    self.written.remove(folder)
