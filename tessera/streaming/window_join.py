"""The join of two token streams by word and time window, without join state.

Tokens are kept in slices of event time.  Each micro-batch reads the slices of
its own tokens and writes the pairs in which at least one token is new, so a
late token still meets all tokens of its window, and nothing has to stay in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import window_start
from tessera.plans import feed as FD
from tessera.streaming.slices import SliceLog

TOKENS_DDL = "seq bigint, ts timestamp, side int, pos int, word string"


def new_tokens(batch: DataFrame, batch_id: int, known: SliceLog) -> tuple[DataFrame, DataFrame, list[int]]:
    """The batch's tokens of lines that no earlier batch had, the known ones of the same slices, and these slices.

    Copies of a line share its time, so these slices hold any earlier copy.
    """
    found = FD.token_rows(FD.once_per_seq(batch)).select("seq", "ts", "side", "pos", "word")
    slices = known.touched(batch)
    before = known.read(batch.sparkSession, slices, before=batch_id)
    return found.join(before.select("seq").distinct(), "seq", "left_anti").select(*found.columns), before, slices


class WindowJoin:
    """The step for each micro-batch; a replayed batch writes the same again."""

    def __init__(self, folder: str, seconds: int) -> None:
        self.seconds = seconds
        self.tokens = SliceLog(f"{folder}/tokens", ["seq", "pos"], "ts", TOKENS_DDL, unique=True)
        self.pairs = SliceLog(
            f"{folder}/pairs", ["left_seq", "left_pos", "right_seq", "right_pos"], "window_start",
            "word string, window_start timestamp, left_seq bigint, left_pos int, right_seq bigint, right_pos int", unique=True)

    def _side(self, tokens: DataFrame, side: int, name: str) -> DataFrame:
        return tokens.where(F.col("side") == side).select(
            "word", window_start("ts", self.seconds).alias("window_start"),
            F.col("seq").alias(f"{name}_seq"), F.col("pos").alias(f"{name}_pos"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for log in (self.tokens, self.pairs):
            log.merge(spark, batch_id)
        new, before, _ = new_tokens(batch, batch_id, self.tokens)
        self.tokens.write(new, batch_id)
        new = self.tokens.read_batch(spark, batch_id)
        on = ["word", "window_start"]
        pairs = self._side(new, FD.LEFT, "left").join(
            self._side(new.unionByName(before), FD.RIGHT, "right"), on).unionByName(
            self._side(before, FD.LEFT, "left").join(self._side(new, FD.RIGHT, "right"), on))
        self.pairs.write(pairs.select("word", "window_start", "left_seq", "left_pos", "right_seq", "right_pos"), batch_id)
