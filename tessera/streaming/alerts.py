"""The small-then-large alert as a stream job.

A transaction above 500.00 raises an alert if the account's directly preceding
one was below 1.00 and less than 60 s earlier.  So a small amount is only
remembered for 60 s: a micro-batch judges the minutes around its own rows, and
of what came before it reads these accounts' last minute alone.  The rest stays in slices of
time that no batch opens, however long the job runs, until a late row falls
into one: it can raise an alert there, or withdraw one by landing between its
two transactions.

Alerts are kept as raised or withdrawn, and each is handed to the alert sink
once, when it is first raised.  The same job works in event time or in order of arrival.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import transactions as TX
from tessera.sources.tables import SCHEMAS, read_table_stream
from tessera.streaming.runner import StreamPaths, finish, start_batches
from tessera.streaming.slices import SliceLog

MINUTE = 60
ALERT_COLUMNS = ["account_id", "txn_id", "ts", "amount", "small_txn_id", "small_amount"]
_ALERT_DDL = ("account_id bigint, txn_id bigint, ts timestamp, amount double, small_txn_id bigint, small_amount double, "
              "at timestamp, active boolean")

AlertSink = Callable[[DataFrame, int], None]


def write_alert_files(folder: str) -> AlertSink:
    """An alert sink writing each batch's new alerts to ``folder/batch_id=N``."""
    def sink(alerts: DataFrame, batch_id: int) -> None:
        alerts.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))
    return sink


class AlertJob:
    """The step for each micro-batch, in order of the column ``time``; a replayed batch writes the same again."""

    def __init__(self, folder: str, time: str = "ts", alert_sink: AlertSink | None = None) -> None:
        self.time, self.alert_sink = time, alert_sink
        self.history = SliceLog(f"{folder}/history", ["txn_id"], time, SCHEMAS["transactions"], unique=True)
        self.alerts = SliceLog(f"{folder}/alerts", ["txn_id"], "at", _ALERT_DDL)

    def _minute(self, time: str):
        return F.floor(F.unix_micros(time) / F.lit(MINUTE * 1_000_000)).cast("long").alias("minute")

    def _around(self, rows: DataFrame, before: int, after: int) -> DataFrame:
        """The accounts of ``rows`` with the minutes from ``before`` to ``after`` around them."""
        minutes = rows.select("account_id", self._minute(self.time)).distinct()
        return minutes.select("account_id", F.explode(F.sequence(
            F.col("minute") - before, F.col("minute") + after)).alias("minute")).distinct()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.history.merge(spark, batch_id)
        self.alerts.merge(spark, batch_id)
        batch = batch.select(*TX.COLUMNS)
        # Copies of a transaction share its times, so the slices around the batch hold any earlier copy.
        slices = self.history.touched(batch, 3 * MINUTE, 3 * MINUTE)
        before = self.history.read(spark, slices, before=batch_id)
        self.history.write(TX.once_per_txn(batch).join(before.select("txn_id"), "txn_id", "left_anti").select(
            *TX.COLUMNS), batch_id)
        new = self.history.read_batch(spark, batch_id)
        rows = new
        if known := bool(self.history.pieces(slices, before=batch_id)):
            near = before.withColumn("minute", self._minute(self.time))
            rows = new.unionByName(near.join(self._around(new, 2, 1), ["account_id", "minute"], "left_semi").drop("minute"))
        raised = TX.direct_successors(rows, self.time).select(
            *ALERT_COLUMNS, F.col(self.time).alias("at"), F.lit(True).alias("active"))
        if known:
            judged = self._around(new, 1, 1)
            part = lambda alerts: alerts.withColumn("minute", self._minute("at")).join(
                judged, ["account_id", "minute"], "left_semi").drop("minute")
            raised = part(raised)
            earlier = part(self.alerts.read(spark, slices, before=batch_id))
            stands = earlier.where("active")
            changed = raised.join(stands, ["txn_id", "small_txn_id"], "left_anti").select(*raised.columns)
            withdrawn = stands.join(raised, "txn_id", "left_anti").withColumn("active", F.lit(False))
            self.alerts.write(changed.unionByName(withdrawn), batch_id)
        else:
            earlier = None
            self.alerts.write(raised, batch_id)
        if self.alert_sink is not None:
            fresh = self.alerts.read_batch(spark, batch_id).where("active")
            if earlier is not None:
                fresh = fresh.join(earlier, "txn_id", "left_anti")
            self.alert_sink(fresh.select(*ALERT_COLUMNS), batch_id)

    def in_force(self, spark: SparkSession) -> DataFrame:
        """The alerts that stand now."""
        return self.alerts.read(spark).where("active").select(*ALERT_COLUMNS)


def _run(spark: SparkSession, folder: str, name: str, time: str, paths: StreamPaths | None, trigger, max_files,
         alert_sink: AlertSink | None) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, name)
    job = AlertJob(paths.output, time, alert_sink or write_alert_files(os.path.join(paths.output, "sent")))
    finish(start_batches(read_table_stream(spark, folder, "transactions", max_files), paths, job, trigger))
    return job.in_force(spark)


def small_then_large_alerts_stream(spark: SparkSession, folder: str, paths: StreamPaths | None = None,
                                   trigger=None, max_files=None, alert_sink: AlertSink | None = None) -> DataFrame:
    """Run the alert job over the transactions as they arrive; return the alerts in force."""
    return _run(spark, folder, "alerts", "ts", paths, trigger, max_files, alert_sink)


def arrival_order_alerts_stream(spark: SparkSession, folder: str, paths: StreamPaths | None = None,
                                trigger=None, max_files=None, alert_sink: AlertSink | None = None) -> DataFrame:
    """The same alerts with transactions in order of their arrival time, whatever the order they are read in."""
    return _run(spark, folder, "arrival_alerts", "ingest_ts", paths, trigger, max_files, alert_sink)
