"""Jobs over card transactions: the small-then-large alert, de-duplication,
hourly totals, running balances, daily distinct accounts, total-order
positions, the largest transactions, seeded samples and splits, and a
per-partition delivery side effect.

``transactions``: txn_id (a redelivered transaction is an exact copy with the
same id), account_id (one account may hold a large share of all rows), ts,
amount (may be NULL or negative), ingest_ts (arrival time).

Per-account ordered values never use a window over a whole account: the
account's order is cut into sampled ranges (see ``tessera.operators.ordered``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import global_positions, ordered_scan, range_segments
from tessera.operators.sampling import bernoulli_sample, poisson_sample, split_column
from tessera.operators.sinks import deliver_partitions
from tessera.session import job_folder
from tessera.sources.tables import read_table

SMALL_BELOW = 1.00
LARGE_ABOVE = 500.00
ALERT_WITHIN_SECONDS = 60
COLUMNS = ["txn_id", "account_id", "ts", "amount", "ingest_ts"]


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transactions")


def once_per_txn(df: DataFrame) -> DataFrame:
    """One row per txn_id; copies are identical, so any copy will do."""
    return df.dropDuplicates(["txn_id"])


def _account_order(time: str = "ts"):
    return [F.col(time).asc(), F.col("txn_id").asc()]


def _account_segments(txns: DataFrame, time: str = "ts") -> DataFrame:
    """Transactions with a segment id cutting each account's order in time
    into runs of bounded size (see ``range_segments``)."""
    return range_segments(txns.select(*{"txn_id": 0, "account_id": 0, "ts": 0, "amount": 0, time: 0}), ["account_id"],
                          _account_order(time))


# ----------------------------------------------------------------- alerts

def direct_successors(txns: DataFrame, time: str = "ts", small_below: float = SMALL_BELOW,
                      large_above: float = LARGE_ABOVE, within_seconds: int = ALERT_WITHIN_SECONDS) -> DataFrame:
    """Transactions above ``large_above`` whose account's directly preceding
    transaction, less than ``within_seconds`` earlier, was below ``small_below``.

    Per account the order is (``time``, txn_id).  A NULL amount is neither
    small nor large but still separates its neighbours.
    """
    s = ordered_scan(
        _account_segments(txns, time), ["account_id"], order=_account_order(time),
        segments={"_t": F.col("_seg")}, segment_order=[F.col("_t")],
        lag={"_pa": "amount", "_pts": time, "_pid": "txn_id"})
    gap = F.unix_micros(time) - F.unix_micros("_pts")
    alert = (F.col("_pa") < small_below) & (F.col("amount") > large_above) & (gap < within_seconds * 1_000_000)
    return s.where(alert).withColumnsRenamed({"_pid": "small_txn_id", "_pa": "small_amount"}).drop("_pts", "_seg")


_ALERT = ["account_id", "txn_id", "ts", "amount", "small_txn_id", "small_amount"]


def small_then_large(txns: DataFrame, **limits: float) -> DataFrame:
    """The alerts of ``direct_successors`` in event time."""
    return direct_successors(txns, "ts", **limits).select(*_ALERT)


def small_then_large_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for a transaction below 1.00 directly followed within 60 s by one above 500.00."""
    return small_then_large(once_per_txn(transactions(spark, folder)))


SMALL_THEN_LARGE_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, ts, amount FROM transactions),
l AS (SELECT *, lag(amount) OVER w AS pa, lag(ts) OVER w AS pts, lag(txn_id) OVER w AS pid
      FROM t WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id))
SELECT account_id, txn_id, ts, amount, pid AS small_txn_id, pa AS small_amount
FROM l WHERE pa < 1.0 AND amount > 500.0 AND epoch_us(ts) - epoch_us(pts) < 60000000
"""


def alerted_accounts(txns: DataFrame) -> DataFrame:
    """Each account with a small-then-large alert: its alerts in total, next to all that it did."""
    # A NaN amount tells as little as a missing one.
    txns = txns.withColumn("amount", F.when(~F.isnan("amount"), F.col("amount")))
    alerts = small_then_large(txns).groupBy("account_id").agg(
        F.count("*").alias("n_alerts"), money_sum("amount").alias("alert_total"),
        F.min("ts").alias("first_alert_ts"), F.max("ts").alias("last_alert_ts"))
    amount = F.col("amount").cast(MONEY)
    part = lambda rows: F.coalesce(F.sum(F.when(rows, amount)), F.lit(0)).cast("double")
    activity = txns.groupBy("account_id").agg(
        F.count("*").alias("n_transactions"), part(F.col("amount") > 0).alias("paid"),
        part(F.col("amount") < 0).alias("reversed"))
    return alerts.join(activity, "account_id")


def alerted_accounts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that raised an alert, for an investigator to work through."""
    return alerted_accounts(once_per_txn(transactions(spark, folder)))


ALERTED_ACCOUNTS_REPORT_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, ts, CASE WHEN NOT isnan(amount) THEN amount END AS amount FROM transactions),
l AS (SELECT *, lag(amount) OVER w AS pa, lag(ts) OVER w AS pts
      FROM t WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id)),
marked AS (SELECT *, CAST(amount AS DECIMAL(38,9)) AS money,
                  coalesce(pa < 1.0 AND amount > 500.0 AND epoch_us(ts) - epoch_us(pts) < 60000000, false) AS alert FROM l)
SELECT account_id, count(*) FILTER (alert) AS n_alerts, CAST(sum(money) FILTER (alert) AS DOUBLE) AS alert_total,
  min(ts) FILTER (alert) AS first_alert_ts, max(ts) FILTER (alert) AS last_alert_ts, count(*) AS n_transactions,
  CAST(coalesce(sum(money) FILTER (amount > 0), 0) AS DOUBLE) AS paid,
  CAST(coalesce(sum(money) FILTER (amount < 0), 0) AS DOUBLE) AS reversed
FROM marked GROUP BY account_id HAVING count(*) FILTER (alert) > 0
"""


def arrival_order_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The small-then-large alerts with each account's transactions in order of arrival."""
    return direct_successors(once_per_txn(transactions(spark, folder)), "ingest_ts").select(*_ALERT)


ARRIVAL_ORDER_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, ts, amount, ingest_ts FROM transactions),
l AS (SELECT *, lag(amount) OVER w AS pa, lag(ingest_ts) OVER w AS parr, lag(txn_id) OVER w AS pid
      FROM t WINDOW w AS (PARTITION BY account_id ORDER BY ingest_ts, txn_id))
SELECT account_id, txn_id, ts, amount, pid AS small_txn_id, pa AS small_amount
FROM l WHERE pa < 1.0 AND amount > 500.0 AND epoch_us(ingest_ts) - epoch_us(parr) < 60000000
"""


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction once."""
    return once_per_txn(transactions(spark, folder)).select(*COLUMNS)


DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT txn_id, account_id, ts, amount, ingest_ts FROM transactions"


# Money is summed as decimals: exact and independent of the order partitions add up in.
MONEY = "decimal(38,9)"


def money_sum(col: str):
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def window_totals(txns: DataFrame, seconds: int = 3600) -> DataFrame:
    return txns.groupBy("account_id", F.window("ts", f"{seconds} seconds").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("n_amount"), money_sum("amount").alias("total"))


def account_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and their total amount per account and hour."""
    return window_totals(once_per_txn(transactions(spark, folder)))


ACCOUNT_WINDOW_TOTALS_SQL = """
SELECT account_id,
       CAST(make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS TIMESTAMPTZ) AS window_start,
       count(*) AS n, count(amount) AS n_amount, CAST(sum(CAST(amount AS DECIMAL(38,9))) AS DOUBLE) AS total
FROM (SELECT DISTINCT txn_id, account_id, ts, amount FROM transactions) GROUP BY 1, 2
"""


def running_balance(txns: DataFrame) -> DataFrame:
    s = ordered_scan(
        _account_segments(txns), ["account_id"], order=_account_order(),
        segments={"_t": F.col("_seg")}, segment_order=[F.col("_t")],
        cumulative={"running_total": F.col("amount").cast(MONEY)})
    return s.select("txn_id", "account_id", "ts", "amount", F.col("running_total").cast("double"))


def account_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of each account's amounts in (ts, txn_id) order."""
    return running_balance(once_per_txn(transactions(spark, folder)))


ACCOUNT_RUNNING_BALANCE_SQL = """
SELECT txn_id, account_id, ts, amount,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(38,9))) OVER (PARTITION BY account_id ORDER BY ts, txn_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE) AS running_total
FROM (SELECT DISTINCT txn_id, account_id, ts, amount FROM transactions)
"""


def approx_distinct_accounts(spark: SparkSession, folder: str, rsd: float = 0.05) -> DataFrame:
    """Per UTC day: exact row count and an estimate of distinct accounts."""
    t = transactions(spark, folder)
    # Epoch-aligned one-day windows are UTC days whatever the session time zone.
    return t.groupBy(F.window("ts", "1 day").start.alias("day_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("account_id", rsd).alias("approx_accounts"))


def sorted_positions(txns: DataFrame) -> DataFrame:
    """pos_asc and pos_desc of every transaction in the two total orders."""
    base = txns.select("txn_id", "amount", "ts")
    asc = global_positions(base, [F.col("amount").asc_nulls_first(), F.col("ts").desc(), F.col("txn_id").asc()],
                           "pos_asc")
    both = global_positions(asc, [F.col("amount").desc_nulls_last(), F.col("ts").asc(), F.col("txn_id").asc()],
                            "pos_desc")
    return both.select("txn_id", "amount", "ts", "pos_asc", "pos_desc")


def transactions_sorted_nulls(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write transactions in amount order (NULLs first ascending) and read them back.

    The table is range-partitioned on pos_asc and sorted within partitions,
    so its files, taken in name order, hold the rows in pos_asc order.
    """
    out = output or job_folder(spark, "transactions_sorted")
    ranked = sorted_positions(once_per_txn(transactions(spark, folder)))
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    (ranked.repartitionByRange(n, "pos_asc").sortWithinPartitions("pos_asc")
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


TRANSACTIONS_SORTED_NULLS_SQL = """
SELECT txn_id, amount, ts,
  row_number() OVER (ORDER BY amount ASC NULLS FIRST, ts DESC, txn_id ASC) AS pos_asc,
  row_number() OVER (ORDER BY amount DESC NULLS LAST, ts ASC, txn_id ASC) AS pos_desc
FROM (SELECT DISTINCT txn_id, amount, ts FROM transactions)
"""


def _top_order():
    return [F.col("amount").desc(), F.col("txn_id").asc()]


def largest(txns: DataFrame, k: int = 100) -> DataFrame:
    """The k largest distinct transactions by amount, ties broken by txn_id.

    Each task keeps the k largest different transactions it has seen and
    passes only these on, so one pass is enough, however many copies crowd the top.
    """
    order = [("amount", "descending"), ("txn_id", "ascending")]

    def largest_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if top is None else [*top.to_batches(), batch])
            rows = rows.append_column("place", pa.array(range(rows.num_rows)))
            # Copies are equal, so the first of each will do.
            firsts = rows.group_by("txn_id").aggregate([("place", "min")]).column("place_min")
            top = rows.take(firsts).drop_columns("place").sort_by(order).slice(0, k)
        if top is not None:
            yield from top.combine_chunks().to_batches()

    base = txns.where(F.col("amount").isNotNull()).select("txn_id", "account_id", "ts", "amount")
    top = once_per_txn(base.mapInArrow(largest_here, base.schema)).orderBy(*_top_order()).limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    return top.select(F.row_number().over(Window.orderBy(*_top_order())).cast("int").alias("rank"),
                      "txn_id", "account_id", "ts", "amount")


def largest_transactions(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The 100 largest transactions by amount."""
    return largest(transactions(spark, folder), k)


LARGEST_TRANSACTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, txn_id) AS INTEGER) AS rank, txn_id, account_id, ts, amount
FROM (SELECT DISTINCT txn_id, account_id, ts, amount FROM transactions WHERE amount IS NOT NULL)
ORDER BY amount DESC, txn_id LIMIT 100
"""


def sample_transactions(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Seeded Bernoulli sample of about 1% of the rows."""
    return bernoulli_sample(transactions(spark, folder).select(*COLUMNS), fraction, seed)


def sample_transactions_replace(spark: SparkSession, folder: str, fraction: float = 0.01,
                                seed: int = 7) -> DataFrame:
    """Seeded Poisson sample of about 1% of the rows; a row may repeat."""
    return poisson_sample(transactions(spark, folder).select(*COLUMNS), fraction, seed)


def split_transactions(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Every row tagged split 0 (weight 0.8) or split 1 (weight 0.2)."""
    return split_column(transactions(spark, folder).select(*COLUMNS), [0.8, 0.2], seed)


FOREACH_PARTITION_SIDE_EFFECT_SQL = "SELECT txn_id, account_id, ts, amount, ingest_ts FROM transactions"


def foreach_partition_side_effect(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Send every partition of the transactions to an outside folder, then read what arrived."""
    out = target or job_folder(spark, "delivered")
    sent = transactions(spark, folder).select(*COLUMNS)
    delivery, _ = deliver_partitions(sent, out)
    return spark.read.schema(sent.schema).parquet(delivery)
