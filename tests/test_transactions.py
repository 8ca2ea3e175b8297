import math
import os
from collections import Counter

import pytest

from tessera.plans import transactions as TX
from tests.oracle import assert_same, duck_rows

CASES = [
    (TX.small_then_large_alerts, TX.SMALL_THEN_LARGE_ALERTS_SQL),
    (TX.alerted_accounts_report, TX.ALERTED_ACCOUNTS_REPORT_SQL),
    (TX.dedupe_transactions, TX.DEDUPE_TRANSACTIONS_SQL),
    (TX.account_window_totals, TX.ACCOUNT_WINDOW_TOTALS_SQL),
    (TX.account_running_balance, TX.ACCOUNT_RUNNING_BALANCE_SQL),
    (TX.transactions_sorted_nulls, TX.TRANSACTIONS_SORTED_NULLS_SQL),
    (TX.largest_transactions, TX.LARGEST_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_transactions_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _rows(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/transactions.parquet")
            .select(*TX.COLUMNS).collect()]


def test_alert_boundaries(spark):
    # Made-up transactions covering each boundary of the alert rule.
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2)
    cases = {
        1: [(0, 0.5), (30, 600.0)], 2: [(0, 0.5), (61, 600.0)], 3: [(0, 0.5), (10, 20.0), (20, 600.0)],
        4: [(0, 0.5), (50, 0.2), (100, 600.0)], 5: [(0, 1.0), (10, 600.0)], 6: [(0, 0.5), (10, 500.0)],
        7: [(0, 0.5), (10, 600.0), (20, 700.0)], 8: [(0, 0.5), (60, 600.0)], 9: [(0, -3.0), (59, 501.0)],
        10: [(0, 0.5), (10, None), (20, 600.0)],
    }
    rows, tid = [], 0
    for acct, evs in cases.items():
        for sec, amt in evs:
            tid += 1
            rows.append((tid, acct, t0 + dt.timedelta(seconds=sec), amt, t0))
    rows.append(rows[0])  # a redelivered copy
    df = spark.createDataFrame(rows, "txn_id long, account_id long, ts timestamp, amount double, ingest_ts timestamp")
    got = sorted(r.account_id for r in TX.small_then_large(TX.once_per_txn(df)).collect())
    assert got == [1, 4, 7, 9]


def test_sample_bounds(spark, sf001):
    n = spark.read.parquet(f"{sf001}/transactions.parquet").count()
    got = TX.sample_transactions(spark, sf001)
    k = got.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99) + 1
    src = Counter(_rows(spark, sf001))
    picked = Counter(tuple(r) for r in got.collect())
    assert all(src[r] >= c for r, c in picked.items())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, TX.sample_transactions(spark, sf001).collect()))


def test_sample_replace_bounds(spark, sf001):
    n = spark.read.parquet(f"{sf001}/transactions.parquet").count()
    got = TX.sample_transactions_replace(spark, sf001)
    k = got.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01) + 1
    src = set(_rows(spark, sf001))
    assert all(tuple(r) in src for r in got.collect())


def test_split_is_partition_of_input(spark, sf001):
    got = TX.split_transactions(spark, sf001).collect()
    n = len(got)
    assert Counter(tuple(r)[:-1] for r in got) == Counter(_rows(spark, sf001))
    k0 = sum(1 for r in got if r.split == 0)
    assert set(r.split for r in got) <= {0, 1}
    assert abs(k0 - 0.8 * n) <= 5 * math.sqrt(n * 0.16) + 1


def test_approx_distinct_within_bound(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {r.day_start.isoformat(): r for r in TX.approx_distinct_accounts(spark, folder).collect()}
        _, exact = duck_rows(folder, "SELECT date_trunc('day', ts) AS d, count(*), count(DISTINCT account_id) "
                                     "FROM transactions GROUP BY 1")
        assert len(got) == len(exact)
        for d, n_rows, n_acc in exact:
            r = got[d.replace(tzinfo=None).isoformat()]
            assert r.n_rows == n_rows
            assert abs(r.approx_accounts - n_acc) <= max(0.15 * n_acc, 15 if n_acc <= 100 else 0)


def test_delivery_round_trip(spark, odd, tmp_path):
    target = str(tmp_path / "out")
    got = TX.foreach_partition_side_effect(spark, odd, target)
    assert Counter(tuple(r) for r in got.collect()) == Counter(_rows(spark, odd))
    (delivery,) = os.listdir(target)
    files = os.listdir(os.path.join(target, delivery))
    assert [f for f in files if f.startswith("part-")] and not [f for f in files if f.startswith(".tmp")]


def test_largest_with_crowding_copies(spark):
    # Made-up rows: the top amounts are dominated by copies of a few transactions.
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2)
    rows = [(1, 1, t0, 999.0, t0)] * 500 + [(2, 1, t0, 998.0, t0)] * 300
    rows += [(10 + i, 2, t0, float(i), t0) for i in range(50)] + [(99, 3, t0, None, t0)]
    df = spark.createDataFrame(rows, "txn_id long, account_id long, ts timestamp, amount double, ingest_ts timestamp")
    got = [(r.rank, r.txn_id) for r in TX.largest(df, 5).collect()]
    assert sorted(got) == [(1, 1), (2, 2), (3, 59), (4, 58), (5, 57)]
    assert TX.largest(df, 100).count() == 52


def test_deliveries_to_one_target_stay_apart(spark, tmp_path):
    from tessera.operators.sinks import deliver_partitions
    rows = spark.range(100)
    first, sent = deliver_partitions(rows.repartition(5), str(tmp_path))
    again, sent_again = deliver_partitions(rows.repartition(2), str(tmp_path))
    assert sent == sent_again == 100
    for folder in (first, again):
        assert sorted(r.id for r in spark.read.parquet(folder).collect()) == list(range(100))
    empty, none = deliver_partitions(rows.limit(0), str(tmp_path))
    assert none == 0 and spark.read.schema(rows.schema).parquet(empty).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_arrival_alerts_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(TX.arrival_order_alerts(spark, folder), folder, TX.ARRIVAL_ORDER_ALERTS_SQL)
