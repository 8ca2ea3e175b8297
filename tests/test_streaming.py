"""Each stream job equals its batch form, across several micro-batches and a restart."""

import datetime as dt
import os
import shutil
from collections import Counter

import pytest

from pyspark.sql import functions as F

from tessera.plans import feed as FD
from tessera.plans import transactions as TX
from tessera.sources.tables import SCHEMAS
from tessera.streaming import alerts as AL
from tessera.streaming import jobs as J
from tessera.streaming.runner import StreamPaths

CHUNKS = 4


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def staged(spark, odd, tmp_path_factory):
    """Copies of the stream tables cut into several files, in arrival order."""
    root = tmp_path_factory.mktemp("staged")
    order = {"feed_lines": "seq", "transactions": "ingest_ts", "topic_records": "offset"}
    for name, key in order.items():
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        parts = root / "parts" / name
        df.repartitionByRange(CHUNKS, key).write.parquet(str(parts))
    return root


def _land(staged, src, name, files, start):
    # Files land one after another: a stream source takes new files in
    # modification-time order, so give each a later time than the one before.
    for i, f in enumerate(files):
        target = src / f"{name}.parquet" / f
        if not target.exists():
            shutil.copy(staged / "parts" / name / f, target)
            os.utime(target, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def _feed(staged, tmp_path, name, first):
    """A source folder holding the first ``first`` files of table ``name``."""
    src = tmp_path / "src"
    (src / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    files = sorted(p for p in os.listdir(staged / "parts" / name) if p.endswith(".parquet"))
    _land(staged, src, name, files[:first], 0)
    return src, files


def _complete(staged, src, name, files):
    _land(staged, src, name, files, 0)


def run_twice(spark, staged, tmp_path, name, job):
    """Run ``job`` over half the files, then restart it after the rest arrive."""
    src, files = _feed(staged, tmp_path, name, CHUNKS // 2)
    paths = StreamPaths.under(str(tmp_path / "job"))
    job(spark, str(src), paths=paths, max_files=1).count()
    _complete(staged, src, name, files)
    return job(spark, str(src), paths=paths, max_files=1), str(src)


FEED_JOBS = [
    (J.line_lengths_stream, FD.line_lengths),
    (J.feed_union_all_stream, FD.feed_union_all),
    (J.word_window_count_stream, FD.word_window_count),
    (J.word_window_previous_stream, FD.word_window_previous),
    (J.word_window_average_stream, FD.word_window_average),
    (J.word_window_share_stream, FD.word_window_share),
    (J.two_feed_window_count_join_stream, FD.two_feed_window_count_join),
    (J.two_feed_latest_pair_stream, FD.two_feed_latest_pair),
    (J.line_window_concat_stream, FD.line_window_concat),
    (J.two_feed_window_concat_stream, FD.two_feed_window_concat),
    (J.word_running_count_stream, FD.word_running_count),
    (J.two_feed_running_counts_stream, FD.two_feed_running_counts),
    (J.two_feed_window_join_stream, FD.two_feed_window_join),
]


@pytest.mark.parametrize("stream_job,batch_job", FEED_JOBS, ids=[j[0].__name__ for j in FEED_JOBS])
def test_feed_stream_equals_batch(spark, staged, tmp_path, stream_job, batch_job):
    got, src = run_twice(spark, staged, tmp_path, "feed_lines", stream_job)
    assert bag(got) == bag(batch_job(spark, str(src)))


TXN_JOBS = [
    (J.dedupe_transactions_stream, TX.dedupe_transactions),
    (J.account_window_totals_stream, TX.account_window_totals),
    (AL.small_then_large_alerts_stream, TX.small_then_large_alerts),
]


@pytest.mark.parametrize("stream_job,batch_job", TXN_JOBS, ids=[j[0].__name__ for j in TXN_JOBS])
def test_transaction_stream_equals_batch(spark, staged, tmp_path, stream_job, batch_job):
    got, src = run_twice(spark, staged, tmp_path, "transactions", stream_job)
    assert bag(got) == bag(batch_job(spark, str(src)))


def test_publish_lines(spark, staged, tmp_path):
    got, src = run_twice(spark, staged, tmp_path, "feed_lines", J.feed_lines_to_topic_stream)
    lines = spark.read.parquet(f"{src}/feed_lines.parquet").collect()
    want = Counter({(str(r.seq), r.line): 1 for r in lines})
    assert bag(got) == want


def test_alerts_sent_once_and_late_rows_withdraw(spark, tmp_path):
    # Made-up transactions: an alert that a late row later breaks, and one that stays.
    schema = "txn_id long, account_id long, ts timestamp, amount double, ingest_ts timestamp"
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0)
    s = lambda x: t0 + dt.timedelta(seconds=x)
    first = [(1, 1, s(0), 0.5, s(0)), (2, 1, s(30), 600.0, s(30)), (3, 2, s(0), 0.2, s(0)), (4, 2, s(5), 900.0, s(5))]
    late = [(5, 1, s(10), 20.0, s(4000)), (2, 1, s(30), 600.0, s(4001))]
    src = tmp_path / "src" / "transactions.parquet"
    src.mkdir(parents=True)
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(str(src))
    paths = StreamPaths.under(str(tmp_path / "job"))
    sent = str(tmp_path / "sent")
    sink = AL.write_alert_files(sent)
    got = AL.small_then_large_alerts_stream(spark, str(src.parent), paths, alert_sink=sink)
    assert sorted(r.txn_id for r in got.collect()) == [2, 4]
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(str(src))
    got = AL.small_then_large_alerts_stream(spark, str(src.parent), paths, alert_sink=sink)
    assert sorted(r.txn_id for r in got.collect()) == [4]
    sent_ids = [r.txn_id for r in spark.read.parquet(sent).collect()]
    assert sorted(sent_ids) == [2, 4]


def test_arrival_alerts_equal_batch(spark, staged, tmp_path):
    got, src = run_twice(spark, staged, tmp_path, "transactions", AL.arrival_order_alerts_stream)
    want = TX.arrival_order_alerts(spark, str(src))
    assert bag(got) == bag(want) and want.count() > 0


def test_state_partitions_are_chosen_per_job(spark, staged, tmp_path):
    import json
    from tessera.streaming import runner
    src, _ = _feed(staged, tmp_path, "feed_lines", CHUNKS)
    paths = StreamPaths.under(str(tmp_path / "job"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    lines = J.feed_stream(spark, str(src))
    q = runner.start_append(FD.once_per_seq(lines), paths, partitions=3)
    runner.finish(q)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = sorted((n for n in os.listdir(os.path.join(paths.checkpoint, "offsets")) if n.isdigit()), key=int)
    meta = open(os.path.join(paths.checkpoint, "offsets", offsets[0])).read().splitlines()[1]
    assert json.loads(meta)["conf"]["spark.sql.shuffle.partitions"] == "3"


def test_a_batch_reads_and_stores_as_much_late_as_early(spark, tmp_path):
    # Made-up transactions: a small and a large one in each minute, and rows late by hours that raise or break an alert.
    start = dt.datetime(2026, 3, 2)
    at = lambda minute, second=0: start + dt.timedelta(minutes=minute, seconds=second)
    job = AL.AlertJob(str(tmp_path / "job"))
    reads, kept = [], []
    read = job.history.read
    job.history.read = lambda *a, **k: (rows := read(*a, **k), reads.append(rows.count()))[0]
    rows, number = [], 0
    for batch_id in range(27):
        new = [(number + k, k % 3, at(9 * batch_id + k, s), amount, at(9 * batch_id + 9))
               for k in range(9) for s, amount in ((0, 0.5), (20, 600.0)) for number in [100 * batch_id + 50 * (s > 0)]]
        if batch_id % 9 == 8:
            late = 9 * (batch_id - 7)
            new += [(10_000 + batch_id, 0, at(late, 10), 3.0, at(0)), (20_000 + batch_id, 2, at(late + 2, 25), 900.0, at(0)),
                    new[0], rows[-1]]
        rows += new
        job(spark.createDataFrame(new, SCHEMAS["transactions"]), batch_id)
        kept.append(sum(file.stat().st_size for file in (tmp_path / "job" / "history").rglob("*.parquet")) / len(rows))
    want = TX.small_then_large(TX.once_per_txn(spark.createDataFrame(rows, SCHEMAS["transactions"])))
    assert bag(job.in_force(spark)) == bag(want) and want.count() > 230
    assert max(reads[-9:]) <= 2 * max(reads[:9]) and kept[-1] <= 2 * kept[8]
