"""The log that stream results are kept in: merges, replays, old copies."""

import datetime as dt
import random

from tessera.streaming.slices import MOST_PIECES, SliceLog

COLUMNS = "key int, at timestamp, value int"
START = dt.datetime(2026, 3, 2)


def _log(folder):
    return SliceLog(str(folder), ["key"], "at", COLUMNS)


def _rows(log, spark, **which):
    return {row.key: row.value for row in log.read(spark, **which).collect()}


def test_newest_rows_through_merges_replays_and_restarts(spark, tmp_path):
    rng, log, want = random.Random(3), _log(tmp_path / "log"), {}
    for batch_id in range(24):
        # Keys 0 to 9 lie in the first hour, 10 to 19 in the second, and so on; the first hour gets no rows later.
        keys = rng.sample(range(0 if batch_id < 3 else 10, 40), 7)
        rows = spark.createDataFrame([(key, START + dt.timedelta(hours=key // 10), batch_id) for key in keys], COLUMNS)
        for _ in range(1 + batch_id % 2):  # every other batch is run again, as after a crash
            log.merge(spark, batch_id)
            assert _rows(log, spark, before=batch_id) == want
            log.write(rows, batch_id)
        want = want | dict.fromkeys(keys, batch_id)
        if batch_id % 5 == 4:
            log = _log(tmp_path / "log")
        assert _rows(log, spark) == want
    pieces = log.pieces()
    assert len(pieces) == 4 and all(len(found) <= MOST_PIECES for found in pieces.values())
    first = min(pieces)
    assert all(piece.upto < 3 for piece in pieces[first])
    assert _rows(log, spark, slices=[first]) == {key: value for key, value in want.items() if key < 10}


def test_replaced_copies_go_and_others_stay(spark, tmp_path):
    log, other = _log(tmp_path / "log"), tmp_path / "log" / "first=0" / "upto=0" / "note.txt"
    sizes = []
    for batch_id in range(30):
        log.merge(spark, batch_id)
        log.write(spark.createDataFrame([(key, START, batch_id) for key in range(50)], COLUMNS), batch_id, whole=batch_id % 2 == 0)
        sizes.append(len(list((tmp_path / "log").rglob("*.parquet"))))
    assert max(sizes[5:]) <= 2 * max(sizes[:5]) and _rows(log, spark) == dict.fromkeys(range(50), 29)
    # What an earlier run wrote stays, although nothing reads it any more.
    again = _log(tmp_path / "log")
    left = set((tmp_path / "log").rglob("*.parquet"))
    for batch_id in range(30, 33):
        again.merge(spark, batch_id)
    assert left <= set((tmp_path / "log").rglob("*.parquet")) and not other.exists()


def test_an_empty_log_and_an_empty_batch(spark, tmp_path):
    log = _log(tmp_path / "log")
    assert _rows(log, spark) == {} and log.merge(spark, 0) == 0
    log.write(spark.createDataFrame([], COLUMNS), 0)
    assert _rows(log, spark) == {} and log.read_batch(spark, 0).count() == 0


def test_a_large_slice_is_written_by_several_tasks(spark, tmp_path):
    log = SliceLog(str(tmp_path / "log"), ["key"], "at", COLUMNS, task_bytes=64 << 10)
    rows = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "cast(id as int) key", "timestamp'2026-03-02' + make_dt_interval(0, 0, 0, id % 3600) at", "cast(hash(id) as int) value")
    log.write(rows, 0)
    assert len(log.pieces()) == 1 and len(list((tmp_path / "log").rglob("*.parquet"))) > 1
    assert _rows(log, spark) == {row.key: row.value for row in rows.collect()}
