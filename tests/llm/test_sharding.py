"""Rendezvous sharding against a plain computation and the laws it promises."""

import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import sharding
from tests.llm.conftest import ROWS


def _hash(parts):
    # Chained 64-bit hashes with seed 42, numbers in little-endian bytes, as Spark's xxhash64 has them.
    seed = 42
    for part in parts:
        data = part.to_bytes(8 if abs(part) > 1 << 20 else 4, "little", signed=True) if isinstance(part, int) else part
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed


def _winner(key, weights):
    draws = [(-math.log(((_hash([key.to_bytes(8, "little"), 0, shard]) >> 12) + 0.5) / (1 << 52)) / weight, shard)
             for shard, weight in enumerate(weights) if weight]
    return min(draws)[1]


def test_the_shortest_wait_wins(spark):
    weights = [1, 2.5, 0, 1, 0.5]
    found = spark.range(5000).select("id", sharding.rendezvous(["id"], weights).alias("shard")).collect()
    assert all(row.shard == _winner(row.id, weights) for row in found)
    sizes = Counter(row.shard for row in found)
    assert sizes[2] == 0 and all(abs(sizes[k] - 1000 * weight) < 150 for k, weight in enumerate(weights))


def test_changed_shards_move_few_rows(spark):
    of = lambda *weights: sharding.rendezvous(["id"], weights)
    moved = spark.range(20_000).select(of(1, 1, 1).alias("old"), of(1, 1, 1, 1).alias("more"), of(1, 3, 1).alias("heavier"),
                                       of(1, 0, 1).alias("gone")).filter("old <> more or old <> heavier or old <> gone")
    for row in moved.distinct().collect():
        assert row.more in (row.old, 3) and row.heavier in (row.old, 1) and (row.gone == row.old or row.old == 1)
    assert 4500 < moved.filter("more = 3").count() < 5500


def test_slots_have_no_gaps(spark, odd_docs):
    hot = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), F.lit("x").alias("shard"))
    for rows, key, count in ((hot.repartition(5), "key", 3000), (odd_docs, "doc_id", len(ROWS)), (odd_docs.limit(0), "doc_id", 0)):
        found = sharding.assign_shards(rows, [key], [1.0] * 4).collect()
        assert len(found) == count and {row.grown_shard for row in found if row.grown_shard != row.shard} <= {4}
        slots = {}
        for row in found:
            slots.setdefault(row.shard, []).append(row.slot)
        assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
        assert len({(row.row[key], row.shard) for row in found}) == len({row.row[key] for row in found})


def test_written_shards_hold_their_rows(spark, odd_docs, tmp_path):
    assigned = sharding.assign_shards(odd_docs, ["doc_id"], [1.0, 1.0])
    sharding.write_shards(assigned, str(tmp_path / "shards"), rows_per_file=2)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.select("doc_id", "text", "shard").collect())) == sorted(
        map(str, assigned.select("row.doc_id", "row.text", "shard").collect()))
    assert len(list((tmp_path / "shards").glob("shard=*/*.parquet"))) == sum(
        math.ceil(count / 2) for count in Counter(row.shard for row in assigned.collect()).values())


def test_unusable_weights_are_refused():
    for weights in ([], [0, 0], [1, -1]):
        with pytest.raises(ValueError):
            sharding.rendezvous(["id"], weights)
