"""Late files, endless JSON and tables without rows."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tessera.functions.jsontext import inspect_text
from tessera.streaming import jobs
from tessera.streaming.runner import StreamPaths


def test_a_resumed_stream_reads_a_file_with_an_old_date(spark, tmp_path):
    landing = tmp_path / "feed_lines.parquet"
    paths = StreamPaths.fresh(spark, "late_file")

    def land(seq, age_days):
        before = set(landing.glob("*.parquet")) if landing.exists() else set()
        spark.range(1).select(F.lit(seq).cast("bigint").alias("seq"), F.lit("2026-03-02 00:00:00").cast(
            "timestamp").alias("ts"), F.lit(1).alias("side"), F.lit("a line").alias("line")).write.mode(
            "append").parquet(str(landing))
        for file in set(landing.glob("*.parquet")) - before:
            os.utime(file, (time.time() - age_days * 86400,) * 2)

    land(1, 0)
    assert jobs.line_lengths_stream(spark, str(tmp_path), paths).count() == 1
    land(2, 9)
    land(3, 0)
    assert {r.seq for r in jobs.line_lengths_stream(spark, str(tmp_path), paths).collect()} == {1, 2, 3}


@pytest.mark.parametrize("text, kind", [
    ("9" * 5000, "scalar"), ("-" + "9" * 5000, "scalar"), ("0" * 5000, "invalid"),
    ("[" * 200_000 + "]" * 200_000, "array"), ("[" * 200_000 + "]" * 199_999, "invalid"),
    ('{"a":' * 100_000 + "1" + "}" * 100_000, "object"), ('{"a":' * 100_000 + "}" * 100_000, "invalid"),
    ("[" * 100_000 + '1, {"b": [], "c": {}}, "x\\n"' + "]" * 100_000, "array"),
    ("[" * 100_000 + "1," + "]" * 100_000, "invalid"), ("[" * 100_000 + "]" * 100_000 + " x", "invalid"),
])
def test_json_of_any_length_and_depth(text, kind):
    assert inspect_text(text)[0] == kind
