import re

import pytest

from tessera.functions.grading import letter_grade, letter_grade_udf
from tessera.sources.generate import random_table, random_text

SHAPES = {
    "letter": r"[a-z]", "abc": r"[abc]", "five_letters": r"[a-z]( [a-z]){4}",
    "triple": r"\d+,\d+,\d+", "symbols": r"[!-y]{10}", "alnum": r"[A-Za-z0-9]{10}",
}


@pytest.mark.parametrize("shape", sorted(SHAPES))
def test_text_shapes(spark, shape):
    rows = [r.value for r in random_text(spark, 2000, shape, seed=3).collect()]
    assert len(rows) == 2000 and all(re.fullmatch(SHAPES[shape], v) for v in rows)
    if shape == "triple":
        assert all(1 <= int(x) <= 10000 for v in rows for x in v.split(","))
    assert rows == [r.value for r in random_text(spark, 2000, shape, seed=3).collect()]


def test_tables(spark):
    ints = [r.value for r in random_table(spark, 5000, "int", 1).collect()]
    assert min(ints) < -(1 << 29) and max(ints) > (1 << 29)
    doubles = [r.value for r in random_table(spark, 5000, "double", 1).collect()]
    assert all(0.0 <= d < 1.0 for d in doubles) and 0.45 < sum(doubles) / len(doubles) < 0.55
    longs = [r.value for r in random_table(spark, 5000, "long", 1).collect()]
    assert max(abs(x) for x in longs) > (1 << 40)
    strings = [r.value for r in random_table(spark, 100, "string", 1, length=7).collect()]
    assert all(len(s) == 7 for s in strings)
    assert random_table(spark, 0, "int").count() == 0


def test_python_udf_equals_native(spark, odd):
    g = spark.read.parquet(f"{odd}/grades.parquet")
    udf = letter_grade_udf((55, 65, 75, 85))
    rows = g.select(udf("grade").alias("a"), letter_grade("grade", (55, 65, 75, 85)).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
