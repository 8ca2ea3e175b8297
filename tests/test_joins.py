"""Full joins with repeated keys."""

from tessera.operators.joins import any_key_full_join, full_join


def test_full_joins_with_a_key_that_is_hot_on_both_sides(spark):
    left = spark.createDataFrame([("x", k) for k in range(200)] + [("l", 1), (None, 2)], "a string, b int")
    right = spark.createDataFrame([("x", k) for k in range(100)] + [("r", 1), (None, 2)], "c string, d int")
    found = full_join(left, right, [("a", "c")])
    assert found.count() == 200 * 100 + 4 and any_key_full_join(left, right, [("a", "c"), ("b", "d")]).count() > 20_000
    # Anti joins get each key of the other side once.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftAnti") == 2 and plan.count("Aggregate") == 2
