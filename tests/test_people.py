import json
from collections import Counter

import pytest

from tessera.plans import people as P
from tests.oracle import assert_same

CASES = [
    (P.payroll_inner_join, P.PAYROLL_INNER_JOIN_SQL),
    (P.payroll_name_age_join, P.PAYROLL_NAME_AGE_JOIN_SQL),
    (P.payroll_left_join, P.PAYROLL_LEFT_JOIN_SQL),
    (P.payroll_full_join, P.PAYROLL_FULL_JOIN_SQL),
    (P.payroll_any_key_join, P.PAYROLL_ANY_KEY_JOIN_SQL),
    (P.payroll_any_key_full_join, P.PAYROLL_ANY_KEY_FULL_JOIN_SQL),
    (P.payroll_merge_defaults, P.PAYROLL_MERGE_DEFAULTS_SQL),
    (P.payroll_membership_flag, P.PAYROLL_MEMBERSHIP_FLAG_SQL),
    (P.compare_people_payroll, P.COMPARE_SIDE_BY_SIDE_SQL),
    (P.person_row_summary, P.PERSON_ROW_SUMMARY_SQL),
    (P.people_describe, P.PEOPLE_DESCRIBE_SQL),
    (P.total_age, P.TOTAL_AGE_SQL),
    (P.friends_indexed_text, P.FRIENDS_INDEXED_TEXT_SQL),
    (P.payroll_reconcile, P.PAYROLL_RECONCILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_people_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_any_key_join_has_no_nested_loop(spark, sf001):
    plan = P.payroll_any_key_full_join(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_pairs_full_null_struct(spark, odd):
    rows = P.payroll_pairs_full(spark, odd).collect()
    for r in rows:
        assert r.person is not None or r.pay is not None
        if r.person is not None and r.person.name is not None and r.pay is not None:
            assert r.person.name == r.pay.name
        assert r.name == (r.person.name if r.person is not None else r.pay.name)


def test_people_to_json_round_trip(spark, odd):
    people = {r.record_id: r for r in spark.read.parquet(f"{odd}/people.parquet").collect()}
    for r in P.people_to_json(spark, odd).collect():
        obj = json.loads(r.json)
        src = people[r.record_id].asDict(recursive=True)
        expected = {k: v for k, v in src.items() if v is not None}
        for k in ("phone", "friends"):
            if k in expected:
                expected[k] = [None if e is None else {a: b for a, b in e.items() if b is not None}
                               for e in expected[k]]
        assert obj == expected
        assert list(obj) == [k for k in src if src[k] is not None]


def test_nested_fields(spark, odd):
    for r in P.person_nested_fields(spark, odd).collect():
        if r.numbers is None:
            assert r.first_number is None
        elif r.numbers:
            assert r.first_number == r.numbers[0]
        if r.friend_names:
            assert r.first_friend.name == r.friend_names[0]


def test_full_joins_have_no_full_outer_operator(spark, sf001):
    for job in (P.payroll_full_join, P.payroll_pairs_full, P.payroll_merge_defaults, P.compare_people_payroll):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "FullOuter" not in plan and "NestedLoop" not in plan, job.__name__


def test_full_join_brute_force(spark):
    from tessera.operators.joins import full_join
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "lk int, lv string")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (None, "z"), (1, "w")], "rk int, rv string")
    got = [tuple(r) for r in full_join(left, right, [("lk", "rk")]).collect()]
    L, R = left.collect(), right.collect()
    want = [(a.lk, a.lv, b.rk, b.rv) for a in L for b in R if a.lk is not None and a.lk == b.rk]
    want += [(a.lk, a.lv, None, None) for a in L if not any(a.lk is not None and a.lk == b.rk for b in R)]
    want += [(None, None, b.rk, b.rv) for b in R if not any(b.rk is not None and a.lk == b.rk for a in L)]
    key = lambda t: tuple((x is None, x) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_pairs_inner_brute_force(spark, odd):
    people = spark.read.parquet(f"{odd}/people.parquet").collect()
    payroll = spark.read.parquet(f"{odd}/payroll.parquet").collect()
    want = Counter((p.record_id, s.salary, s.age) for p in people for s in payroll
                   if p.name is not None and p.name == s.name)
    got = Counter((r.person.record_id, r.pay.salary, r.pay.age) for r in P.payroll_pairs_inner(spark, odd).collect())
    assert got == want
