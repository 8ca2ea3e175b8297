import pytest

from tessera.plans import scores as S
from tests.oracle import assert_same

CASES = [
    (S.explode_scores, S.EXPLODE_SCORES_SQL),
    (S.split_array_columns, S.SPLIT_ARRAY_COLUMNS_SQL),
    (S.split_dotted_columns, S.SPLIT_DOTTED_COLUMNS_SQL),
    (S.label_weight_totals, S.LABEL_WEIGHT_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scores_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _distinct(xs):
    out = []
    for x in xs:
        if x not in out:
            out.append(x)
    return out


def test_set_ops_brute_force(spark, odd):
    src = {r.list_id: r for r in spark.read.parquet(f"{odd}/score_lists.parquet").collect()}
    for r in S.score_array_set_ops(spark, odd).collect():
        a, b = src[r.list_id].scores, src[r.list_id].expected
        if a is None:
            assert r.has_100 is None and r.pos_100 is None and r.distinct_scores is None
            continue
        if 100 in a:
            assert r.has_100 is True and r.pos_100 == a.index(100) + 1
        else:
            assert r.has_100 is (None if None in a else False) and r.pos_100 == 0
        assert r.distinct_scores == _distinct(a)
        if b is None:
            assert r.only_scores is None and r.common is None and r.all_scores is None
            continue
        assert r.only_scores == [x for x in _distinct(a) if x not in b]
        assert r.common == [x for x in _distinct(a) if x in b]
        assert r.all_scores == _distinct(a + b)


def test_reshape_brute_force(spark, odd):
    src = {r.list_id: r for r in spark.read.parquet(f"{odd}/score_lists.parquet").collect()}
    for r in S.score_array_reshape(spark, odd).collect():
        a, b = src[r.list_id].scores, src[r.list_id].expected
        first = a[0] if a else None
        assert r.first_twice == [first, first]
        if a is None:
            assert r.joined is None and r.sorted_asc is None and r.zipped is None and r.flat is None
            continue
        assert r.joined == ",".join(str(x) for x in a if x is not None)
        assert r.joined_na == ",".join("NA" if x is None else str(x) for x in a)
        vals = sorted(x for x in a if x is not None)
        nulls = [None] * a.count(None)
        assert r.sorted_asc == vals + nulls
        assert r.sorted_desc == vals[::-1] + nulls
        assert r.first_two == a[:2]
        if b is None:
            assert r.zipped is None and r.flat is None
            continue
        n = max(len(a), len(b))
        pad = lambda xs: xs + [None] * (n - len(xs))
        assert [(z.scores, z.expected) for z in r.zipped] == list(zip(pad(a), pad(b)))
        assert r.flat == a + b


def test_label_maps_brute_force(spark, odd):
    src = {r.list_id: r for r in spark.read.parquet(f"{odd}/score_lists.parquet").collect()}
    for r in S.label_weight_maps(spark, odd).collect():
        labels, weights = src[r.list_id].labels, src[r.list_id].weights
        ok = len(labels) == len(weights) and None not in labels
        assert r.ok == ok
        if not ok:
            assert r.label_map is None and r.merged is None and r.n_keys is None
            continue
        expected = dict(zip(labels, weights))
        assert r.label_map == expected
        assert r.math_weight == expected.get("math")
        assert r.n_keys == len(expected)
        assert r.merged == {**expected, "bonus": 1}


def test_split_names_checked(spark):
    from tessera.operators.columns import split_array
    df = spark.createDataFrame([(1, [1, 2])], "name int, numbers array<int>")
    with pytest.raises(ValueError):
        split_array(df, "numbers", [])
    with pytest.raises(ValueError):
        split_array(df, "numbers", ["name"])
    assert split_array(df, "numbers", ["numbers"]).columns == ["name", "numbers"]
