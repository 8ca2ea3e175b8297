import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import udaf
from tessera.plans import grades as G
from tests.oracle import assert_same

CASES = [
    (G.student_grade_summary, G.STUDENT_GRADE_SUMMARY_SQL),
    (G.first_last_grade, G.FIRST_LAST_GRADE_SQL),
    (G.grade_rollup, G.GRADE_ROLLUP_SQL),
    (G.grade_cube, G.GRADE_CUBE_SQL),
    (G.grade_grouping_sets, G.GRADE_GROUPING_SETS_SQL),
    (G.count_with_nulls_udaf, G.COUNT_WITH_NULLS_UDAF_SQL),
    (G.distinct_count_udaf, G.DISTINCT_COUNT_UDAF_SQL),
    (G.grade_letters, G.GRADE_LETTERS_SQL),
    (G.course_grade_letters, G.COURSE_GRADE_LETTERS_SQL),
    (G.course_mean_per_row, G.COURSE_MEAN_PER_ROW_SQL),
    (G.course_grade_ranks, G.COURSE_GRADE_RANKS_SQL),
    (G.course_row_number_ntile, G.COURSE_ROW_NUMBER_NTILE_SQL),
    (G.gap_to_best_and_next, G.GAP_TO_BEST_AND_NEXT_SQL),
    (G.neighbour_grade_means, G.NEIGHBOUR_GRADE_MEANS_SQL),
    (G.running_grade_totals, G.RUNNING_GRADE_TOTALS_SQL),
    (G.cumulative_and_remaining, G.CUMULATIVE_AND_REMAINING_SQL),
    (G.trailing_range_mean, G.TRAILING_RANGE_MEAN_SQL),
    (G.top_grades_per_course, G.TOP_GRADES_PER_COURSE_SQL),
    (G.fixed_size_batches, G.FIXED_SIZE_BATCHES_SQL),
    (G.student_report_cards, G.STUDENT_REPORT_CARDS_SQL),
    (G.student_longest_climb, G.STUDENT_LONGEST_CLIMB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_grades_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_grade_bounds_brute_force(spark, odd):
    src = {r.seq: r.grade for r in spark.read.parquet(f"{odd}/grades.parquet").collect()}
    got = G.grade_bounds_struct(spark, odd).collect()
    assert len(got) == len(src)
    for r in got:
        g = src[r.seq]
        assert (r.bounds is None) if g is None else ((r.bounds._1, r.bounds._2) == (g - 1, g + 1))


GRADE_LISTS_SQL = """
SELECT student, coalesce(list(grade ORDER BY seq) FILTER (WHERE grade IS NOT NULL), []) AS grades,
       coalesce(list_sort(list_distinct(list(grade))), []) AS distinct_grades
FROM grades GROUP BY student
"""

PARITY_SQL = """
WITH g AS (SELECT seq, grade, CAST(grade % 2 AS INTEGER) AS parity FROM grades),
s AS (SELECT parity, list_sort(list_distinct(list(grade))) AS same_parity FROM g WHERE parity IS NOT NULL GROUP BY parity)
SELECT g.seq, g.grade, g.parity, coalesce(s.same_parity, []) AS same_parity FROM g LEFT JOIN s ON g.parity = s.parity
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lists_and_parity_sets(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(G.student_grade_lists(spark, folder), folder, GRADE_LISTS_SQL)
    assert_same(G.parity_grade_sets(spark, folder), folder, PARITY_SQL)


def test_letter_function_callable_from_sql(spark, odd):
    from tessera.functions.grading import register_letter_grade
    register_letter_grade(spark, "to_letter", (50, 60, 70, 80))
    got = spark.sql("SELECT to_letter(49) a, to_letter(55) b, to_letter(80) c, to_letter(NULL) d, "
                    "to_letter(95, 96, 97, 98, 99) e").first()
    assert tuple(got) == ("F", "D", "A", None, "F")


class Extent(udaf.MergeableAggregate):
    """Largest minus smallest value."""

    result_type = "int"
    buffer_type = "struct<low:int,high:int>"

    def zero(self):
        return {"low": None, "high": None}

    def update(self, buffer, values):
        found = values.drop_null().to_pylist()
        return self.merge(buffer, {"low": min(found, default=None), "high": max(found, default=None)})

    def merge(self, a, b):
        pick = lambda choose, side: choose((x[side] for x in (a, b) if x[side] is not None), default=None)
        return {"low": pick(min, "low"), "high": pick(max, "high")}

    def finish(self, buffer):
        return None if buffer["low"] is None else buffer["high"] - buffer["low"]


def test_user_aggregate_merges_partial_results(spark, odd):
    grades = spark.read.parquet(f"{odd}/grades.parquet").repartition(5)
    want = {tuple(r) for r in grades.groupBy("student", "course").agg(F.max("grade") - F.min("grade")).collect()}
    assert {tuple(r) for r in udaf.aggregate_by_key(grades, ["student", "course"], "grade", Extent(), "extent").collect()} == want
    total = udaf.aggregate_by_key(grades, [], "grade", udaf.CountRows(), "n")
    assert [r.n for r in total.collect()] == [grades.count()]
    assert udaf.aggregate_by_key(grades.limit(0), ["student"], "grade", udaf.CountRows(), "n").count() == 0


def test_user_aggregate_sends_buffers_on_when_it_holds_many_keys():
    schema = StructType.fromDDL("k bigint, buffer bigint")
    fold, merge = udaf._Fold(udaf.CountRows(), schema), udaf._Merge(udaf.CountRows(), schema)
    step = udaf.HELD_KEYS // 2
    large = 2**62  # neighbours that are equal as floating-point numbers
    sent = []
    for start in (0, step, 2 * step, 0):
        keys = [large + k for k in range(start, start + step)] + [None]
        sent += fold.take(pa.RecordBatch.from_pydict({"k": keys, "v": [None] * len(keys)}))
        assert len(fold.buffers) < udaf.HELD_KEYS
    sent += fold.rest()
    assert len(sent) == 2
    together = pa.Table.from_batches(sent).sort_by("k").to_batches(max_chunksize=1000)
    counts = {r["k"]: r["buffer"] for batches in (*map(merge.take, together), merge.rest()) for b in batches for r in b.to_pylist()}
    assert counts == {None: 4} | {large + k: 1 + (k < step) for k in range(3 * step)}


@pytest.mark.parametrize("call", [
    "SELECT * FROM rows_of(TABLE({partial} DISTRIBUTE BY student SORT BY student))",
    "SELECT * FROM rows_of(TABLE({partial}) PARTITION BY student)"])
def test_user_aggregate_in_sql(spark, odd, call):
    udaf.register_aggregate(spark, "rows_of", udaf.CountRows(), "student string", "n")
    grades = spark.read.parquet(f"{odd}/grades.parquet").repartition(4)
    grades.createOrReplaceTempView("grades_view")
    partial = "SELECT * FROM rows_of_partial(TABLE(SELECT student, grade FROM grades_view))"
    got = spark.sql(call.format(partial=partial)).collect()
    assert sorted(map(str, got)) == sorted(map(str, grades.groupBy("student").agg(F.count("*").alias("n")).collect()))
    # A row for each key and task is shuffled, not one for each grade.
    assert spark.sql(partial).count() <= 4 * len(got)


def test_user_aggregate_in_sql_without_keys(spark, odd):
    udaf.register_aggregate(spark, "all_rows", udaf.CountRows(), "", "n")
    spark.read.parquet(f"{odd}/grades.parquet").createOrReplaceTempView("grades_view")
    partial = "SELECT * FROM all_rows_partial(TABLE(SELECT grade FROM grades_view))"
    got = spark.sql(f"SELECT n = (SELECT count(*) FROM grades_view) AS same FROM all_rows(TABLE({partial}) WITH SINGLE PARTITION)")
    assert [r.same for r in got.collect()] == [True]


def test_batches_laws(spark):
    from tessera.plans.grades import fixed_size_batches_of
    rows = [(i % 7,) for i in range(53)]  # repeated values
    df = spark.createDataFrame(rows, "v long")
    got = fixed_size_batches_of(df, "v", 10).collect()
    assert len(got) == 53
    sizes = {}
    for r in got:
        sizes[r.batch_id] = sizes.get(r.batch_id, 0) + 1
    assert sorted(sizes) == list(range(6)) and all(sizes[b] == 10 for b in range(5)) and sizes[5] == 3
    empty = spark.createDataFrame([], "v long")
    assert fixed_size_batches_of(empty, "v", 10).count() == 0
    with pytest.raises(ValueError):
        fixed_size_batches_of(df, "v", 0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sql_view_and_union_jobs(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(G.course_totals_sql(spark, folder), folder, G.COURSE_TOTALS_ORACLE_SQL)
    assert_same(G.grade_subtotals_by_union(spark, folder), folder, G.GRADE_SUBTOTALS_BY_UNION_SQL)
    other = spark.newSession()
    assert other.table("global_temp.grades_by_course").count() > 0
