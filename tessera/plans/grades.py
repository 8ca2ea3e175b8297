"""Jobs over student grades: per-student summaries, subtotals, user
aggregates and functions, and per-course rankings and running values.

Input ``grades``: seq (unique, the tie-breaker), student (exact text; NULL is
a group of its own), course, grade (may be NULL or out of range; used as
given).

Courses and students can be very unequal in size, so nothing here puts a
whole course or student into one task: aggregates combine map-side, rank-like
values come from one small row per (course, grade), and ordered values use
the segmented scans of ``tessera.operators.ordered``.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.grading import (DEFAULT_THRESHOLDS, course_letter_grade,
                                       register_letter_grade)
from tessera.operators.broadcast import join_small
from tessera.operators.groups import map_ordered_groups
from tessera.operators.ordered import global_positions, null_safe_keys, ordered_scan, range_segments
from tessera.operators.udaf import CountRows, aggregate_by_key, register_aggregate
from tessera.sources.tables import read_table


def _grades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grades")


# ---------------------------------------------------------------- summaries

def summarize_students(grades: DataFrame) -> DataFrame:
    return grades.groupBy("student").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("grade").alias("n"),
        F.sum("grade").alias("total"),
        F.avg("grade").alias("mean"),
        F.min("grade").alias("min_grade"),
        F.max("grade").alias("max_grade"),
        F.count_distinct("grade").alias("n_distinct"),
    )


def student_grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: rows, non-NULL grades, total, mean, extremes, distinct grades."""
    return summarize_students(_grades(spark, folder))


STUDENT_GRADE_SUMMARY_SQL = """
SELECT student, count(*) AS n_rows, count(grade) AS n, CAST(sum(grade) AS BIGINT) AS total,
       avg(grade) AS mean, min(grade) AS min_grade, max(grade) AS max_grade,
       count(DISTINCT grade) AS n_distinct
FROM grades GROUP BY student
"""


def first_and_last(grades: DataFrame) -> DataFrame:
    # min/max of (seq, grade) picks the row by seq and keeps a NULL grade.
    return grades.groupBy("student").agg(
        F.min(F.struct("seq", "grade"))["grade"].alias("first_grade"),
        F.max(F.struct("seq", "grade"))["grade"].alias("last_grade"),
    )


def first_last_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Per student, the grade on the earliest and on the latest row by seq."""
    return first_and_last(_grades(spark, folder))


FIRST_LAST_GRADE_SQL = """
SELECT student, first(grade ORDER BY seq) AS first_grade, last(grade ORDER BY seq) AS last_grade
FROM grades GROUP BY student
"""


def grade_lists(grades: DataFrame) -> DataFrame:
    kept = F.when(F.col("grade").isNotNull(), F.struct("seq", "grade"))
    return grades.groupBy("student").agg(
        F.transform(F.array_sort(F.collect_list(kept)), lambda s: s["grade"]).alias("grades"),
        F.array_sort(F.collect_set("grade")).alias("distinct_grades"),
    )


def student_grade_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per student, all grades in seq order and the ascending distinct grades."""
    return grade_lists(_grades(spark, folder))


# ---------------------------------------------------------------- subtotals

def _subtotal_columns():
    return [F.grouping_id().cast("int").alias("gid"),
            F.sum("grade").alias("total"), F.count("grade").alias("n")]


def _subtotal_frame(df: DataFrame) -> DataFrame:
    return df.select("student", "course", "gid", "total", "n")


def grade_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per (student, course), per student, and overall (one Expand scan)."""
    return _subtotal_frame(_grades(spark, folder).rollup("student", "course").agg(*_subtotal_columns()))


def grade_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for every combination of student and course."""
    return _subtotal_frame(_grades(spark, folder).cube("student", "course").agg(*_subtotal_columns()))


def grade_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per course, per student and overall, without detail rows."""
    g = _grades(spark, folder)
    return _subtotal_frame(
        g.groupingSets([["course"], ["student"], []], "student", "course").agg(*_subtotal_columns()))


_SUBTOTAL_SQL = """
SELECT student, course, CAST(grouping_id(student, course) AS INTEGER) AS gid,
       CAST(sum(grade) AS BIGINT) AS total, count(grade) AS n
FROM grades GROUP BY {how}
"""
GRADE_ROLLUP_SQL = _SUBTOTAL_SQL.format(how="ROLLUP (student, course)")
GRADE_CUBE_SQL = _SUBTOTAL_SQL.format(how="CUBE (student, course)")
GRADE_GROUPING_SETS_SQL = _SUBTOTAL_SQL.format(how="GROUPING SETS ((course), (student), ())")


# ---------------------------------------------------------- user aggregates

def count_with_nulls_udaf(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per student counted by a user-defined mergeable aggregate.

    It is called from SQL as ``count_rows``, the name that it is registered under.
    """
    register_aggregate(spark, "count_rows", CountRows(), "student string", "n")
    return spark.sql("""
        SELECT * FROM count_rows(TABLE(
            SELECT * FROM count_rows_partial(TABLE(SELECT student, grade FROM {grades}))
            DISTRIBUTE BY student SORT BY student))
    """, grades=_grades(spark, folder))


COUNT_WITH_NULLS_UDAF_SQL = "SELECT student, count(*) AS n FROM grades GROUP BY student"


def distinct_count_udaf(spark: SparkSession, folder: str) -> DataFrame:
    """The same user aggregate over the distinct (student, grade) pairs."""
    pairs = _grades(spark, folder).select("student", "grade").distinct()
    return aggregate_by_key(pairs, ["student"], "grade", CountRows(), "n")


DISTINCT_COUNT_UDAF_SQL = """
SELECT student, count(DISTINCT grade) + max(CASE WHEN grade IS NULL THEN 1 ELSE 0 END) AS n
FROM grades GROUP BY student
"""


# ---------------------------------------------------------- user functions

def grade_letters(spark: SparkSession, folder: str, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Letter per grade through a SQL-registered function with bound thresholds."""
    name = register_letter_grade(spark, "letter_grade", thresholds)
    return _grades(spark, folder).select("seq", "grade", F.call_function(name, F.col("grade")).alias("letter"))


GRADE_LETTERS_SQL = """
SELECT seq, grade, CASE WHEN grade IS NULL THEN NULL WHEN grade < 60 THEN 'F' WHEN grade < 70 THEN 'D'
       WHEN grade < 80 THEN 'C' WHEN grade < 90 THEN 'B' ELSE 'A' END AS letter
FROM grades
"""


def course_grade_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Letter per grade with thresholds that depend on the course."""
    g = _grades(spark, folder)
    return g.select("seq", "course", "grade", course_letter_grade("grade", "course").alias("letter"))


COURSE_GRADE_LETTERS_SQL = """
SELECT seq, course, grade,
  CASE WHEN grade IS NULL THEN NULL
       WHEN grade < (CASE course WHEN 101 THEN 60 WHEN 102 THEN 65 ELSE 70 END) THEN 'F'
       WHEN grade < (CASE course WHEN 101 THEN 70 WHEN 102 THEN 75 ELSE 80 END) THEN 'D'
       WHEN grade < (CASE course WHEN 101 THEN 80 WHEN 102 THEN 85 ELSE 90 END) THEN 'C'
       WHEN grade < (CASE course WHEN 101 THEN 90 WHEN 102 THEN 95 ELSE 95 END) THEN 'B'
       ELSE 'A' END AS letter
FROM grades
"""


def grade_bounds(grades: DataFrame) -> DataFrame:
    """Apply a Python user function returning a pair (grade - 1, grade + 1).

    The function itself never sees NULL: a NULL grade gives a NULL struct.
    """
    @F.pandas_udf("_1 int, _2 int")
    def around(g: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"_1": g - 1, "_2": g + 1})

    g = F.col("grade")
    return grades.select("seq", F.when(g.isNotNull(), around(g)).alias("bounds"))


def grade_bounds_struct(spark: SparkSession, folder: str) -> DataFrame:
    """A user function returning the pair (grade - 1, grade + 1) per row."""
    return grade_bounds(_grades(spark, folder))


# ------------------------------------------------------- per-course values

def _per_key_stats_join(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Join small per-key stats back to rows, NULL keys matching NULL keys."""
    rows_k, names = null_safe_keys(rows, keys, "_j")
    stats_k, _ = null_safe_keys(stats, keys, "_j")
    stats_k = stats_k.drop(*keys)
    return join_small(rows_k, stats_k, names, "left").drop(*names)


def course_mean_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each grade row next to its course's mean grade."""
    g = _grades(spark, folder)
    means = g.groupBy("course").agg(F.avg("grade").alias("course_mean"))
    return _per_key_stats_join(g, means, ["course"]).select("seq", "course", "grade", "course_mean")


COURSE_MEAN_PER_ROW_SQL = """
SELECT seq, course, grade, avg(grade) OVER (PARTITION BY course) AS course_mean FROM grades
"""


def parity_grade_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each grade row next to the distinct grades of the table with its parity."""
    g = _grades(spark, folder).withColumn("parity", F.col("grade") % 2)
    sets = (g.where(F.col("parity").isNotNull()).groupBy("parity")
            .agg(F.array_sort(F.collect_set("grade")).alias("same_parity")))
    joined = _per_key_stats_join(g, sets, ["parity"])
    same = F.when(F.col("parity").isNull(), F.array().cast("array<int>")).otherwise(F.col("same_parity"))
    return joined.select("seq", "grade", "parity", same.alias("same_parity"))


def _course_value_stats(g: DataFrame) -> DataFrame:
    """One row per (course, grade value): row count and non-NULL grade count."""
    return g.groupBy("course", "grade").agg(F.count(F.lit(1)).alias("_rows"),
                                           F.count("grade").alias("_graded"))


def course_grade_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """rank, dense_rank, percent_rank and cume_dist of each grade in its course.

    Computed on one row per (course, grade) value, then joined back, so a
    large course costs no more than its number of distinct grades.
    """
    g = _grades(spark, folder)
    stats = _course_value_stats(g)
    w = Window.partitionBy("course").orderBy(F.col("grade").desc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("_rows").over(Window.partitionBy("course"))
    rank = (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + 1)
    ranks = stats.select(
        "course", "grade",
        rank.cast("int").alias("rank"),
        F.row_number().over(w).cast("int").alias("dense_rank"),
        F.when(total == 1, F.lit(0.0)).otherwise((rank - 1) / (total - 1)).alias("percent_rank"),
        (F.sum("_rows").over(upto) / total).alias("cume_dist"),
    )
    return _per_key_stats_join(g, ranks, ["course", "grade"]).select(
        "seq", "course", "grade", "rank", "dense_rank", "percent_rank", "cume_dist")


COURSE_GRADE_RANKS_SQL = """
SELECT seq, course, grade,
  CAST(rank() OVER w AS INTEGER) AS rank,
  CAST(dense_rank() OVER w AS INTEGER) AS dense_rank,
  CASE WHEN count(*) OVER (PARTITION BY course) = 1 THEN CAST(0 AS DOUBLE) ELSE percent_rank() OVER w END
    AS percent_rank,
  cume_dist() OVER w AS cume_dist
FROM grades WINDOW w AS (PARTITION BY course ORDER BY grade DESC NULLS LAST)
"""


def _grade_scan(g: DataFrame, key: str, order: list[Column], **values) -> DataFrame:
    """An ordered scan over each key's grades, cut into ranges of about equal size however large a key is."""
    return ordered_scan(range_segments(g, [key], order), [key], order=order, segments={"_t": F.col("_seg")},
                        segment_order=[F.col("_t")], **values)


def course_row_number_ntile(spark: SparkSession, folder: str, buckets: int = 3) -> DataFrame:
    """Row number per course by (grade desc, seq) and a cut into near-equal buckets."""
    g = _grades(spark, folder)
    scanned = _grade_scan(
        g, "course", [F.col("grade").desc_nulls_last(), F.col("seq").asc()],
        position="row_number", key_size="_n")
    n, k = F.col("_n"), F.col("row_number")
    q = F.floor(n / buckets)
    r = n % buckets
    big = r * (q + 1)
    bucket = F.when(k <= big, F.floor((k - 1) / (q + 1)) + 1).otherwise(r + F.floor((k - 1 - big) / q) + 1)
    return scanned.select("seq", "course", "grade", F.col("row_number").cast("int").alias("row_number"),
                          bucket.cast("int").alias("bucket"))


COURSE_ROW_NUMBER_NTILE_SQL = """
SELECT seq, course, grade,
  CAST(row_number() OVER w AS INTEGER) AS row_number,
  CAST(ntile(3) OVER w AS INTEGER) AS bucket
FROM grades WINDOW w AS (PARTITION BY course ORDER BY grade DESC NULLS LAST, seq)
"""


def gap_to_best_and_next(spark: SparkSession, folder: str, last_default: int = 100) -> DataFrame:
    """Distance of each grade to the student's best and to the next grade up."""
    g = _grades(spark, folder)
    s = _grade_scan(
        g, "student", [F.col("grade").asc_nulls_first(), F.col("seq").asc()],
        lead={"_next": "grade"}, key_last={"_best": "grade"}, position="_pos", key_size="_n")
    next_grade = F.when(F.col("_pos") == F.col("_n"), F.lit(last_default)).otherwise(F.col("_next"))
    return s.select(
        "seq", "student", "grade",
        (F.col("_best") - F.col("grade")).cast("int").alias("gap_to_best"),
        next_grade.cast("int").alias("next_grade"),
        (next_grade - F.col("grade")).cast("int").alias("gap_to_next"))


GAP_TO_BEST_AND_NEXT_SQL = """
SELECT seq, student, grade,
  CAST(max(grade) OVER (PARTITION BY student) - grade AS INTEGER) AS gap_to_best,
  CAST(lead(grade, 1, 100) OVER w AS INTEGER) AS next_grade,
  CAST(lead(grade, 1, 100) OVER w - grade AS INTEGER) AS gap_to_next
FROM grades WINDOW w AS (PARTITION BY student ORDER BY grade ASC NULLS FIRST, seq)
"""


def neighbour_grade_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of previous, current and next grade per student, strict and shrinking."""
    g = _grades(spark, folder)
    s = _grade_scan(
        g, "student", [F.col("seq").asc()],
        lag={"_p": "grade"}, lead={"_x": "grade"})
    p, c, x = F.col("_p"), F.col("grade"), F.col("_x")
    present = p.isNotNull().cast("int") + c.isNotNull().cast("int") + x.isNotNull().cast("int")
    total = F.coalesce(p, F.lit(0)) + F.coalesce(c, F.lit(0)) + F.coalesce(x, F.lit(0))
    return s.select(
        "seq", "student", "grade",
        ((p + c + x) / 3).alias("neighbour_mean"),
        F.when(present > 0, total / present).alias("centered_mean"))


NEIGHBOUR_GRADE_MEANS_SQL = """
SELECT seq, student, grade,
  CAST(lag(grade) OVER w + grade + lead(grade) OVER w AS DOUBLE) / 3 AS neighbour_mean,
  avg(grade) OVER (PARTITION BY student ORDER BY seq ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS centered_mean
FROM grades WINDOW w AS (PARTITION BY student ORDER BY seq)
"""


def running_grade_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running total and mean per course in grade order, ties sharing a value."""
    g = _grades(spark, folder)
    stats = (g.where(F.col("grade").isNotNull()).groupBy("course", "grade")
             .agg(F.sum("grade").alias("_s"), F.count("grade").alias("_c")))
    w = Window.partitionBy("course").orderBy("grade").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = stats.select("course", "grade", F.sum("_s").over(w).alias("running_total"),
                           (F.sum("_s").over(w) / F.sum("_c").over(w)).alias("running_mean"))
    return _per_key_stats_join(g, running, ["course", "grade"]).select(
        "seq", "course", "grade", "running_total", "running_mean")


RUNNING_GRADE_TOTALS_SQL = """
SELECT seq, course, grade,
  CASE WHEN grade IS NULL THEN NULL ELSE CAST(sum(grade) OVER w AS BIGINT) END AS running_total,
  CASE WHEN grade IS NULL THEN NULL ELSE avg(grade) OVER w END AS running_mean
FROM grades WINDOW w AS (PARTITION BY course ORDER BY grade ASC NULLS FIRST
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def cumulative_and_remaining(spark: SparkSession, folder: str) -> DataFrame:
    """Mean from the course's first row to this one; total from this row to the last."""
    g = _grades(spark, folder)
    graded = F.col("grade").isNotNull().cast("long")
    s = _grade_scan(
        g, "course", [F.col("grade").asc_nulls_first(), F.col("seq").asc()],
        cumulative={"_cs": F.col("grade").cast("long"), "_cn": graded},
        remaining={"_rs": F.col("grade").cast("long"), "_rn": graded})
    return s.select(
        "seq", "course", "grade",
        F.when(F.col("_cn") > 0, F.col("_cs") / F.col("_cn")).alias("cum_mean"),
        F.when(F.col("_rn") > 0, F.col("_rs")).cast("long").alias("remaining_total"))


CUMULATIVE_AND_REMAINING_SQL = """
SELECT seq, course, grade,
  avg(grade) OVER (PARTITION BY course ORDER BY grade ASC NULLS FIRST, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_mean,
  CAST(sum(grade) OVER (PARTITION BY course ORDER BY grade ASC NULLS FIRST, seq
                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS BIGINT) AS remaining_total
FROM grades
"""


def trailing_range_mean(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    """Mean of the course's grades within [grade - width, grade]."""
    g = _grades(spark, folder)
    stats = (g.where(F.col("grade").isNotNull()).groupBy("course", "grade")
             .agg(F.sum("grade").alias("_s"), F.count("grade").alias("_c")))
    w = Window.partitionBy("course").orderBy("grade").rangeBetween(-width, 0)
    means = stats.select("course", "grade", (F.sum("_s").over(w) / F.sum("_c").over(w)).alias("range_mean"))
    return _per_key_stats_join(g, means, ["course", "grade"]).select("seq", "course", "grade", "range_mean")


TRAILING_RANGE_MEAN_SQL = """
SELECT seq, course, grade,
  CASE WHEN grade IS NULL THEN NULL ELSE
    avg(grade) OVER (PARTITION BY course ORDER BY grade RANGE BETWEEN 10 PRECEDING AND CURRENT ROW) END
  AS range_mean
FROM grades
"""


def top_grades_per_course(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Rows holding one of the k highest distinct grades of their course, ties kept."""
    g = _grades(spark, folder).where(F.col("grade").isNotNull())
    values = g.select("course", "grade").distinct()
    top = (values.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("course").orderBy(F.col("grade").desc())))
        .where(F.col("rank") <= k))
    return join_small(g, top, ["course", "grade"], "inner").select(
        "seq", "course", "grade", F.col("rank").cast("int").alias("rank"))


TOP_GRADES_PER_COURSE_SQL = """
SELECT seq, course, grade, rank FROM (
  SELECT seq, course, grade,
         CAST(dense_rank() OVER (PARTITION BY course ORDER BY grade DESC) AS INTEGER) AS rank
  FROM grades WHERE grade IS NOT NULL) WHERE rank <= 2
"""


# ----------------------------------------------------------------- batches

def fixed_size_batches_of(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Cut ``df`` into consecutive batches of ``n`` rows along ``order_col``."""
    if n <= 0:
        raise ValueError("batch size must be positive")
    numbered = global_positions(df, [F.col(order_col).asc()], "_pos")
    return numbered.withColumn("batch_id", F.floor((F.col("_pos") - 1) / F.lit(n)).cast("long")).drop("_pos")


def fixed_size_batches(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    """Batch id per grade row, batches of n rows in seq order."""
    return fixed_size_batches_of(_grades(spark, folder).select("seq"), "seq", n)


FIXED_SIZE_BATCHES_SQL = """
SELECT seq, CAST((row_number() OVER (ORDER BY seq) - 1) // 10000 AS BIGINT) AS batch_id FROM grades
"""


# ------------------------------------------------------ SQL over views

COURSE_TOTALS_SQL = """
SELECT course, count(*) AS n_rows, count(grade) AS n, CAST(sum(grade) AS BIGINT) AS total, avg(grade) AS mean
FROM {view} GROUP BY course
"""


def course_totals_sql(spark: SparkSession, folder: str, view: str = "grades_by_course") -> DataFrame:
    """Per-course totals written as SQL text over a global view of the grades.

    A global view is visible to every session of the application (under the
    ``global_temp`` database), so other sessions can run the same SQL.
    """
    _grades(spark, folder).createOrReplaceGlobalTempView(view)
    return spark.sql(COURSE_TOTALS_SQL.format(view=f"global_temp.{view}"))


COURSE_TOTALS_ORACLE_SQL = COURSE_TOTALS_SQL.format(view="grades")


def grade_subtotals_by_union(spark: SparkSession, folder: str) -> DataFrame:
    """Per (student, course) totals followed by per-student subtotal rows whose
    course is NULL, built as a union of two aggregates over one input."""
    g = _grades(spark, folder)
    detail = g.groupBy("student", "course").agg(F.sum("grade").alias("total"), F.count("grade").alias("n"))
    per_student = g.groupBy("student").agg(F.sum("grade").alias("total"), F.count("grade").alias("n")) \
        .select("student", F.lit(None).cast("int").alias("course"), "total", "n")
    return detail.select("student", "course", "total", "n").unionByName(per_student)


GRADE_SUBTOTALS_BY_UNION_SQL = """
SELECT student, course, CAST(sum(grade) AS BIGINT) AS total, count(grade) AS n FROM grades GROUP BY student, course
UNION ALL
SELECT student, CAST(NULL AS INTEGER), CAST(sum(grade) AS BIGINT), count(grade) FROM grades GROUP BY student
"""


def student_report_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Per student, the best grade of every course with its letter and its rank among all students' bests.

    Ranks come from one row per course and best grade, not from sorting a course's students.
    """
    bests = _grades(spark, folder).groupBy("student", "course").agg(F.max("grade").alias("best"))
    higher = Window.partitionBy("course").orderBy(F.desc("best")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = bests.filter("best IS NOT NULL").groupBy("course", "best").agg(F.count("*").alias("students")).select(
        "course", "best", (F.coalesce(F.sum("students").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    course = F.struct("course", "best", course_letter_grade("best", "course").alias("letter"), "rank")
    return join_small(bests, ranks, ["course", "best"], "left").groupBy("student").agg(
        F.sort_array(F.collect_list(F.when(F.col("best").isNotNull(), course))).alias("courses")).select(
        "student", F.size("courses").alias("n_courses"), "courses")


STUDENT_REPORT_CARDS_SQL = """
WITH bests AS (SELECT student, course, max(grade) AS best FROM grades GROUP BY student, course),
limits AS (
  SELECT *, CASE course WHEN 101 THEN [60, 70, 80, 90] WHEN 102 THEN [65, 75, 85, 95] ELSE [70, 80, 90, 95] END AS t
  FROM bests),
ranked AS (
  SELECT student, course, best, CASE WHEN best < t[1] THEN 'F' WHEN best < t[2] THEN 'D' WHEN best < t[3] THEN 'C'
    WHEN best < t[4] THEN 'B' ELSE 'A' END AS letter,
    CAST(rank() OVER (PARTITION BY course ORDER BY best DESC NULLS LAST) AS INTEGER) AS rank
  FROM limits)
SELECT student, CAST(count(best) AS INTEGER) AS n_courses,
  coalesce(list({'course': course, 'best': best, 'letter': letter, 'rank': rank} ORDER BY course)
    FILTER (WHERE best IS NOT NULL), []) AS courses
FROM ranked GROUP BY student
"""


def longest_climb(rows: Iterable[tuple[int, int | None]]) -> tuple:
    """Over ``(seq, grade)`` rows: the number of grades, then the length, first and last seq and gain of the
    first longest stretch in which they never fall."""
    count = length = 0
    best = (0, None, None, None)
    for seq, grade in rows:
        if grade is None:
            continue
        count += 1
        if length and grade >= last:
            length += 1
        else:
            length, start, low = 1, seq, grade
        last = grade
        if length > best[0]:
            best = (length, start, seq, grade - low)
    return count, *best


def student_longest_climb(spark: SparkSession, folder: str, function=longest_climb,
                          schema: str = "n_grades bigint, length bigint, start_seq bigint, end_seq bigint, gain int"
                          ) -> DataFrame:
    """What ``function`` finds in each student's grades, in order; by default their longest stretch without a fall."""
    return map_ordered_groups(_grades(spark, folder), "student", ["seq"], ["seq", "grade"], function, schema)


STUDENT_LONGEST_CLIMB_SQL = """
WITH steps AS (
  SELECT student, seq, grade, coalesce(grade < lag(grade) OVER (PARTITION BY student ORDER BY seq), true) AS starts
  FROM grades WHERE grade IS NOT NULL),
runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY student ORDER BY seq) AS run FROM steps),
climbs AS (
  SELECT student, count(*) AS length, min(seq) AS start_seq, max(seq) AS end_seq, max(grade) - min(grade) AS gain
  FROM runs GROUP BY student, run
  QUALIFY row_number() OVER (PARTITION BY student ORDER BY count(*) DESC, min(seq)) = 1),
students AS (SELECT student, count(grade) AS n_grades FROM grades GROUP BY student)
SELECT s.student, n_grades, coalesce(length, 0) AS length, start_seq, end_seq, gain
FROM students s LEFT JOIN climbs c ON s.student IS NOT DISTINCT FROM c.student
"""
