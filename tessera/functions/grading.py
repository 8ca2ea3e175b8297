"""Grade-to-letter functions.

Letters: 'F' below the first threshold, 'D' below the second, 'C' below the
third, 'B' below the fourth, else 'A'.  A NULL grade gives a NULL letter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Default thresholds for F, D, C and B.
DEFAULT_THRESHOLDS = (60, 70, 80, 90)

# Thresholds by course; any other course uses OTHER_COURSE_THRESHOLDS.
COURSE_THRESHOLDS = {101: (60, 70, 80, 90), 102: (65, 75, 85, 95)}
OTHER_COURSE_THRESHOLDS = (70, 80, 90, 95)


def letter_grade(grade: str | Column, thresholds=DEFAULT_THRESHOLDS) -> Column:
    """Native letter-grade expression with fixed thresholds."""
    g = F.col(grade) if isinstance(grade, str) else grade
    f, d, c, b = thresholds
    return (F.when(g.isNull(), F.lit(None).cast("string"))
            .when(g < f, "F").when(g < d, "D").when(g < c, "C").when(g < b, "B").otherwise("A"))


def course_letter_grade(grade: str | Column, course: str | Column,
                        by_course=COURSE_THRESHOLDS, other=OTHER_COURSE_THRESHOLDS) -> Column:
    """Letter grade with thresholds chosen by course, as one native expression."""
    g = F.col(grade) if isinstance(grade, str) else grade
    c = F.col(course) if isinstance(course, str) else course

    def pick(i):
        expr = F.lit(other[i])
        for code, ths in sorted(by_course.items(), reverse=True):
            expr = F.when(c == code, F.lit(ths[i])).otherwise(expr)
        return expr

    return (F.when(g.isNull(), F.lit(None).cast("string"))
            .when(g < pick(0), "F").when(g < pick(1), "D").when(g < pick(2), "C")
            .when(g < pick(3), "B").otherwise("A"))


def register_letter_grade(spark: SparkSession, name: str = "letter_grade",
                          thresholds=DEFAULT_THRESHOLDS) -> str:
    """Register ``name(grade)`` for SQL with the thresholds bound now.

    It is a SQL function, so the optimizer inlines it as a native CASE
    expression; calls also accept the four thresholds as optional arguments.
    """
    f, d, c, b = (int(t) for t in thresholds)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        f"(g INT, f INT DEFAULT {f}, d INT DEFAULT {d}, c INT DEFAULT {c}, b INT DEFAULT {b}) "
        "RETURNS STRING RETURN CASE WHEN g IS NULL THEN NULL WHEN g < f THEN 'F' WHEN g < d THEN 'D' "
        "WHEN g < c THEN 'C' WHEN g < b THEN 'B' ELSE 'A' END")
    return name


def letter_grade_udf(thresholds=DEFAULT_THRESHOLDS):
    """A vectorized Python UDF with the thresholds bound in its closure.

    For user code that must run in Python; ``letter_grade`` is the native
    equivalent and is what the jobs use.
    """
    f, d, c, b = thresholds

    @F.pandas_udf("string")
    def to_letter(g: pd.Series) -> pd.Series:
        out = pd.Series("A", index=g.index, dtype=object)
        out[g < b] = "B"
        out[g < c] = "C"
        out[g < d] = "D"
        out[g < f] = "F"
        out[g.isna()] = None
        return out

    return to_letter
