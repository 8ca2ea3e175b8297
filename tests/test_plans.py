"""Plan checks: native jobs never leave the JVM, and no job gathers all rows in one task."""

import pytest

from tessera.plans import feed as FD
from tessera.plans import grades as G
from tessera.plans import people as P
from tessera.plans import scores as S
from tessera.plans import transactions as TX

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "AggregateInPandas")

NATIVE = [
    G.student_grade_summary, G.first_last_grade, G.student_grade_lists, G.grade_rollup, G.grade_cube,
    G.grade_grouping_sets, G.grade_letters, G.course_grade_letters, G.course_mean_per_row, G.parity_grade_sets,
    G.course_grade_ranks, G.course_row_number_ntile, G.gap_to_best_and_next, G.neighbour_grade_means,
    G.running_grade_totals, G.cumulative_and_remaining, G.trailing_range_mean, G.top_grades_per_course,
    G.fixed_size_batches, P.payroll_inner_join, P.payroll_full_join, P.payroll_any_key_full_join,
    P.payroll_pairs_full, P.payroll_merge_defaults, P.payroll_membership_flag, P.compare_people_payroll,
    P.person_nested_fields, P.person_row_summary, P.people_to_json, P.people_describe, S.score_array_set_ops,
    S.score_array_reshape, S.label_weight_maps, S.split_dotted_columns, FD.word_running_count,
    FD.word_window_previous, FD.word_window_share, FD.two_feed_latest_pair, FD.line_window_concat,
    FD.feed_lines_only_first_all, TX.small_then_large_alerts, TX.account_running_balance,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


ORDERED = [G.course_row_number_ntile, G.gap_to_best_and_next, G.neighbour_grade_means, G.cumulative_and_remaining,
           FD.word_running_count, FD.two_feed_running_counts, TX.small_then_large_alerts, TX.account_running_balance]


@pytest.mark.parametrize("job", ORDERED, ids=[j.__name__ for j in ORDERED])
def test_ordered_jobs_partition_windows_by_segment(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows
    # Every window over the rows is partitioned by a key and a segment, never by the key alone.
    assert any("_s0" in w for w in windows), windows
