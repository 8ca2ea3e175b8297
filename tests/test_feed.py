import pytest

from tessera.plans import feed as FD
from tests.oracle import assert_same

CASES = [
    (FD.word_count_totals, FD.WORD_COUNT_TOTALS_SQL),
    (FD.word_running_count, FD.WORD_RUNNING_COUNT_SQL),
    (FD.word_window_count, FD.WORD_WINDOW_COUNT_SQL),
    (FD.word_window_previous, FD.WORD_WINDOW_PREVIOUS_SQL),
    (FD.word_window_average, FD.WORD_WINDOW_AVERAGE_SQL),
    (FD.word_window_share, FD.WORD_WINDOW_SHARE_SQL),
    (FD.line_lengths, FD.LINE_LENGTHS_SQL),
    (FD.line_window_concat, FD.LINE_WINDOW_CONCAT_SQL),
    (FD.two_feed_window_concat, FD.TWO_FEED_WINDOW_CONCAT_SQL),
    (FD.feed_union_all, FD.FEED_UNION_ALL_SQL),
    (FD.line_text_predicates, FD.LINE_TEXT_PREDICATES_SQL),
    (FD.distinct_feed_lines, FD.DISTINCT_FEED_LINES_SQL),
    (FD.feed_lines_only_first, FD.FEED_LINES_ONLY_FIRST_SQL),
    (FD.feed_lines_only_first_all, FD.FEED_LINES_ONLY_FIRST_ALL_SQL),
    (FD.feed_lines_in_both, FD.FEED_LINES_IN_BOTH_SQL),
    (FD.feed_lines_in_both_all, FD.FEED_LINES_IN_BOTH_ALL_SQL),
    (FD.two_feed_running_counts, FD.TWO_FEED_RUNNING_COUNTS_SQL),
    (FD.two_feed_window_join, FD.TWO_FEED_WINDOW_JOIN_SQL),
    (FD.two_feed_window_count_join, FD.TWO_FEED_WINDOW_COUNT_JOIN_SQL),
    (FD.two_feed_latest_pair, FD.TWO_FEED_LATEST_PAIR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
