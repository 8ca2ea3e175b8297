from collections import Counter

from tessera.plans import feed as FD
from tessera.streaming.resumable import word_window_count_resumable


def test_resumable_equals_batch(spark, odd):
    got = Counter(tuple(r) for r in word_window_count_resumable(spark, odd).collect())
    want = Counter(tuple(r) for r in FD.word_window_count(spark, odd).collect())
    assert got == want
