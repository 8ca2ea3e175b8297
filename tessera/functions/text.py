"""Text helpers for the word-count family of jobs.

Tokens: the line is lower-cased and cut at every run of characters other
than ASCII letters, digits and underscore; empty pieces are dropped.  So
accented letters split words while digits and '_' stay inside them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not ASCII word characters.
NON_WORD = "[^a-z0-9_]+"


def tokens(line: str | Column) -> Column:
    """Array of the line's tokens in order; NULL line gives NULL."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(F.lower(c), NON_WORD, -1), lambda t: t != "")


def window_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ts."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, f"{seconds} seconds").start
