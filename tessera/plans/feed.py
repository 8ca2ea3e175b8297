"""Jobs over timed text lines from two sources: word counts (running,
windowed, compared across windows), line lengths and window concatenation,
set operations between the sources, and two-source joins and counts.

``feed_lines``: seq (arrival number; a redelivered line is an exact copy with
the same seq), ts, side (1 or 2), line (may be NULL).  Every job first keeps
one row per seq; copies are removed with a map-side-combined aggregate, so
even a large group of copies shrinks before it is shuffled.

These are the batch forms; ``tessera.streaming`` runs the same logic on a
stream and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import tokens, window_start
from tessera.operators.broadcast import join_small
from tessera.operators.ordered import ordered_scan, range_segments, time_bucket
from tessera.sources.tables import read_table

LEFT, RIGHT = 1, 2
WINDOW_SECONDS = 5
UNION_WINDOW_SECONDS = 10


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def once_per_seq(lines: DataFrame) -> DataFrame:
    """One row per seq (copies are identical)."""
    return lines.dropDuplicates(["seq"])


def two_sides(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("side").isin(LEFT, RIGHT))


def token_rows(lines: DataFrame) -> DataFrame:
    """One row per token: seq, ts, side, pos (0-based in its line), word."""
    return lines.select("seq", "ts", "side", F.posexplode(tokens("line")).alias("pos", "word"))


# ------------------------------------------------------------- word counts

def count_words(lines: DataFrame) -> DataFrame:
    return token_rows(once_per_seq(lines)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of every word over all lines."""
    return count_words(feed_lines(spark, folder))


def count_text_words(spark: SparkSession, path: str) -> DataFrame:
    """Total occurrences of every word in a text file, or in those of a folder."""
    return spark.read.text(path).select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))


_TOKENS_SQL = """
WITH lines AS (SELECT DISTINCT seq, ts, side, line FROM feed_lines),
toks AS (
  SELECT seq, ts, side, list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda t: t <> '') AS tk
  FROM lines WHERE line IS NOT NULL),
tokens AS (
  SELECT seq, ts, side, CAST(i - 1 AS INTEGER) AS pos, tk[i] AS word
  FROM toks, LATERAL generate_series(1, len(tk)) AS g(i) WHERE len(tk) > 0)
"""

WORD_COUNT_TOTALS_SQL = _TOKENS_SQL + "SELECT word, count(*) AS n FROM tokens GROUP BY word"


def _token_order():
    return [F.col("ts").asc(), F.col("seq").asc(), F.col("pos").asc()]


def _token_segments(toks: DataFrame) -> DataFrame:
    """Token rows with a segment id cutting each word's (ts, seq, pos) order
    into runs of bounded size, so a very common word spreads over many tasks."""
    return range_segments(toks.select("seq", "ts", "side", "pos", "word"), ["word"], _token_order())


def running_word_counts(lines: DataFrame) -> DataFrame:
    return running_counts_of_tokens(token_rows(once_per_seq(lines)))


def running_counts_of_tokens(toks: DataFrame) -> DataFrame:
    """Running count of each word over token rows in (ts, seq, pos) order."""
    return ordered_scan(
        _token_segments(toks), ["word"], order=_token_order(),
        segments={"_t": F.col("_seg")}, segment_order=[F.col("_t")],
        position="n").select("seq", "pos", "word", "n")


def word_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every token, the running count of its word in (ts, seq, pos) order."""
    return running_word_counts(feed_lines(spark, folder))


WORD_RUNNING_COUNT_SQL = _TOKENS_SQL + """
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY ts, seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM tokens
"""


def window_word_counts(lines: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    toks = token_rows(once_per_seq(lines))
    return (toks.groupBy(window_start("ts", seconds).alias("window_start"), "word")
            .agg(F.count(F.lit(1)).alias("n")))


def word_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per word and 5-second window."""
    return window_word_counts(feed_lines(spark, folder))


_WINDOW_SQL = "CAST(make_timestamp(CAST(floor(epoch_us(ts) / {us}) AS BIGINT) * {us}) AS TIMESTAMPTZ)"
_WINDOW_COUNTS_SQL = _TOKENS_SQL + f""",
counts AS (SELECT {_WINDOW_SQL.format(us=5_000_000)} AS window_start, word, count(*) AS n
           FROM tokens GROUP BY ALL)
"""
WORD_WINDOW_COUNT_SQL = _WINDOW_COUNTS_SQL + "SELECT window_start, word, n FROM counts"


def _window_scan(counts: DataFrame, **kw) -> DataFrame:
    return ordered_scan(
        counts, ["word"], order=[F.col("window_start")],
        segments={"_t": time_bucket("window_start", 3600)}, segment_order=[F.col("_t")], **kw)


def previous_window_counts(counts: DataFrame) -> DataFrame:
    s = _window_scan(counts, lag={"_prev": "n"})
    return s.select("window_start", "word", "n", F.coalesce(F.col("_prev"), F.lit(0)).cast("long").alias("prev_n"))


def word_window_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's window count next to its count in its previous non-empty window."""
    return previous_window_counts(window_word_counts(feed_lines(spark, folder)))


WORD_WINDOW_PREVIOUS_SQL = _WINDOW_COUNTS_SQL + """
SELECT window_start, word, n, lag(n, 1, 0) OVER (PARTITION BY word ORDER BY window_start) AS prev_n FROM counts
"""


def earlier_window_means(counts: DataFrame) -> DataFrame:
    s = _window_scan(counts, cumulative={"_s": F.col("n"), "_c": F.lit(1)})
    before_s, before_c = F.col("_s") - F.col("n"), F.col("_c") - 1
    return s.select("window_start", "word", "n",
                    F.when(before_c > 0, before_s / before_c).otherwise(F.lit(0.0)).alias("prev_mean"))


def word_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's window count next to the mean of its earlier non-empty windows."""
    return earlier_window_means(window_word_counts(feed_lines(spark, folder)))


WORD_WINDOW_AVERAGE_SQL = _WINDOW_COUNTS_SQL + """
SELECT window_start, word, n,
  coalesce(avg(n) OVER (PARTITION BY word ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)
  AS prev_mean FROM counts
"""


def window_shares(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("window_start").agg(F.sum("n").alias("_total"))
    return (join_small(counts, totals, ["window_start"], "inner")
            .select("window_start", "word", "n", (F.lit(100.0) * F.col("n") / F.col("_total")).alias("share")))


def word_window_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's window count and its percentage of the window's tokens."""
    return window_shares(window_word_counts(feed_lines(spark, folder)))


WORD_WINDOW_SHARE_SQL = _WINDOW_COUNTS_SQL + """
SELECT window_start, word, n, CAST(100.0 AS DOUBLE) * n / CAST(sum(n) OVER (PARTITION BY window_start) AS DOUBLE)
  AS share FROM counts
"""


# ------------------------------------------------------------ whole lines

def line_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct line with its length in code points."""
    lines = once_per_seq(feed_lines(spark, folder).where(F.col("line").isNotNull()))
    return lines.select("seq", "line", F.length("line").alias("length"))


LINE_LENGTHS_SQL = """
SELECT DISTINCT seq, line, CAST(length(line) AS INTEGER) AS length FROM feed_lines WHERE line IS NOT NULL
"""


def concat_windows(lines: DataFrame, seconds: int) -> DataFrame:
    """Per window, the lines in (ts, seq) order joined by '|' and their total length."""
    return joined_window_lines(window_line_lists(lines, seconds))


def window_line_lists(lines: DataFrame, seconds: int) -> DataFrame:
    """Per window: its non-NULL lines as (ts, seq, line) and their total length."""
    # Copies share their line, so dropping NULL lines first is the same and reaches the scan.
    kept = once_per_seq(lines.where(F.col("line").isNotNull()))
    return kept.groupBy(window_start("ts", seconds).alias("window_start")).agg(
        F.collect_list(F.struct("ts", "seq", "line")).alias("lines"),
        F.sum(F.length("line")).cast("long").alias("total_length"))


def joined_window_lines(lists: DataFrame) -> DataFrame:
    """Each window's lines in (ts, seq) order joined by '|'."""
    ordered = F.transform(F.array_sort("lines"), lambda r: r["line"])
    return lists.select("window_start", F.array_join(ordered, "|").alias("text"), "total_length")


def line_window_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second window, its lines joined by '|' in arrival order, with total length."""
    return concat_windows(feed_lines(spark, folder), WINDOW_SECONDS)


def two_feed_window_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Both sources merged, lines joined per 10-second window."""
    return concat_windows(two_sides(feed_lines(spark, folder)), UNION_WINDOW_SECONDS)


_CONCAT_SQL = """
SELECT {win} AS window_start, string_agg(line, '|' ORDER BY ts, seq) AS text,
       CAST(sum(length(line)) AS BIGINT) AS total_length
FROM (SELECT DISTINCT seq, ts, side, line FROM feed_lines) WHERE line IS NOT NULL {extra} GROUP BY 1
"""
LINE_WINDOW_CONCAT_SQL = _CONCAT_SQL.format(win=_WINDOW_SQL.format(us=5_000_000), extra="")
TWO_FEED_WINDOW_CONCAT_SQL = _CONCAT_SQL.format(win=_WINDOW_SQL.format(us=10_000_000), extra="AND side IN (1, 2)")


def feed_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Both sources as one set of rows, one per seq, equal lines all kept."""
    lines = feed_lines(spark, folder)
    left = lines.where(F.col("side") == LEFT)
    right = lines.where(F.col("side") == RIGHT)
    return once_per_seq(left.unionByName(right)).select("seq", "ts", "side", "line")


FEED_UNION_ALL_SQL = "SELECT DISTINCT seq, ts, side, line FROM feed_lines WHERE side IN (1, 2)"


def line_text_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Literal, wildcard and pattern tests, substrings, lengths and concatenation."""
    lines = once_per_seq(feed_lines(spark, folder).where(F.col("line").isNotNull()))
    line = F.col("line")
    return lines.select(
        "seq",
        line.contains("ka").alias("has_ka"),
        line.startswith("a").alias("starts_a"),
        line.endswith(".").alias("ends_dot"),
        line.like("a %").alias("like_a_space"),
        line.rlike("[0-9]").alias("has_digit"),
        line.substr(1, 5).alias("first5"),
        F.length(line).alias("n_chars"),
        F.concat(F.col("side").cast("string"), F.lit(":"), line).alias("tagged"))


LINE_TEXT_PREDICATES_SQL = """
SELECT seq, contains(line, 'ka') AS has_ka, starts_with(line, 'a') AS starts_a, ends_with(line, '.') AS ends_dot,
       line LIKE 'a %' AS like_a_space, regexp_matches(line, '[0-9]') AS has_digit, substring(line, 1, 5) AS first5,
       CAST(length(line) AS INTEGER) AS n_chars, CAST(side AS VARCHAR) || ':' || line AS tagged
FROM (SELECT DISTINCT seq, side, line FROM feed_lines) WHERE line IS NOT NULL
"""


# ------------------------------------------------- set operations on lines

def _side_counts(lines: DataFrame) -> DataFrame:
    """Per exact line text (NULL included): rows on side 1 and on side 2."""
    return once_per_seq(lines).groupBy("line").agg(
        F.count_if(F.col("side") == LEFT).alias("_a"),
        F.count_if(F.col("side") == RIGHT).alias("_b"),
        F.count(F.lit(1)).alias("_all"))


def distinct_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct line texts with the number of seqs carrying each."""
    return _side_counts(feed_lines(spark, folder)).select("line", F.col("_all").alias("n"))


DISTINCT_FEED_LINES_SQL = "SELECT line, count(DISTINCT seq) AS n FROM feed_lines GROUP BY line"


def feed_lines_only_first(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts sent by source 1 and never by source 2."""
    c = _side_counts(feed_lines(spark, folder))
    return c.where((F.col("_a") > 0) & (F.col("_b") == 0)).select("line")


FEED_LINES_ONLY_FIRST_SQL = """
SELECT line FROM feed_lines WHERE side = 1 EXCEPT SELECT line FROM feed_lines WHERE side = 2
"""


def feed_lines_only_first_all(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each source-1 text left after removing source 2's copies, as a count."""
    c = _side_counts(feed_lines(spark, folder))
    return c.where(F.col("_a") > F.col("_b")).select("line", (F.col("_a") - F.col("_b")).alias("n"))


def feed_lines_in_both(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts both sources sent."""
    c = _side_counts(feed_lines(spark, folder))
    return c.where((F.col("_a") > 0) & (F.col("_b") > 0)).select("line")


FEED_LINES_IN_BOTH_SQL = """
SELECT line FROM feed_lines WHERE side = 1 INTERSECT SELECT line FROM feed_lines WHERE side = 2
"""


def feed_lines_in_both_all(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts both sources sent, with the smaller multiplicity."""
    c = _side_counts(feed_lines(spark, folder))
    return c.where(F.least("_a", "_b") > 0).select("line", F.least("_a", "_b").alias("n"))


_SIDE_COUNTS_SQL = """
WITH c AS (SELECT line, count(*) FILTER (WHERE side = 1) AS a, count(*) FILTER (WHERE side = 2) AS b
           FROM (SELECT DISTINCT seq, side, line FROM feed_lines) GROUP BY line)
"""
FEED_LINES_ONLY_FIRST_ALL_SQL = _SIDE_COUNTS_SQL + "SELECT line, a - b AS n FROM c WHERE a > b"
FEED_LINES_IN_BOTH_ALL_SQL = _SIDE_COUNTS_SQL + "SELECT line, least(a, b) AS n FROM c WHERE least(a, b) > 0"


# ------------------------------------------------------ two-source tokens

def two_side_tokens(lines: DataFrame) -> DataFrame:
    return token_rows(once_per_seq(two_sides(lines)))


def running_side_counts(lines: DataFrame) -> DataFrame:
    return running_side_counts_of_tokens(two_side_tokens(lines))


def running_side_counts_of_tokens(toks: DataFrame) -> DataFrame:
    """Per token, its word's running count on each side in (ts, seq, pos) order."""
    s = ordered_scan(
        _token_segments(toks), ["word"], order=_token_order(),
        segments={"_t": F.col("_seg")}, segment_order=[F.col("_t")],
        cumulative={"left_n": (F.col("side") == LEFT).cast("long"),
                    "right_n": (F.col("side") == RIGHT).cast("long")})
    return s.select("seq", "pos", "word", "side", "left_n", "right_n")


def two_feed_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For every token of either source, its word's running count on each side."""
    return running_side_counts(feed_lines(spark, folder))


_TWO_TOKENS_SQL = _TOKENS_SQL.replace("FROM feed_lines)", "FROM feed_lines WHERE side IN (1, 2))")
TWO_FEED_RUNNING_COUNTS_SQL = _TWO_TOKENS_SQL + """
SELECT seq, pos, word, side,
  count(*) FILTER (WHERE side = 1) OVER w AS left_n, count(*) FILTER (WHERE side = 2) OVER w AS right_n
FROM tokens WINDOW w AS (PARTITION BY word ORDER BY ts, seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def window_token_pairs(lines: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    toks = two_side_tokens(lines).withColumn("window_start", window_start("ts", seconds))
    left = toks.where(F.col("side") == LEFT).select(
        "word", "window_start", F.col("seq").alias("left_seq"), F.col("pos").alias("left_pos"))
    right = toks.where(F.col("side") == RIGHT).select(
        "word", "window_start", F.col("seq").alias("right_seq"), F.col("pos").alias("right_pos"))
    return left.join(right, ["word", "window_start"], "inner").select(
        "word", "window_start", "left_seq", "left_pos", "right_seq", "right_pos")


def two_feed_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every left token paired with every right token of its word and 5-second window."""
    return window_token_pairs(feed_lines(spark, folder))


_TWO_WINDOW_TOKENS_SQL = _TWO_TOKENS_SQL + f""",
wt AS (SELECT *, {_WINDOW_SQL.format(us=5_000_000)} AS window_start FROM tokens)
"""
TWO_FEED_WINDOW_JOIN_SQL = _TWO_WINDOW_TOKENS_SQL + """
SELECT l.word, l.window_start, l.seq AS left_seq, l.pos AS left_pos, r.seq AS right_seq, r.pos AS right_pos
FROM wt l JOIN wt r ON l.word = r.word AND l.window_start = r.window_start AND l.side = 1 AND r.side = 2
"""


def window_side_counts(lines: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    toks = two_side_tokens(lines)
    return toks.groupBy(window_start("ts", seconds).alias("window_start"), "word").agg(
        F.count_if(F.col("side") == LEFT).alias("left_n"),
        F.count_if(F.col("side") == RIGHT).alias("right_n"))


def two_feed_window_count_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's count of a word per 5-second window, where both sides have it."""
    c = window_side_counts(feed_lines(spark, folder))
    return c.where((F.col("left_n") > 0) & (F.col("right_n") > 0))


TWO_FEED_WINDOW_COUNT_JOIN_SQL = _TWO_WINDOW_TOKENS_SQL + """
SELECT window_start, word, count(*) FILTER (WHERE side = 1) AS left_n, count(*) FILTER (WHERE side = 2) AS right_n
FROM wt GROUP BY window_start, word HAVING left_n > 0 AND right_n > 0
"""


def latest_pairs(lines: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Pair each side's window count with the other side's latest unconsumed one.

    Per word, the counts (window, side) are ordered by window start, left
    before right.  A count emits exactly when the word's previous count in
    that order came from the other side, and pairs with it.
    """
    return pair_latest_counts(window_side_counts(lines, seconds))


def pair_latest_counts(c: DataFrame) -> DataFrame:
    """``latest_pairs`` over per-window side counts (window_start, word, left_n, right_n)."""
    per_side = c.select("window_start", "word", F.explode(F.array(
        F.struct(F.lit(LEFT).alias("side"), F.col("left_n").alias("n")),
        F.struct(F.lit(RIGHT).alias("side"), F.col("right_n").alias("n")))).alias("c")
    ).select("window_start", "word", "c.side", "c.n").where(F.col("n") > 0)
    s = ordered_scan(
        per_side, ["word"], order=[F.col("window_start"), F.col("side")],
        segments={"_t": time_bucket("window_start", 3600)}, segment_order=[F.col("_t")],
        lag={"_pside": "side", "_pn": "n", "_pstart": "window_start"})
    emit = s.where(F.col("_pside").isNotNull() & (F.col("_pside") != F.col("side")))
    is_left = F.col("side") == LEFT
    return emit.select(
        "word", "side", "window_start",
        F.when(is_left, F.col("n")).otherwise(F.col("_pn")).alias("left_n"),
        F.when(is_left, F.col("_pn")).otherwise(F.col("n")).alias("right_n"),
        F.when(is_left, F.col("window_start")).otherwise(F.col("_pstart")).alias("left_start"),
        F.when(is_left, F.col("_pstart")).otherwise(F.col("window_start")).alias("right_start"))


def two_feed_latest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts of a word paired across sources as the keyed two-stream job does."""
    return latest_pairs(feed_lines(spark, folder))


TWO_FEED_LATEST_PAIR_SQL = _TWO_WINDOW_TOKENS_SQL + """,
c AS (SELECT window_start, word, side, count(*) AS n FROM wt GROUP BY ALL),
l AS (SELECT *, lag(side) OVER w AS ps, lag(n) OVER w AS pn, lag(window_start) OVER w AS pw
      FROM c WINDOW w AS (PARTITION BY word ORDER BY window_start, side))
SELECT word, side, window_start,
  CASE WHEN side = 1 THEN n ELSE pn END AS left_n, CASE WHEN side = 1 THEN pn ELSE n END AS right_n,
  CASE WHEN side = 1 THEN window_start ELSE pw END AS left_start,
  CASE WHEN side = 1 THEN pw ELSE window_start END AS right_start
FROM l WHERE ps IS NOT NULL AND ps <> side
"""
