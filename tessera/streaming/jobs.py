"""Stream jobs over feed lines, transactions and topic records.

Each job has three parts: ``start_*`` builds and starts the streaming query
from input streams, ``*_view`` reads its current result from the output,
and ``*_stream`` runs the job over a table folder until everything
available has been read (or, with a processing-time trigger, keeps running)
and returns the view.  Re-running with the same paths resumes from the
checkpoint: nothing is read twice and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import window_start
from tessera.plans import feed as FD
from tessera.plans import transactions as TX
from tessera.sources.tables import read_table_stream
from tessera.sources.topics import decode_records, to_topic_records
from tessera.streaming.running import count_tokens, counted_tokens
from tessera.streaming.runner import StreamPaths, finish, read_appended, start_append, start_batches, start_result
from tessera.streaming.slices import SliceLog
from tessera.streaming.window_join import WindowJoin


def feed_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return read_table_stream(spark, folder, "feed_lines", max_files)


def side_streams(spark: SparkSession, folder: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The two sources, each read as its own stream with its own offsets."""
    left = feed_stream(spark, folder, max_files).where(F.col("side") == FD.LEFT)
    right = feed_stream(spark, folder, max_files).where(F.col("side") == FD.RIGHT)
    return left, right


def _run(spark: SparkSession, name: str, start: Callable[[StreamPaths], object],
         view: Callable[[StreamPaths], DataFrame], paths: StreamPaths | None) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, name)
    finish(start(paths))
    return view(paths)


# ------------------------------------------------------------ line jobs

LINE_LENGTHS_DDL = "seq bigint, line string, length int"


def start_line_lengths(lines: DataFrame, paths: StreamPaths, trigger=None):
    kept = FD.once_per_seq(lines.where(F.col("line").isNotNull()))
    return start_append(kept.select("seq", "line", F.length("line").alias("length")), paths, trigger)


def line_lengths_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Each distinct line with its length, computed record by record on the stream."""
    return _run(spark, "line_lengths",
                lambda p: start_line_lengths(feed_stream(spark, folder, max_files), p, trigger),
                lambda p: read_appended(spark, p.output, LINE_LENGTHS_DDL), paths)


UNION_DDL = "seq bigint, ts timestamp, side int, line string"


def start_feed_union(left: DataFrame, right: DataFrame, paths: StreamPaths, trigger=None):
    merged = FD.once_per_seq(left.unionByName(right)).select("seq", "ts", "side", "line")
    return start_append(merged, paths, trigger)


def feed_union_all_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """The two sources merged into one stream, one row per seq."""
    return _run(spark, "feed_union",
                lambda p: start_feed_union(*side_streams(spark, folder, max_files), p, trigger),
                lambda p: read_appended(spark, p.output, UNION_DDL), paths)


# --------------------------------------------------------- window counts


def word_counts_log(paths: StreamPaths) -> SliceLog:
    return SliceLog(paths.output, ["window_start", "word"], "window_start", "window_start timestamp, word string, n bigint")


def start_word_window_counts(lines: DataFrame, paths: StreamPaths, trigger=None, seconds=FD.WINDOW_SECONDS):
    counts = FD.token_rows(FD.once_per_seq(lines)).groupBy(
        window_start("ts", seconds).alias("window_start"), "word").agg(F.count(F.lit(1)).alias("n"))
    return start_result(counts, word_counts_log(paths), paths, trigger)


def word_counts_view(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return word_counts_log(paths).read(spark)


def _word_counts(spark, folder, paths, trigger, max_files, derive):
    return _run(spark, "word_window_counts",
                lambda p: start_word_window_counts(feed_stream(spark, folder, max_files), p, trigger),
                lambda p: derive(word_counts_view(spark, p)), paths)


def word_window_count_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Tokens per word and 5-second window, maintained by a stream."""
    return _word_counts(spark, folder, paths, trigger, max_files, lambda c: c)


def word_window_previous_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Window counts from the stream next to each word's previous non-empty window."""
    return _word_counts(spark, folder, paths, trigger, max_files, FD.previous_window_counts)


def word_window_average_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Window counts from the stream next to the mean of each word's earlier windows."""
    return _word_counts(spark, folder, paths, trigger, max_files, FD.earlier_window_means)


def word_window_share_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Window counts from the stream with each word's share of its window."""
    return _word_counts(spark, folder, paths, trigger, max_files, FD.window_shares)



def side_counts_log(paths: StreamPaths) -> SliceLog:
    return SliceLog(paths.output, ["window_start", "word"], "window_start",
                    "window_start timestamp, word string, left_n bigint, right_n bigint")


def start_window_side_counts(left: DataFrame, right: DataFrame, paths: StreamPaths, trigger=None,
                             seconds=FD.WINDOW_SECONDS):
    toks = FD.token_rows(FD.once_per_seq(left.unionByName(right)))
    counts = toks.groupBy(window_start("ts", seconds).alias("window_start"), "word").agg(
        F.count_if(F.col("side") == FD.LEFT).alias("left_n"), F.count_if(F.col("side") == FD.RIGHT).alias("right_n"))
    return start_result(counts, side_counts_log(paths), paths, trigger)


def _side_counts(spark, folder, paths, trigger, max_files, derive):
    return _run(spark, "window_side_counts",
                lambda p: start_window_side_counts(*side_streams(spark, folder, max_files), p, trigger),
                lambda p: derive(side_counts_log(p).read(spark)), paths)


def two_feed_window_count_join_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Both sides' window counts of a word, where both have it, maintained by a stream."""
    return _side_counts(spark, folder, paths, trigger, max_files,
                        lambda c: c.where((F.col("left_n") > 0) & (F.col("right_n") > 0)))


def two_feed_latest_pair_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Window counts from the stream paired with the other side's latest unconsumed count."""
    return _side_counts(spark, folder, paths, trigger, max_files, FD.pair_latest_counts)



def line_lists_log(paths: StreamPaths) -> SliceLog:
    return SliceLog(paths.output, ["window_start"], "window_start",
                    "window_start timestamp, lines array<struct<ts:timestamp,seq:bigint,line:string>>, total_length bigint")


def start_window_lines(lines: DataFrame, paths: StreamPaths, seconds: int, trigger=None):
    return start_result(FD.window_line_lists(lines, seconds), line_lists_log(paths), paths, trigger)


def line_window_concat_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Per 5-second window, its lines joined in arrival order, maintained by a stream."""
    return _run(spark, "line_window_concat",
                lambda p: start_window_lines(feed_stream(spark, folder, max_files), p, FD.WINDOW_SECONDS, trigger),
                lambda p: FD.joined_window_lines(line_lists_log(p).read(spark)), paths)


def two_feed_window_concat_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Both sources merged on the stream; lines joined per 10-second window."""
    def start(p):
        left, right = side_streams(spark, folder, max_files)
        return start_window_lines(left.unionByName(right), p, FD.UNION_WINDOW_SECONDS, trigger)
    return _run(spark, "two_feed_window_concat", start,
                lambda p: FD.joined_window_lines(line_lists_log(p).read(spark)), paths)


# -------------------------------------------------------- running counts

def word_running_count_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Running word counts, kept up to date slice by slice as lines arrive."""
    counts = {"n": F.lit(1)}
    return _run(spark, "running_counts",
                lambda p: start_batches(feed_stream(spark, folder, max_files), p, count_tokens(p.output, counts), trigger),
                lambda p: counted_tokens(spark, p.output, counts).select("seq", "pos", "word", "n"), paths)


def two_feed_running_counts_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Running word counts of each side, kept up to date slice by slice as the two sources arrive."""
    counts = {"left_n": (F.col("side") == FD.LEFT).cast("int"), "right_n": (F.col("side") == FD.RIGHT).cast("int")}

    def start(p):
        left, right = side_streams(spark, folder, max_files)
        return start_batches(left.unionByName(right), p, count_tokens(p.output, counts), trigger)
    return _run(spark, "side_running_counts", start,
                lambda p: counted_tokens(spark, p.output, counts).select("seq", "pos", "word", "side", "left_n", "right_n"),
                paths)


def two_feed_window_join_stream(spark, folder, paths=None, trigger=None, max_files=None,
                                seconds=FD.WINDOW_SECONDS) -> DataFrame:
    """Every left token paired with every right token of its word and window, as the two sources arrive."""
    def start(p):
        left, right = side_streams(spark, folder, max_files)
        return start_batches(left.unionByName(right), p, WindowJoin(p.output, seconds), trigger)
    return _run(spark, "window_join", start, lambda p: WindowJoin(p.output, seconds).pairs.read(spark), paths)


# ---------------------------------------------------------- transactions

TXN_DDL = "txn_id bigint, account_id bigint, ts timestamp, amount double, ingest_ts timestamp"


def txn_stream(spark, folder, max_files=None) -> DataFrame:
    return read_table_stream(spark, folder, "transactions", max_files)


def dedupe_transactions_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Each transaction written once to the output table, however often it is redelivered."""
    return _run(spark, "dedupe_transactions",
                lambda p: start_append(TX.once_per_txn(txn_stream(spark, folder, max_files)).select(*TX.COLUMNS),
                                       p, trigger),
                lambda p: read_appended(spark, p.output, TXN_DDL), paths)



def account_totals_log(paths: StreamPaths) -> SliceLog:
    return SliceLog(paths.output, ["account_id", "window_start"], "window_start",
                    "account_id bigint, window_start timestamp, n bigint, n_amount bigint, total double", seconds=86_400)


def account_window_totals_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Hourly per-account totals maintained by a stream."""
    return _run(spark, "account_window_totals",
                lambda p: start_result(TX.window_totals(TX.once_per_txn(txn_stream(spark, folder, max_files))),
                                       account_totals_log(p), p, trigger),
                lambda p: account_totals_log(p).read(spark), paths)


# ---------------------------------------------------------- topic records

RECORDS_DDL = ("topic string, partition int, offset bigint, key_text string, value_text string, "
               "value_ok boolean, timestamp timestamp")


def topic_consume_strings_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Topic records decoded as text by a stream that resumes at the first unread record."""
    return _run(spark, "topic_consume",
                lambda p: start_append(decode_records(read_table_stream(spark, folder, "topic_records", max_files)),
                                       p, trigger),
                lambda p: read_appended(spark, p.output, RECORDS_DDL), paths)


TOPIC_DDL = "key string, value string"


def start_publish_lines(lines: DataFrame, paths: StreamPaths, trigger=None):
    """Publish each line as a (key = seq as text, value = line) record.

    The records go to the output folder; ``tessera.sources.topics.
    write_topic_stream`` sends the same projection to a live topic.
    """
    return start_append(to_topic_records(lines, F.col("seq"), F.col("line")), paths, trigger)


def feed_lines_to_topic_stream(spark, folder, paths=None, trigger=None, max_files=None) -> DataFrame:
    """Feed lines published as keyed records; the distinct records that arrived."""
    return _run(spark, "feed_topic",
                lambda p: start_publish_lines(feed_stream(spark, folder, max_files), p, trigger),
                lambda p: read_appended(spark, p.output, TOPIC_DDL).distinct(), paths)


FEED_LINES_TO_TOPIC_SQL = "SELECT DISTINCT CAST(seq AS VARCHAR) AS key, line AS value FROM feed_lines"
