"""Phrases whose words keep company: set-oriented mining with sorted relations of word occurrences.

An occurrence relation holds where each frequent phrase of k words ends.
It is kept sorted by piece of text and place, so a merge join with the
relation of single words at the next place gives all phrases of k + 1 words.
Grouping counts them, and only occurrences of frequent ones are extended.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import WorkFolder, settings, written
from tessera.operators.broadcast import join_small

# Marks and line ends that no phrase crosses.
_ENDS, _SPACES = r"[.,;:!?\n\x0B\f\r]", " \t"
# Tables of frequent phrases (three numbers a row) and words (two) are broadcast up to so many rows.
_SMALL_PHRASES, _SMALL_WORDS = 1_000_000, 2_000_000
# Most occurrences in a bucket of a relation.
_BUCKET_ROWS = 5_000_000
# Relations are joined where they lie: buckets of pieces are enough to join by piece and place, and they are sorted.
_IN_PLACE = {"spark__sql__requireAllClusterKeysForCoPartition": "false",
             "spark__sql__sources__bucketing__autoBucketedScan__enabled": "false",
             "spark__sql__legacy__bucketedTableScan__outputOrdering": "true"}
# Scores are whole numbers; a phrase whose parts never part has half of this.
SCALE = 2_000_000


def _exact(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def _pieces(docs: DataFrame, text: str, group: str, other: str) -> DataFrame:
    """``lang, piece, copies`` for each different piece of text, so that what many documents share is mined once."""
    pieces = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(other)).alias("lang"),
                         F.explode(F.split(F.col(text), _ENDS)).alias("piece"))
    # Texts of A-Z alone are lowered in a far quicker way.
    lower = F.when(F.length("piece") == F.octet_length("piece"), F.lower("piece")).otherwise(
        F.translate("piece", string.ascii_uppercase, string.ascii_lowercase))
    return pieces.withColumn("piece", F.btrim(lower, F.lit(_SPACES))).filter("piece <> ''").groupBy("lang", "piece").agg(
        F.count("*").alias("copies"))


def _words() -> Column:
    return F.split("piece", f"[{_SPACES}]+")


def _counted_words(pieces: DataFrame, work: WorkFolder) -> DataFrame:
    """``lang, word, count, code`` for each different word; ``code`` is a hash that no other word has."""
    counted = work.table(pieces.select("lang", "copies", F.explode(_words()).alias("word")).groupBy("lang", "word").agg(
        F.sum("copies").alias("count")))
    seed = 0
    while counted.groupBy(F.xxhash64(F.lit(seed), "lang", "word").alias("code")).count().filter("count > 1").limit(1).count():
        seed += 1
    return counted.withColumn("code", F.xxhash64(F.lit(seed), "lang", "word")).withColumn("seed", F.lit(seed))


def _frequent(counted: DataFrame, least: int, work: WorkFolder) -> DataFrame:
    """The frequent groups, each with a number of its own."""
    return work.table(counted.filter(F.col("count") >= least).withColumn("id", F.monotonically_increasing_id()))


def frequent_phrases(docs: DataFrame, work: WorkFolder, text: str = "text", group: str = "lang", longest: int = 4,
                     least: int = 30, other: str = "und") -> tuple[DataFrame, DataFrame]:
    """``lang, words, count`` for every phrase of up to ``longest`` words that occurs ``least`` times in its group,
    and ``lang, n`` with all word occurrences of each group.

    Both are kept in ``work``.  All occurrences count, also overlapping ones, within a piece of text.
    """
    spark = docs.sparkSession
    pieces = work.table(_pieces(docs, text, group, other))
    words = _counted_words(pieces, work)
    totals = work.table(words.groupBy("lang").agg(F.sum("count").alias("n"), F.first("seed").alias("seed")))
    total, seed = totals.agg(F.sum("n"), F.first("seed")).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (total or 0) // _BUCKET_ROWS + 1)

    frequent = work.table(words.filter(F.col("count") >= least))
    occurrences = pieces.filter(F.col("piece").rlike(f"[{_SPACES}]")).withColumn(
        "piece_id", F.monotonically_increasing_id()).repartition(buckets, "piece_id").sortWithinPartitions("piece_id").select(
        "piece_id", "lang", "copies", F.posexplode(_words()).alias("place", "word")).select(
        "piece_id", "place", F.xxhash64(F.lit(seed or 0), "lang", "word").alias("code"), "copies")
    if frequent.count() <= _SMALL_WORDS:
        # Small numbers take less room than hashes, and rare words need not be kept.
        frequent = work.table(frequent.repartition(1).sortWithinPartitions(F.desc("count")).withColumn(
            "id", F.monotonically_increasing_id()))
        occurrences = occurrences.join(F.broadcast(frequent.select("code", "id")), "code")
    else:
        frequent, occurrences = (df.withColumn("id", F.col("code")) for df in (frequent, occurrences))
    items = work.sorted_table(occurrences.select("piece_id", "place", "id", "copies"), buckets, "piece_id", "place")
    following = items.select("piece_id", F.col("place").alias("next"), F.col("id").alias("item"))
    ended = items.select("piece_id", (F.col("place") + 1).alias("next"), "id", "copies")
    texts = found = frequent.select("lang", F.array("word").alias("words"), "count", "id")
    item = frequent.select(F.col("id").alias("item"), "word")
    for size in range(2, longest + 1):
        with settings(spark, **_IN_PLACE):
            longer = ended.withColumnRenamed("id", "prefix").join(following, ["piece_id", "next"]).select(
                "piece_id", (F.col("next") + 1).alias("next"), "prefix", "item", "copies")
            if size < longest:
                longer = work.sorted_table(longer, buckets, "piece_id", "next")
            groups = _frequent(longer.groupBy("prefix", "item").agg(F.sum("copies").alias("count")), least, work)
            ended = join_small(longer, groups.select("prefix", "item", "id"), ["prefix", "item"],
                               row_limit=_SMALL_PHRASES).select("piece_id", "next", "id", "copies")
        found = work.table(groups.join(found.select(F.col("id").alias("prefix"), "lang", "words"), "prefix").join(
            item, "item").select("lang", F.concat("words", F.array("word")).alias("words"), "count", "id"))
        texts = texts.union(found)
    return texts.drop("id"), totals.drop("seed")


def _parts(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _scored(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` for each phrase of several words, by its weakest cut."""
    words = F.col("words")
    known = phrases.select("lang", F.array_join("words", " ").alias("part"), "count")
    side = lambda name, count: known.select("lang", F.col("part").alias(name), F.col("count").alias(count))
    cuts = phrases.filter(F.size("words") > 1).select(
        "lang", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", _parts(words, 1, F.size("words")).alias("phrase"), "a", "cut",
                       _parts(words, 1, F.col("cut")).alias("first"),
                       _parts(words, F.col("cut") + 1, F.size("words")).alias("rest"))
    both = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
    # Whole numbers throughout: the quotient of two decimals without their remainder.
    top, bottom = _exact("a") * F.lit(SCALE).cast("decimal(7,0)"), _exact("l") + _exact("r")
    score = ((top - top % bottom) / bottom).cast("bigint")
    return both.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _covers(phrases: DataFrame, longest: int) -> DataFrame:
    """``lang, phrase, longer``: for each phrase inside longer ones, the count of the most frequent of them."""
    size, words = F.size("words"), F.col("words")
    inside = [F.when((size > length) & (size >= start + length - 1), _parts(words, start, length))
              for length in range(2, longest) for start in range(1, longest - length + 2)]
    return phrases.filter(size > 2).select("lang", "count", F.explode(F.array_compact(F.array(*inside))).alias(
        "phrase")).groupBy("lang", "phrase").agg(F.max("count").alias("longer"))


def mine_collocations(docs: DataFrame, text: str = "text", group: str = "lang", longest: int = 4, least: int = 30,
                      covered: int = 80, best: int = 2000, other: str = "und") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` for the ``best`` phrases of two to ``longest`` words of each group.

    Texts are cut at ``.,;:!?`` and line ends, and words at blanks; A-Z are
    lower-cased.  A phrase that occurs ``a`` times, at least ``least``, is cut
    in two where its parts, occurring ``l`` and ``r`` times, depend on each
    other least; its score is 2,000,000 a / (l + r), rounded down.  A phrase is
    left out if a longer frequent phrase that holds it occurs at least
    ``covered`` percent as often.  Ties in score go to the more frequent phrase, then to the first in byte order.

    A null text is empty; documents without a group are the group ``other``,
    together with those whose group has that name.  Repeated rows count each
    time, and no rows give no rows.  ``longest`` must be at least 3.
    """
    with WorkFolder(docs.sparkSession) as work:
        phrases, totals = frequent_phrases(docs, work, text, group, longest, least, other)
        kept = _scored(phrases).join(_covers(phrases, longest), ["lang", "phrase"], "left").filter(
            F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * covered))
        # The best of each slice first, so that no task sorts all phrases of a group.
        order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
        slices = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        leading = kept.withColumn("slice", slices).withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).filter(F.col("rank") <= best)
        ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast(
            "bigint")).filter(F.col("rank") <= best)
        return written(ranked.join(F.broadcast(totals) if totals.count() < 10_000 else totals, "lang").select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score"))
