"""Removal of lines that other documents, or the same one, already have in nearly the same words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import line_words
from tessera.llm.components import connected_components
from tessera.llm.frames import WorkFolder, bounded_sample, fresh_key, settings, without_old_shuffles, written

# White space within a line, and letters of scripts that put no spaces between words.
_SPACE = r"[\p{IsWhite_Space}&&[^ \n]]"
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# Whatever holds one of these has a character outside such ranges, which is far quicker to see.
_ODD = r"[^\x00-\x7E\u00A1-\u0DFF]"
# Common words and pairs of words are learned from about so many lines, and so many of them are kept.
_SAMPLE_LINES, _COMMON = 40_000, 200_000
# Keys, and pairs with their letters, are shuffled in so many equal shares, one after the other, so that only one takes disk at a time.
_SHARES = 2
# A bucket of keys, which a task holds whole, for about so many different lines.
_BUCKET_LINES = 20_000


def _doc_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def _lines(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """A row for each line with words, as ``line_words.read_lines`` gives them.

    Words are in lower case and parted by white space; each letter of a script
    that puts no spaces between words is a word of its own.
    """
    # Most texts need no pattern: only one with more bytes than characters can hold what they look for.
    parted = F.when((F.octet_length(text) > F.length(text)) & F.col(text).rlike(_ODD), F.regexp_replace(F.regexp_replace(
        text, _SPACE, " "), _UNSPACED, " $0 ")).otherwise(F.col(text))
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.filter(F.col(text).isNotNull()).select(
        _doc_key(doc_id, text).alias("doc_key"), F.col(doc_id).alias("doc_id"),
        F.concat(F.lower(parted), F.lit("\n")).cast("binary").alias("text")).mapInArrow(
        line_words.read_lines(min_words), f"doc_key bigint, doc_id {kind}, pos int, line bigint, size int, "
        "low bigint, high bigint, letters string, " + ", ".join(f"{name} bigint" for name in line_words.COUNTERS))


def _links(nodes: DataFrame, similarity: float, work: WorkFolder) -> DataFrame:
    """``(src, dst)`` links that connect all lines of the given edit similarity.

    Lines that share a key are compared with each other.  Where many share
    one, they are first compared with one of them, and then only those that are
    not yet connected with each other, so that many copies of one line cost no more than their number.
    """
    lines = nodes.filter("letters <> ''").select("line", "size", "low", "high", F.col("letters").cast("binary").alias("letters"))
    common = bounded_sample(lines, "line", _SAMPLE_LINES).select("letters").mapInArrow(
        line_words.unit_cells, "cell int").groupBy("cell").count().filter("count > 1").orderBy(
        F.desc("count"), "cell").limit(_COMMON).toPandas()
    cells, counts = common["cell"].to_numpy(), common["count"].to_numpy()
    found, buckets = None, nodes.count() // _BUCKET_LINES + 16
    for share in range(_SHARES):
        keyed = lines.mapInArrow(line_words.line_keys(similarity, cells, counts, share, _SHARES, buckets),
                                 "bucket int, lines binary")
        part = work.table(keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            line_words.first_pairs(similarity), "src bigint, dst bigint, key bigint, size int, low bigint, high bigint"))
        found = part if found is None else found.union(part)
    near = _verified(found.filter("key is null").select("src", "dst"), nodes, similarity, work)
    parts = fresh_key(connected_components(near), "node")
    members = found.filter("key is not null").select("key", F.col("src").alias("line"), "size", "low", "high")
    # Lines without counters have 0, as a null would turn the column into floating-point numbers.
    counts = nodes.select("line", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in line_words.COUNTERS])
    rest = work.table(members.join(parts, members.line == parts.node, "left").join(counts, "line").select(
        "key", "line", "size", "low", "high", F.coalesce("component", "line").alias("part"), *line_words.COUNTERS).repartition(
        "key").sortWithinPartitions("key").mapInArrow(line_words.pairs_between_parts(similarity), "src bigint, dst bigint"))
    return near.union(_verified(rest, nodes, similarity, work))


def _may_be_near(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """``src, dst, most``: the different pairs whose counts of words allow so few edits, with the most edits allowed.

    Long lines are told apart by far fewer bytes than their letters have.
    """
    own = lambda name: nodes.select(F.col("line").alias(name), *[
        F.col(column).alias(f"{name}_{column}") for column in ("size", *line_words.COUNTERS)])
    most = F.floor((1 - similarity) * F.greatest("src_size", "dst_size") + 1e-9).cast("int")
    changed = reduce(Column.__add__, [F.bit_count(F.col(f"src_{column}").bitwiseXOR(F.col(f"dst_{column}")))
                                      for column in line_words.COUNTERS])
    more = F.abs(F.col("src_size") - F.col("dst_size"))
    return pairs.distinct().join(own("src"), "src").join(own("dst"), "dst").withColumn("most", most).filter(
        F.coalesce(changed + more <= 2 * F.col("most"), F.lit(True))).select("src", "dst", "most")


def _verified(pairs: DataFrame, nodes: DataFrame, similarity: float, work: WorkFolder) -> DataFrame:
    """The pairs whose word edit distance is at most ``1 - similarity`` of the longer line's words.

    Lines are compared by their letters: two different words share one once in 1,048,576 times.
    """
    pairs = work.table(_may_be_near(pairs, nodes, similarity))
    own = lambda name: nodes.select(F.col("line").alias(name), F.col("letters").alias(f"{name}_letters"))
    shares = [work.table(pairs.filter(F.pmod("dst", F.lit(_SHARES)) == share).join(own("src"), "src").join(
        own("dst"), "dst").filter("levenshtein(src_letters, dst_letters, most) >= 0").select(
        "src", "dst")) for share in range(_SHARES)]
    return reduce(DataFrame.union, shares)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 5,
                   similarity: float = 0.8) -> DataFrame:
    """``doc_key, positions``: for each document, the lines (from 0) that repeat an earlier one."""
    spark = docs.sparkSession
    with WorkFolder(spark) as work, without_old_shuffles(spark), settings(spark, spark__sql__parquet__compression__codec="zstd"):
        place = F.struct("doc_id", "pos", "doc_key")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with WorkFolder(spark) as first:
            lines = first.table(_lines(docs, doc_id, text, min_words))
            # Kept by line, so that joins by line shuffle only their other side.
            nodes = work.sorted_table(lines.repartition(buckets, "line").groupBy("line").agg(
                F.min(place).alias("first"), F.count("*").alias("lines"), *[
                    F.first(name).alias(name) for name in ("size", "low", "high", "letters", *line_words.COUNTERS)]), buckets, "line", "size")
            marked = work.table(lines.select("line", "doc_id", "pos", "doc_key"))
        groups = fresh_key(connected_components(_links(nodes, similarity, work)), "node")
        # A line that occurs once and is linked to no other repeats nothing.
        alike = work.table(nodes.join(groups, nodes.line == groups.node, "left").filter(
            "lines > 1 or component is not null").select("line", "first", F.coalesce("component", "line").alias("group")))
        firsts = fresh_key(alike.groupBy("group").agg(F.min("first").alias("stays")), "group")
        repeated = fresh_key(alike.select("line", "group").join(firsts, "group").select("line", "stays"), "line")
        return written(marked.join(repeated, "line").filter(
            ~place.eqNullSafe(F.col("stays"))).groupBy("doc_key").agg(F.collect_set("pos").alias("positions")))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 5,
                        similarity: float = 0.8) -> DataFrame:
    """``docs`` with every line removed from its text that repeats an earlier line.

    Lines are compared by their words in lower case.  Lines whose edit
    similarity, in words, is at least ``similarity`` are linked, all of them,
    and of each connected group the first line stays, in order of ``doc_id`` and
    place in the text.  Lines of fewer than ``min_words`` words repeat only equal
    ones, and blank lines always stay.  Where a script puts no spaces between
    words, each of its letters counts as a word.

    All columns and rows are kept.  A null text stays null; a text that loses
    all its lines is empty.  Rows with equal ``doc_id`` and text count as one
    document and all keep what it keeps; a null ``doc_id`` comes first.
    """
    found = fresh_key(repeated_lines(docs, doc_id, text, min_words, similarity), "doc_key")
    # The row rides along as one column, so that no name of ours can clash with its own.
    rows = docs.select(_doc_key(doc_id, text).alias("doc_key"), F.struct("*").alias("row"))
    whole = F.col("row")[text]
    parts = F.when(F.col("positions").isNotNull(), F.split(whole, "\n"))
    left = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("positions")))
    kept = F.when(F.col("positions").isNull(), whole).otherwise(
        F.array_join(F.transform(left, lambda k: F.get(F.col("parts"), k)), "\n"))
    return rows.join(found, "doc_key", "left").withColumn("parts", parts).select(
        F.col("row").withField(f"`{text}`", kept).alias("row")).select("row.*")
