"""Exact duplicates by progressive refinement."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import fresh_key, saved

# Characters of a text that the second refinement hashes.
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case, other letters unchanged, and null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """One bigint ``key`` for each combination of ``keys`` that several rows have."""
    return fresh_key(rows.groupBy(F.xxhash64(*keys).alias("key")).count().filter("count > 1").select("key"), "key")


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    """Whether two rows have the same id (or none), length and hashed beginning."""
    return (left["doc_id"].eqNullSafe(right["doc_id"]) & (left["size"] == right["size"])
            & (left["prefix"] == right["prefix"]))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs``.

    Texts are equal when they are identical after A-Z are lower-cased; of
    equal texts the row with the largest ``doc_id`` stays (``keep_id``).

    Rows are refined step by step: a text whose length, and then whose length
    and hashed beginning, no other row has is unique, and only what survives
    both steps is hashed in full (SHA-256).  The first step moves lengths and
    hashes, not texts; the last reads whole texts but only for survivors.
    ``digest`` is null for texts found unique before; with ``digests`` they
    are hashed as well.

    A null text counts as empty, so null and empty texts are one group.  Ids
    may repeat or be null: every row comes back once, exactly one row of equal
    texts is ``kept`` (any of those that share the largest id), and a row
    without an id stays only if no equal text has one.  Other columns are not
    read; no rows give no rows.
    """
    source = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        F.octet_length(F.coalesce(F.col(text), F.lit(""))).alias("size"),
        F.xxhash64(normalised(F.substring(F.col(text), 1, PREFIX_CHARS))).alias("prefix"))
    digest = F.sha2(normalised(F.col("text")), 256).alias("digest")
    sized = saved(source.select("doc_id", "size", "prefix"))
    by_size = sized.withColumn("key", F.xxhash64("size")).join(_shared(sized, "size"), "key", "left_semi")
    by_prefix = by_size.withColumn("key", F.xxhash64("size", "prefix")).join(
        _shared(by_size, "size", "prefix"), "key", "left_semi")
    survivors = saved(by_prefix.select("doc_id", "size", "prefix").distinct())
    # Numbered as they are saved, so that one of several rows with the same id can stay.
    hashed = saved(source.join(survivors, _same_row(source, survivors), "left_semi").select(
        "doc_id", digest, F.monotonically_increasing_id().alias("row")))
    groups = hashed.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    # A new expression of equal value: see frames.fresh_key.
    groups = groups.filter("group_size > 1").withColumn("digest", F.concat("digest", F.lit("")))
    compared = hashed.join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"), "digest")
    rest = sized.join(survivors, _same_row(sized, survivors), "left_anti")
    if digests:
        every = source.select("doc_id", "size", "prefix", digest)
        rest = rest.join(every, _same_row(rest, every)).select(rest["doc_id"], "digest")
    else:
        rest = rest.select("doc_id", F.lit(None).cast("string").alias("digest"))
    return compared.union(rest.select("doc_id", "doc_id", F.lit(1).cast("bigint"), F.lit(True), "digest"))
