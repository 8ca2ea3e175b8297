"""Read text files as numbered lines, with large files split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.broadcast import join_small


def read_text_lines(spark: SparkSession, path: str, strip_folder: bool = True) -> DataFrame:
    """One row per line of each file: path (file name), line_no (from 1), value.

    Lines keep quotes and backslashes untouched.  Files are read in splits,
    so a large file spreads over many tasks: within a split, lines are
    numbered in read order; one row per (file, split) with its line count
    gives each split the number of lines before it in its file.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("_file"), F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_read"), "value")
    local = lines.withColumn("_i", F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_read")))
    counts = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = join_small(local, offsets, ["_file", "_block"], "inner")
    name = F.regexp_extract("_file", r"([^/]*)$", 1) if strip_folder else F.col("_file")
    return numbered.select(name.alias("path"), (F.col("_off") + F.col("_i")).cast("long").alias("line_no"), "value")


def read_landed_text(spark: SparkSession, folder: str) -> DataFrame:
    """``path, value`` for every line of the text files below a landing folder.

    ``path`` is the file's name.  Where each source has a folder ``path=NAME``
    with any number of files, as Spark writes them, it is that name.
    """
    if "path" in spark.read.text(folder).columns:
        return spark.read.schema("value string, path string").text(folder).select("path", "value")
    return spark.read.text(folder).select(F.col("_metadata.file_name").alias("path"), "value")
