"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads come from the files, so neither a second use nor a lost
    executor computes it again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a Parquet table in the shared checkpoint folder.

    For wide tables that are read several times: every read takes only the
    columns it needs, and the files are compressed.  They stay until the
    checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    with without_old_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with its bigint column ``key`` as a new expression of equal value.

    After an aggregation a table is already partitioned by its key, so a join
    would shuffle only the other side, and adaptive execution can split a hot
    key only when both sides are shuffled for the join.  The new expression
    makes Spark shuffle this (small, one row per key) side as well.
    """
    return df.withColumn(key, F.col(key).bitwiseXOR(F.lit(0).cast("bigint")))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(df: DataFrame, key: str, rows: int, groups: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df``, or of each value of ``groups``; all rows where there are fewer.

    A row is taken by the hash of its ``key``, so the choice is repeatable,
    independent of partitioning, and blind to every other column.  The number
    taken varies around ``rows`` by its square root.
    """
    scale = 1 << 30
    group = F.col(groups) if groups else F.lit(0)
    share = F.lit(0)
    for value, count in df.groupBy(group.alias("value")).count().collect():
        share = F.when(group.eqNullSafe(F.lit(value)), F.lit(min(scale, scale * rows // count + 1))).otherwise(share)
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(scale)) < share)


class WorkFolder:
    """A new folder in the shared checkpoint folder for tables that are only needed until a result is written.

    Used as a context manager, it removes itself, and nothing else, at the end.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.path = f"{checkpoint_root(spark).rstrip('/')}/work-{uuid.uuid4().hex}"

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *error: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """``df`` computed once and kept as a Parquet table."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        with without_old_shuffles(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def sorted_table(self, df: DataFrame, buckets: int, key: str, place: str) -> DataFrame:
        """``df`` kept in buckets of ``key``, each sorted by ``key`` and ``place``, so that joins by both need no shuffle."""
        name = f"sorted_{uuid.uuid4().hex}"
        with without_old_shuffles(self.spark):
            df.write.bucketBy(buckets, key).sortBy(key, place).option("path", f"{self.path}/{name}").option(
                "parquet.dictionary.page.size", 8 << 20).saveAsTable(name)
        found = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # only the name goes; the files are outside the warehouse
        return found


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """SQL settings (with ``__`` for each dot) that hold inside the block."""
    before = {key.replace("__", "."): None for key in values}
    for key, value in zip(before, values.values()):
        before[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def without_old_shuffles(spark: SparkSession):
    """Inside the block, shuffle files go when the action that made them ends: nothing reads them once a table is written."""
    return settings(spark, spark__sql__classic__shuffleDependency__fileCleanup__enabled="true")
