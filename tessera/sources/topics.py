"""Topic records: reading, decoding and publishing.

The same projections serve a live topic (Spark's ``kafka`` source and sink,
when its package is on the classpath) and any table of records with the
topic-record columns (topic, partition, offset, key, value, timestamp,
timestamp_type), such as an export of a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table, read_table_stream


def kafka_options(bootstrap_servers: str, topics: str, starting_offsets: str = "earliest",
                  **extra: str) -> dict[str, str]:
    """Options that subscribe to ``topics`` (comma-separated) from ``starting_offsets``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topics,
            "startingOffsets": starting_offsets, **extra}


def read_topic(spark: SparkSession, bootstrap_servers: str, topics: str, stream: bool = False,
               starting_offsets: str = "earliest") -> DataFrame:
    """Records of a live topic, in the topic-record column names used here.

    A stream resumes from its checkpoint's offsets after a restart; the
    starting offsets apply only to its first run.
    """
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(**kafka_options(bootstrap_servers, topics, starting_offsets)).load()
    return df.withColumnRenamed("timestampType", "timestamp_type")


def read_records(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The ``topic_records`` table (or its folder as a file stream)."""
    return read_table_stream(spark, folder, "topic_records") if stream else read_table(spark, folder, "topic_records")


def utf8_text(b: str | Column) -> Column:
    """Bytes decoded as UTF-8; NULL for NULL or for bytes that are not valid UTF-8."""
    c = F.col(b) if isinstance(b, str) else b
    return F.try_validate_utf8(c.cast("string"))


def decode_records(records: DataFrame) -> DataFrame:
    """Keys and values as text, with a flag for values that are not UTF-8."""
    value = F.col("value")
    return records.select(
        "topic", "partition", "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
        (value.isNull() | F.is_valid_utf8(value.cast("string"))).alias("value_ok"),
        "timestamp")


def to_topic_records(df: DataFrame, key: Column | None, value: Column) -> DataFrame:
    """Project rows to the (key, value) text pair a topic sink takes."""
    k = key.cast("string") if key is not None else F.lit(None).cast("string")
    return df.select(k.alias("key"), value.cast("string").alias("value"))


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) rows to a live topic; each row is one record."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def write_topic_stream(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish a stream of (key, value) rows at least once; restartable from ``checkpoint``."""
    return (records.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
