"""Load the project's Parquet tables by name.

Each table is one Parquet file or folder ``<folder>/<name>.parquet``.  The
declared schemas below are what the stream readers need (a file stream does
not infer schemas) and document the data model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A stream otherwise passes over new files whose modification time is over a week behind the newest file's.
NEVER_TOO_OLD = "36500d"

# Declared schemas of the record tables (Spark DDL).
SCHEMAS = {
    "transactions": "txn_id bigint, account_id bigint, ts timestamp, amount double, ingest_ts timestamp",
    "feed_lines": "seq bigint, ts timestamp, side int, line string",
    "topic_records": "topic string, partition int, offset bigint, key binary, value binary, "
                     "timestamp timestamp, timestamp_type int",
    "json_lines": "path string, line_no bigint, value string",
    "people": "record_id bigint, name string, id int, email string, "
              "phone array<struct<number:string,type:int>>, age int, "
              "friends array<struct<name:string,age:int>>",
    "payroll": "name string, age int, salary int, email string",
    "person_blobs": "blob_id bigint, payload binary",
    "grades": "seq bigint, student string, course int, grade int",
    "score_lists": "list_id bigint, name string, course string, scores array<int>, expected array<int>, "
                   "dotted string, labels array<string>, weights array<int>",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; zone-less timestamps are read as UTC instants."""
    df = spark.read.parquet(table_path(folder, name))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    return df


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream.

    A folder of Parquet files is a replayable, offset-tracked source: each
    micro-batch picks up files not yet seen, and the checkpoint records which
    files were read, so a restarted query resumes where it stopped.  A file
    counts whatever its modification time, so the record of read files grows
    with the folder; move files that a stream has read out of it to bound both.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        # A single file cannot be a stream source; watch its folder for it.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
