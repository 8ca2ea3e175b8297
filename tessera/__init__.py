"""tessera: relational, nested-record, text and stream analytics on PySpark.

Every job is a plain function over DataFrames (or a Structured Streaming
query built from the same functions), so Catalyst plans it, Tungsten runs
it, and the work spreads over the cluster's executors.

Sub-packages:
    sources    table loaders, record codecs (Avro, Protobuf), topic records
    functions  Column -> Column helpers (text, JSON, grading, arrays)
    operators  DataFrame -> DataFrame building blocks (joins, ordered scans,
               batching, user aggregates, splitting, sampling)
    plans      the named jobs, each a function of (spark, folder)
    streaming  stream forms of the jobs, checkpointed and restartable
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
