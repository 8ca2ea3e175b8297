"""Structured Streaming forms of the jobs.

Every stream job reads its input with ``readStream``, keeps its progress
and state in a checkpoint folder, and writes to an output folder:

* row-by-row jobs append through Spark's file sink, which commits each
  micro-batch exactly once;
* aggregating jobs run in update mode and write each micro-batch's changed
  rows as one version folder (``batch_id=N``, overwritten if the batch is
  replayed after a failure); the current result is the latest version of
  every key.  No watermark drops a late row: every row counts however late.

Values that depend on a key's history (a previous window, a running count)
are computed over these maintained tables when read, so they always equal
the definition over everything that has arrived.
"""
