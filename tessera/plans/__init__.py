"""The named jobs.  Each public job is a function of (spark, folder) that
reads the tables it needs from ``folder`` and returns a DataFrame; the
DataFrame-level logic lives in a separate function so it can be reused on
any input (a stream, a test table, another source)."""
