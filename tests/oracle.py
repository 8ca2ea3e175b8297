"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


# DuckDB column types and the Spark types they stand for.
DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp", "BLOB": "binary", "SMALLINT": "smallint", "TINYINT": "tinyint",
}


def duck_types(folder: str, sql: str) -> list[str]:
    con = _connect(folder)
    return [d[1] for d in con.execute(f"DESCRIBE SELECT * FROM ({sql}) AS q").fetchall()]


def spark_types(df) -> list[str]:
    return [f.dataType.simpleString() for f in df.schema.fields]


def same_types(df, folder: str, sql: str) -> list[tuple]:
    """(column, spark type, duckdb type) for every column whose types differ."""
    out = []
    for name, st, dt in zip(df.columns, spark_types(df), duck_types(folder, sql)):
        want = DUCK_TO_SPARK.get(dt)
        if want is None and not (dt.endswith("[]") or dt.startswith(("STRUCT", "MAP"))):
            out.append((name, st, dt))
        elif want is not None and want != st:
            out.append((name, st, dt))
    return out


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = _connect(folder)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, rel: float = 1e-6):
    mismatched = same_types(df, folder, sql)
    assert not mismatched, f"column types differ (name, spark, duckdb): {mismatched}"
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    a = Counter(_norm(r) for r in s_rows)
    b = Counter(_norm(r) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(f"rows differ; spark only: {only_s}; duckdb only: {only_d}")
