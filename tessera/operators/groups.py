"""A caller's function over all rows of each key, in order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_RECORDS_AT_ONCE = 10_000


def map_ordered_groups(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                       function: Callable[[Iterable[tuple]], tuple], schema: str) -> DataFrame:
    """One record for each value of ``key``: the value, and what ``function`` returns for its rows.

    ``function`` gets an iterator over the rows' ``columns``, sorted by
    ``order``, and returns a tuple that fits ``schema``.  Rows with a NULL key
    are one group.  Spark sorts the rows, on disk where needed, and they are
    handed on as they are read, so a key of any size takes little memory; it
    takes one task, as the function must see all its rows.
    """
    out = T.StructType([df.schema[key], *T.StructType.fromDDL(schema).fields])
    arrow = to_arrow_schema(out)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        records = ((value, *function(row[1:] for row in group)) for value, group in groupby(rows, lambda row: row[0]))
        while part := list(islice(records, _RECORDS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*part), arrow)], schema=arrow)

    return df.repartition(key).sortWithinPartitions(key, *order).select(key, *columns).mapInArrow(apply, out)
