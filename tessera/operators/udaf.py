"""User-defined mergeable aggregates, for DataFrames and for SQL.

A ``MergeableAggregate`` is written as four plain Python functions: ``zero``
(an empty buffer), ``update`` (fold an Arrow array of inputs into a buffer),
``merge`` (combine two buffers) and ``finish`` (buffer to result).  It runs in
two phases, like Spark's own aggregates:

* each task folds its rows into one buffer per key before anything is
  shuffled.  When ``HELD_KEYS`` keys are held, their buffers are sent on, so
  memory does not grow with the number of keys;
* the buffers of a key meet, sorted, in one task, which holds one buffer at a
  time.  A hot key costs one small buffer for each task (and flush) before.

``register_aggregate`` names both phases for SQL as table functions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, FloatType, StructType

HELD_KEYS = 50_000


class MergeableAggregate:
    """Base class; buffers are values of ``buffer_type``."""

    result_type = "bigint"
    buffer_type = "bigint"

    def zero(self):
        raise NotImplementedError

    def update(self, buffer, values: pa.Array):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def finish(self, buffer):
        return buffer


class CountRows(MergeableAggregate):
    """Counts input rows, NULL inputs included."""

    def zero(self):
        return 0

    def update(self, buffer, values: pa.Array):
        return buffer + len(values)

    def merge(self, a, b):
        return a + b


def _rows(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, to_arrow_type(field.dataType)) for column, field in zip(columns, schema)], schema.names)


class _Fold:
    """Folds batches of keys and a last column of values into rows of keys and a buffer."""

    def __init__(self, agg: MergeableAggregate, schema: StructType) -> None:
        self.agg, self.schema, self.buffers = agg, schema, {}

    def take(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        *keys, values = batch.columns
        if not keys:
            self.buffers[()] = self.agg.update(self.buffers.get((), self.agg.zero()), values)
            return
        names = [str(k) for k in range(len(keys))]
        groups = pa.table([*keys, values], [*names, "value"]).group_by(names, use_threads=False).aggregate([("value", "list")])
        lists = groups.column("value_list")
        for at, key in enumerate(zip(*(groups.column(name).to_pylist() for name in names))):
            self.buffers[key] = self.agg.update(self.buffers.get(key, self.agg.zero()), lists[at].values)
        if len(self.buffers) >= HELD_KEYS:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.buffers:
            yield _rows([(*key, buffer) for key, buffer in self.buffers.items()], self.schema)
            self.buffers = {}


class _Merge:
    """Merges rows of keys and a buffer, where equal keys follow each other, into rows of keys and a result."""

    def __init__(self, agg: MergeableAggregate, schema: StructType) -> None:
        self.agg, self.schema, self.key, self.buffer = agg, schema, None, None

    def take(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        done = []
        for *key, buffer in zip(*(column.to_pylist() for column in batch.columns)):
            if key == self.key:
                self.buffer = self.agg.merge(self.buffer, buffer)
            else:
                if self.key is not None:
                    done.append((*self.key, self.agg.finish(self.buffer)))
                self.key, self.buffer = key, buffer
        if done:
            yield _rows(done, self.schema)

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.key is not None:
            yield _rows([(*self.key, self.agg.finish(self.buffer))], self.schema)


def _phases(agg: MergeableAggregate, keys: StructType, out: str) -> list[tuple[type, StructType]]:
    """Both phases, each with the columns that it returns."""
    if any(isinstance(field.dataType, (FloatType, DoubleType)) for field in keys):
        raise ValueError("floating-point keys are not supported: NaN does not equal itself in Python")
    with_column = lambda name, kind: StructType([*keys, *StructType.fromDDL(f"`{name}` {kind}")])
    return [(_Fold, with_column("buffer", agg.buffer_type)), (_Merge, with_column(out, agg.result_type))]


def aggregate_by_key(df: DataFrame, keys: Sequence[str], value: str,
                     agg: MergeableAggregate, out: str) -> DataFrame:
    """Apply ``agg`` to ``value`` for each combination of ``keys``, or to all rows where there are no keys.

    NULL keys form a group of their own; no rows give no rows.
    """
    def run(phase: type, schema: StructType):
        def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = phase(agg, schema)
            for batch in batches:
                yield from state.take(batch)
            yield from state.rest()
        return process

    (fold, partial), (merge, final) = _phases(agg, df.select(*keys).schema, out)
    partials = df.select(*keys, value).mapInArrow(run(fold, partial), partial)
    together = partials.repartition(*keys).sortWithinPartitions(*keys) if keys else partials.repartition(1)
    return together.mapInArrow(run(merge, final), final)


def register_aggregate(spark: SparkSession, name: str, agg: MergeableAggregate, keys: str, out: str) -> str:
    """Register ``agg`` for SQL over tables with the key columns ``keys`` (such as ``"student string"``).

    Two table functions are named.  ``<name>_partial`` takes a table of the
    keys and the value to aggregate and folds it where it lies; ``<name>``
    merges what that returns for each key into the column ``out``::

        SELECT * FROM count_rows(TABLE(
            SELECT * FROM count_rows_partial(TABLE(SELECT student, grade FROM grades))
            DISTRIBUTE BY student SORT BY student))

    ``PARTITION BY student`` after the inner table does the same, but starts
    the function anew for each key.  Without key columns (``keys`` is empty),
    ``WITH SINGLE PARTITION`` brings the few partial results together.
    """
    def table_function(phase: type, schema: StructType):
        class Handler:
            def __init__(self) -> None:
                self.state = phase(agg, schema)

            def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
                for rows in self.state.take(batch):
                    yield pa.Table.from_batches([rows])

            def terminate(self) -> Iterator[pa.Table]:
                for rows in self.state.rest():
                    yield pa.Table.from_batches([rows])

        return F.arrow_udtf(Handler, returnType=schema)

    for suffix, (phase, schema) in zip(("_partial", ""), _phases(agg, StructType.fromDDL(keys), out)):
        spark.udtf.register(name + suffix, table_function(phase, schema))
    return name
