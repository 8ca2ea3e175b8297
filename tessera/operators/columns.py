"""Column reshaping: split an array or a delimited string into named columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_array(df: DataFrame, source: str, names: Sequence[str]) -> DataFrame:
    """Replace array column ``source`` by columns holding its first elements.

    The source column is removed, the other columns keep their order and the
    new ones come last.  Extra elements are ignored; a missing element or a
    NULL array gives NULL.  Reusing the source's name is allowed.
    """
    return _with_items(df, source, F.col(source), names)


def split_column(df: DataFrame, source: str, names: Sequence[str], pattern: str) -> DataFrame:
    """Split string column ``source`` on regex ``pattern`` into named columns.

    Empty pieces are kept, also leading and trailing ones; otherwise as ``split_array``.
    """
    return _with_items(df, source, F.split(F.col(source), pattern, -1), names)


def _with_items(df: DataFrame, source: str, array: Column, names: Sequence[str]) -> DataFrame:
    others = [name for name in df.columns if name != source]
    if not names:
        raise ValueError("at least one new column name is needed")
    if taken := sorted({*names} & {*others}):
        raise ValueError(f"new column names clash with existing columns: {taken}")
    return df.select(*others, *(F.get(array, place).alias(name) for place, name in enumerate(names)))
