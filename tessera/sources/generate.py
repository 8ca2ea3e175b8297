"""Seeded generated tables and text lines, computed on the executors.

Values come from a hash of (seed, row id, field), so any partition of any
size can be regenerated exactly, in any order, on any executor; nothing is
drawn on the driver.  Useful as load for the stream jobs and as test input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Alphabets of the generated text shapes.
LOWER = "abcdefghijklmnopqrstuvwxyz"
ABC = "abc"
ALNUM = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def _h(seed: int, *parts) -> Column:
    """A 64-bit hash of the seed, the row id and the field tag."""
    return F.xxhash64(F.lit(seed), F.col("id"), *[F.lit(p) for p in parts])


def _unit(seed: int, *parts) -> Column:
    """A double in [0, 1) from the hash."""
    return F.pmod(_h(seed, *parts), F.lit(1 << 53)).cast("double") / float(1 << 53)


def _pick(seed: int, alphabet: str, *parts) -> Column:
    idx = F.pmod(_h(seed, *parts), F.lit(len(alphabet))) + 1
    return F.substring(F.lit(alphabet), idx.cast("int"), 1)


def random_table(spark: SparkSession, n: int, kind: str, seed: int = 0, length: int = 10) -> DataFrame:
    """n rows of ``value``: 'int' (full signed 32-bit range), 'long' (full
    64-bit range), 'double' (in [0, 1)) or 'string' (``length`` letters or
    digits)."""
    ids = spark.range(n)
    if kind == "int":
        value = F.hash(F.lit(seed), F.col("id"), F.lit("v"))
    elif kind == "long":
        value = _h(seed, "v")
    elif kind == "double":
        value = _unit(seed, "v")
    elif kind == "string":
        value = F.concat(*[_pick(seed, ALNUM, "c", i) for i in range(length)])
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return ids.select(value.alias("value"))


def random_text(spark: SparkSession, n: int, shape: str, seed: int = 0) -> DataFrame:
    """n lines of ``value`` in one of the shapes of the generated feeds:
    'letter' (one of a-z), 'abc' (one of a-c), 'five_letters' (five letters
    separated by spaces), 'triple' (three integers 1..10000 joined by ','),
    'symbols' (ten characters with codes 33..121), 'alnum' (ten letters or
    digits)."""
    ids = spark.range(n)
    if shape == "letter":
        value = _pick(seed, LOWER, "l")
    elif shape == "abc":
        value = _pick(seed, ABC, "l")
    elif shape == "five_letters":
        value = F.concat_ws(" ", *[_pick(seed, LOWER, "w", i) for i in range(5)])
    elif shape == "triple":
        value = F.concat_ws(",", *[(F.pmod(_h(seed, "t", i), F.lit(10000)) + 1).cast("string") for i in range(3)])
    elif shape == "symbols":
        value = F.concat(*[F.char((F.pmod(_h(seed, "s", i), F.lit(89)) + 33).cast("long")) for i in range(10)])
    elif shape == "alnum":
        value = F.concat(*[_pick(seed, ALNUM, "a", i) for i in range(10)])
    else:
        raise ValueError(f"unknown shape {shape!r}")
    return ids.select(value.alias("value"))
