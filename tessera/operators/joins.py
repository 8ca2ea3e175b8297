"""Join helpers: joins on any of several keys, whole-record pairs, merges
with defaults, side-by-side comparison and membership flags.

All of them are equi-joins underneath, so Spark can hash- or sort-merge
join them and split skewed keys adaptively; none needs a nested-loop join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _true(c: Column) -> Column:
    """NULL counts as not true."""
    return F.coalesce(c, F.lit(False))


def _pad(df: DataFrame) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]


def _all_present(df: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & df[c].isNotNull()
    return cond


def _distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each combination of keys once, as new expressions of equal value.

    A key that is repeated on this side then weighs one row.  The new
    expressions hide that the keys are already partitioned, so both sides of a join are shuffled for it, which
    adaptive execution needs to split a key that is hot on the other side.
    """
    keys = df.where(_all_present(df, cols)).select(*cols).distinct()
    return keys.select(*[F.greatest(F.col(c), F.col(c)).alias(f"_key{i}") for i, c in enumerate(cols)])


def _alone(df: DataFrame, cols: Sequence[str], other: DataFrame, other_cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``cols`` equal no ``other_cols`` of ``other``; rows with a NULL key skip the join."""
    present, keys = _all_present(df, cols), _distinct_keys(other, other_cols)
    same = reduce(Column.__and__, [df[c] == keys[f"_key{i}"] for i, c in enumerate(cols)])
    return df.where(~present).unionByName(df.where(present).join(keys, same, "left_anti"))


def full_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Full outer equi-join on (left, right) column pairs, skew-safe.

    Built as an inner join plus each side's unmatched rows (anti joins):
    adaptive execution can split a hot key in inner and anti joins, but not
    in a full outer join.  Rows with a NULL key can never match, so they skip
    the joins instead of all hashing to one partition.  ``left`` and
    ``right`` must have disjoint column names.
    """
    cond = None
    for lc, rc in pairs:
        c = left[lc] == right[rc]
        cond = c if cond is None else cond & c
    lkeys, rkeys = [lc for lc, _ in pairs], [rc for _, rc in pairs]
    inner = left.join(right, cond, "inner")
    left_alone, right_alone = _alone(left, lkeys, right, rkeys), _alone(right, rkeys, left, lkeys)
    cols = [*left.columns, *right.columns]
    return (inner.select(*cols)
            .unionByName(left_alone.select("*", *_pad(right)))
            .unionByName(right_alone.select(*_pad(left), "*")))


def any_key_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Inner join where any of the (left, right) column pairs is equal.

    One equi-join per pair, unioned.  Branch i keeps only the pairs for which
    no earlier equality holds, so a pair matching on several keys appears
    once, and repeated rows keep their multiplicity without a ``distinct``.
    ``left`` and ``right`` must have disjoint column names.
    """
    branches = []
    for i, (lc, rc) in enumerate(pairs):
        cond = left[lc] == right[rc]
        joined = left.join(right, cond, "inner")
        for plc, prc in pairs[:i]:
            joined = joined.where(~_true(F.col(plc) == F.col(prc)))
        branches.append(joined)
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def any_key_full_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Full outer form of ``any_key_join``: matched pairs, then each side's
    rows that match nothing on any key (anti joins), padded with NULLs."""
    matched = any_key_join(left, right, pairs)
    lonely_left, lonely_right = left, right
    for lc, rc in pairs:
        lonely_left = _alone(lonely_left, [lc], right, [rc])
        lonely_right = _alone(lonely_right, [rc], left, [lc])
    return (matched
            .unionByName(lonely_left.select("*", *_pad(right)))
            .unionByName(lonely_right.select(*_pad(left), "*")))


def pairs_full_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]],
                    left_name: str, right_name: str) -> DataFrame:
    """Full outer join returning each side as one struct column.

    A missing side is a NULL struct, not a struct of NULLs: presence is
    tracked by a marker column added before the join.
    """
    lm = left.select(F.struct(*left.columns).alias(left_name), F.lit(True).alias("_lp"),
                     *[F.col(lc).alias(f"_lk{i}") for i, (lc, _) in enumerate(on)])
    rm = right.select(F.struct(*right.columns).alias(right_name), F.lit(True).alias("_rp"),
                      *[F.col(rc).alias(f"_rk{i}") for i, (_, rc) in enumerate(on)])
    j = full_join(lm, rm, [(f"_lk{i}", f"_rk{i}") for i in range(len(on))])
    return j.select(
        F.when(F.col("_lp"), F.col(left_name)).alias(left_name),
        F.when(F.col("_rp"), F.col(right_name)).alias(right_name))


def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name."""
    return df.toDF(*[f"{c}{suffix}" for c in df.columns])


def compare_side_by_side(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                         right_keys: Sequence[str], left_values: Sequence[str],
                         right_values: Sequence[str], suffixes=("_left", "_right")) -> DataFrame:
    """Full join on paired keys; columns: left keys, right keys, left values, right values.

    Both sides are renamed with their suffix first, so equal names on the two
    sides never clash.
    """
    ls, rs = suffixes
    lsel = suffix_columns(left.select(*left_keys, *left_values), ls)
    rsel = suffix_columns(right.select(*right_keys, *right_values), rs)
    pairs = [(f"{lk}{ls}", f"{rk}{rs}") for lk, rk in zip(left_keys, right_keys)]
    return full_join(lsel, rsel, pairs).select(
        *[f"{k}{ls}" for k in left_keys], *[f"{k}{rs}" for k in right_keys],
        *[f"{v}{ls}" for v in left_values], *[f"{v}{rs}" for v in right_values])


def membership_flag(df: DataFrame, col: str, other: DataFrame, other_col: str, out: str) -> DataFrame:
    """Add ``out``: true when ``col`` occurs in ``other[other_col]``.

    The distinct keys of ``other`` are joined, never collected, so any number
    of keys works; each row of ``df`` appears exactly once.
    """
    keys = (other.select(F.col(other_col).alias("_member")).where(F.col("_member").isNotNull())
            .distinct().withColumn("_hit", F.lit(True)))
    present = df[col].isNotNull()
    # A NULL key is never a member; those rows skip the join.
    missing = df.where(~present).withColumn(out, F.lit(False))
    joined = (df.where(present).join(keys, df[col] == keys["_member"], "left")
              .withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_member", "_hit"))
    return joined.unionByName(missing)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; each key appears once, then the other columns of both sides.

    ``how`` is inner, left, right or full.  All rows with the same NULLs in their keys are one group, which a full
    join handles in one task: total or reduce the rows by key first where many keys are NULL.  The other columns' names must differ between the sides.
    """
    marked = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = reduce(Column.__and__, [left[key].eqNullSafe(marked[f"_right_{key}"]) for key in keys])
    return left.join(marked, same, how).select(
        *[F.coalesce(left[key], marked[f"_right_{key}"]).alias(key) for key in keys],
        *[left[name] for name in left.columns if name not in keys],
        *[marked[name] for name in right.columns if name not in keys])
