"""Jobs over per-student score arrays: membership, set operations, sorting,
zipping, exploding, label maps and column splitting.

``score_lists``: list_id (unique), name, course, scores and expected
(array<int>; NULL arrays, empty arrays and NULL elements occur), dotted
(digits joined by '.'), labels (array<string>) and weights (array<int>).
All of it is per-row expression work, so every job is a single projection
that runs inside generated code with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.columns import split_array, split_column
from tessera.sources.tables import read_table


def _scores(spark, folder):
    return read_table(spark, folder, "score_lists")


def array_set_ops(df: DataFrame, a: str = "scores", b: str = "expected", probe: int = 100) -> DataFrame:
    x, y = F.col(a), F.col(b)
    return df.select(
        "list_id",
        F.array_contains(x, probe).alias("has_100"),
        F.array_position(x, probe).cast("int").alias("pos_100"),
        F.array_distinct(x).alias("distinct_scores"),
        F.array_except(x, y).alias("only_scores"),
        F.array_intersect(x, y).alias("common"),
        F.array_union(x, y).alias("all_scores"))


def score_array_set_ops(spark: SparkSession, folder: str) -> DataFrame:
    """Membership, position and set operations between scores and expected."""
    return array_set_ops(_scores(spark, folder))


def array_reshape(df: DataFrame, a: str = "scores", b: str = "expected") -> DataFrame:
    x, y = F.col(a), F.col(b)
    return df.select(
        "list_id",
        F.array_join(x, ",").alias("joined"),
        F.array_join(x, ",", "NA").alias("joined_na"),
        F.array_sort(x).alias("sorted_asc"),
        F.sort_array(x, asc=False).alias("sorted_desc"),
        F.slice(x, 1, 2).alias("first_two"),
        F.arrays_zip(x, y).alias("zipped"),
        F.flatten(F.array(x, y)).alias("flat"),
        F.array_repeat(F.get(x, 0), 2).alias("first_twice"))


def score_array_reshape(spark: SparkSession, folder: str) -> DataFrame:
    """Join, sort, slice, zip, repeat and flatten the score arrays."""
    return array_reshape(_scores(spark, folder))


def explode_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One row per score element with its 0-based position."""
    return _scores(spark, folder).select("list_id", F.posexplode("scores").alias("pos", "score"))


EXPLODE_SCORES_SQL = """
SELECT list_id, CAST(i - 1 AS INTEGER) AS pos, scores[i] AS score
FROM score_lists, LATERAL generate_series(1, len(scores)) AS t(i)
WHERE scores IS NOT NULL AND len(scores) > 0
"""


def last_wins_map(keys: Column, values: Column) -> Column:
    """Map from parallel arrays where the last of repeated keys wins.

    Earlier duplicates are dropped inside the expression, so the result never
    depends on a session's duplicate-key policy.
    """
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    kept = F.filter(pairs, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys) + 1), e["k"]))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value"))))


def label_maps(df: DataFrame, extra_key: str = "bonus", extra_value: int = 1, probe: str = "math") -> DataFrame:
    labels, weights = F.col("labels"), F.col("weights")
    ok = (F.size(labels) == F.size(weights)) & ~F.exists(labels, lambda x: x.isNull())
    label_map = last_wins_map(labels, weights)
    merged = F.map_concat(F.map_filter(label_map, lambda k, v: k != F.lit(extra_key)),
                          F.create_map(F.lit(extra_key), F.lit(extra_value)))
    return df.select(
        "list_id", ok.alias("ok"),
        F.when(ok, label_map).alias("label_map"),
        F.when(ok, F.try_element_at(label_map, F.lit(probe))).alias("math_weight"),
        F.when(ok, F.size(label_map)).alias("n_keys"),
        F.when(ok, merged).alias("merged"))


def label_weight_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Label-to-weight map per row (last repeat wins), one lookup and a merged default."""
    return label_maps(_scores(spark, folder))


def split_array_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The first three scores as columns s1, s2, s3 in place of the array."""
    df = _scores(spark, folder).select("list_id", "name", "scores")
    return split_array(df, "scores", ["s1", "s2", "s3"])


SPLIT_ARRAY_COLUMNS_SQL = """
SELECT list_id, name, scores[1] AS s1, scores[2] AS s2, scores[3] AS s3 FROM score_lists
"""


def split_dotted_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The first three '.'-separated pieces of dotted as columns d1, d2, d3."""
    df = _scores(spark, folder).select("list_id", "dotted")
    return split_column(df, "dotted", ["d1", "d2", "d3"], r"\.")


SPLIT_DOTTED_COLUMNS_SQL = """
SELECT list_id, string_split(dotted, '.')[1] AS d1, string_split(dotted, '.')[2] AS d2,
       string_split(dotted, '.')[3] AS d3 FROM score_lists
"""


def label_weight_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: the maps that hold it, those that give it a weight, and the total and highest weight."""
    entries = label_maps(_scores(spark, folder)).select(F.explode("label_map").alias("label", "weight"))
    return entries.groupBy("label").agg(
        F.count("*").alias("n_maps"), F.count("weight").alias("n_weights"),
        F.sum("weight").alias("total_weight"), F.max("weight").alias("max_weight"))


LABEL_WEIGHT_TOTALS_SQL = """
WITH pairs AS (
  SELECT list_id, unnest(labels) AS label, unnest(weights) AS weight, generate_subscripts(labels, 1) AS pos
  FROM score_lists WHERE len(labels) = len(weights) AND list_count(labels) = len(labels)),
entries AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY list_id, label ORDER BY pos DESC) = 1)
SELECT label, count(*) AS n_maps, count(weight) AS n_weights, CAST(sum(weight) AS BIGINT) AS total_weight,
       max(weight) AS max_weight
FROM entries GROUP BY label
"""
