"""Jobs over person records and the payroll rows matched to them by name.

``people``: record_id (unique), name, id, email, phone (array of
(number, type)), age, friends (array of (name, age)).  ``payroll``: name,
age, salary, email; rows may repeat.  Keys match as exact text or numbers;
NULL never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.joins import (any_key_full_join, any_key_join, compare_side_by_side, full_join,
                                     membership_flag, null_safe_join, pairs_full_join)
from tessera.sources.tables import read_table


def _people(spark, folder):
    return read_table(spark, folder, "people")


def _payroll(spark, folder):
    return read_table(spark, folder, "payroll")


# -------------------------------------------------------------- equi-joins

def payroll_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """People joined to payroll rows on name; the name is kept once."""
    p = _people(spark, folder).select("name", "record_id", "age")
    s = _payroll(spark, folder).select("name", "salary", F.col("age").alias("payroll_age"))
    return p.join(s, "name", "inner").select("name", "record_id", "age", "salary", "payroll_age")


PAYROLL_INNER_JOIN_SQL = """
SELECT p.name, p.record_id, p.age, s.salary, s.age AS payroll_age
FROM people p JOIN payroll s ON p.name = s.name
"""


def payroll_name_age_join(spark: SparkSession, folder: str) -> DataFrame:
    """People joined to payroll rows on name and age."""
    p = _people(spark, folder).select("name", "age", "record_id")
    s = _payroll(spark, folder).select("name", "age", "salary")
    return p.join(s, ["name", "age"], "inner").select("name", "age", "record_id", "salary")


PAYROLL_NAME_AGE_JOIN_SQL = """
SELECT p.name, p.age, p.record_id, s.salary
FROM people p JOIN payroll s ON p.name = s.name AND p.age = s.age
"""


def payroll_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every person with the salary of each same-name payroll row, or NULL."""
    p = _people(spark, folder).select("record_id", "name", "age")
    s = _payroll(spark, folder).select(F.col("name").alias("_sname"), "salary")
    return p.join(s, p["name"] == s["_sname"], "left").select("record_id", "name", "age", "salary")


PAYROLL_LEFT_JOIN_SQL = """
SELECT p.record_id, p.name, p.age, s.salary FROM people p LEFT JOIN payroll s ON p.name = s.name
"""


def payroll_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join on name and age, both sides' keys kept."""
    p = _people(spark, folder).select(F.col("name").alias("p_name"), F.col("age").alias("p_age"), "record_id")
    s = _payroll(spark, folder).select(F.col("name").alias("s_name"), F.col("age").alias("s_age"), "salary")
    return full_join(p, s, [("p_name", "s_name"), ("p_age", "s_age")]).select(
        "p_name", "p_age", "record_id", "s_name", "s_age", "salary")


PAYROLL_FULL_JOIN_SQL = """
SELECT p.name AS p_name, p.age AS p_age, p.record_id, s.name AS s_name, s.age AS s_age, s.salary
FROM people p FULL OUTER JOIN payroll s ON p.name = s.name AND p.age = s.age
"""


# ----------------------------------------------------- joins on any of keys

def _any_key_sides(spark, folder):
    p = _people(spark, folder).select("record_id", "name", "email")
    s = _payroll(spark, folder).select(F.col("name").alias("s_name"), F.col("email").alias("s_email"), "salary")
    return p, s


_ANY_KEY_COLUMNS = ["record_id", "name", "email", "s_name", "s_email", "salary"]


def payroll_any_key_join(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of people and payroll rows whose name or email is equal."""
    p, s = _any_key_sides(spark, folder)
    return any_key_join(p, s, [("name", "s_name"), ("email", "s_email")]).select(*_ANY_KEY_COLUMNS)


PAYROLL_ANY_KEY_JOIN_SQL = """
SELECT p.record_id, p.name, p.email, s.name AS s_name, s.email AS s_email, s.salary
FROM people p JOIN payroll s ON p.name = s.name OR p.email = s.email
"""


def payroll_any_key_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer form of the name-or-email match."""
    p, s = _any_key_sides(spark, folder)
    return any_key_full_join(p, s, [("name", "s_name"), ("email", "s_email")]).select(*_ANY_KEY_COLUMNS)


PAYROLL_ANY_KEY_FULL_JOIN_SQL = """
SELECT p.record_id, p.name, p.email, s.name AS s_name, s.email AS s_email, s.salary
FROM people p FULL OUTER JOIN payroll s ON p.name = s.name OR p.email = s.email
"""


# ------------------------------------------------------ whole-record pairs

def payroll_pairs_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full join on name giving each side as one record; one merged name."""
    p = _people(spark, folder).select("record_id", "name", "age", "email")
    s = _payroll(spark, folder).select("name", "age", "salary", "email")
    pairs = pairs_full_join(p, s, [("name", "name")], "person", "pay")
    name = F.when(F.col("person").isNotNull(), F.col("person.name")).otherwise(F.col("pay.name"))
    return pairs.select(name.alias("name"), "person", "pay")


def payroll_pairs_inner(spark: SparkSession, folder: str) -> DataFrame:
    """People and payroll rows matched on name, each side as a whole record."""
    p = _people(spark, folder).select("record_id", "name", "age", "email")
    s = _payroll(spark, folder).select("name", "age", "salary", "email")
    ps = p.select(F.struct(*p.columns).alias("person"), F.col("name").alias("_pn"))
    ss = s.select(F.struct(*s.columns).alias("pay"), F.col("name").alias("_sn"))
    return ps.join(ss, F.col("_pn") == F.col("_sn"), "inner").select(F.col("_pn").alias("name"), "person", "pay")


def payroll_merge_defaults(spark: SparkSession, folder: str, missing: int = -1) -> DataFrame:
    """Merge ages and salaries by name; -1 stands for the missing side."""
    p = _people(spark, folder).select("name", "age")
    s = _payroll(spark, folder).select("name", "salary")
    pairs = pairs_full_join(p, s, [("name", "name")], "p", "s")
    return pairs.select(
        F.when(F.col("p").isNotNull(), F.col("p.name")).otherwise(F.col("s.name")).alias("name"),
        F.when(F.col("p").isNotNull(), F.col("p.age")).otherwise(F.lit(missing)).alias("age"),
        F.when(F.col("s").isNotNull(), F.col("s.salary")).otherwise(F.lit(missing)).alias("salary"))


PAYROLL_MERGE_DEFAULTS_SQL = """
SELECT CASE WHEN p.present THEN p.name ELSE s.name END AS name,
       CASE WHEN p.present THEN p.age ELSE -1 END AS age,
       CASE WHEN s.present THEN s.salary ELSE -1 END AS salary
FROM (SELECT name, age, true AS present FROM people) p
FULL OUTER JOIN (SELECT name, salary, true AS present FROM payroll) s ON p.name = s.name
"""


def payroll_membership_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each person whose name appears in payroll."""
    p = _people(spark, folder).select("record_id", "name")
    return membership_flag(p, "name", _payroll(spark, folder), "name", "on_payroll")


PAYROLL_MEMBERSHIP_FLAG_SQL = """
SELECT record_id, name, coalesce(name IN (SELECT name FROM payroll WHERE name IS NOT NULL), false) AS on_payroll
FROM people
"""


def compare_people_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """People and payroll side by side on (name, age), with suffixed names."""
    return compare_side_by_side(
        _people(spark, folder), _payroll(spark, folder),
        ["name", "age"], ["name", "age"], ["record_id", "email"], ["salary", "email"])


COMPARE_SIDE_BY_SIDE_SQL = """
SELECT p.name AS name_left, p.age AS age_left, s.name AS name_right, s.age AS age_right,
       p.record_id AS record_id_left, p.email AS email_left, s.salary AS salary_right, s.email AS email_right
FROM people p FULL OUTER JOIN payroll s ON p.name = s.name AND p.age = s.age
"""


# ------------------------------------------------------- nested records

def nested_fields(people: DataFrame) -> DataFrame:
    return people.select(
        "record_id",
        F.struct("name", "email").alias("contact"),
        F.get(F.col("phone"), 0)["number"].alias("first_number"),
        F.transform("phone", lambda e: e["number"]).alias("numbers"),
        F.transform("friends", lambda f: f["name"]).alias("friend_names"),
        F.get(F.col("friends"), 0).alias("first_friend"))


def person_nested_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields pulled from the nested phone and friend arrays, plus a contact struct."""
    return nested_fields(_people(spark, folder))


def row_summary(df: DataFrame, key: str, text_columns) -> DataFrame:
    """Per row: number of top-level fields, whether any is NULL (an empty
    array is not NULL), and the chosen columns as text joined by ','
    with NULL written as 'null'."""
    any_null = None
    for c in df.columns:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in text_columns])
    return df.select(key, F.lit(len(df.columns)).alias("n_fields"), any_null.alias("any_null"),
                     text.alias("text"))


def person_row_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: number of fields, whether any is NULL, text of the scalar fields."""
    return row_summary(_people(spark, folder), "record_id", ["record_id", "name", "id", "email", "age"])


PERSON_ROW_SUMMARY_SQL = """
SELECT record_id, 7 AS n_fields,
  (record_id IS NULL OR name IS NULL OR id IS NULL OR email IS NULL OR phone IS NULL OR age IS NULL
   OR friends IS NULL) AS any_null,
  concat_ws(',', coalesce(CAST(record_id AS VARCHAR), 'null'), coalesce(name, 'null'),
            coalesce(CAST(id AS VARCHAR), 'null'), coalesce(email, 'null'), coalesce(CAST(age AS VARCHAR), 'null')) AS text
FROM people
"""


def people_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each person as one JSON object; NULL fields are left out."""
    people = _people(spark, folder)
    return people.select("record_id", F.to_json(F.struct(*people.columns)).alias("json"))


def describe_columns(df: DataFrame, columns) -> DataFrame:
    """count, mean, sample stddev, min and max per column in one scan.

    Mean and stddev are NULL for text columns; min and max are text.
    """
    aggs = []
    for c in columns:
        numeric = isinstance(df.schema[c].dataType, T.NumericType)
        aggs += [
            F.count(c).alias(f"{c}__n"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"{c}__mean"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"{c}__sd"),
            F.min(c).cast("string").alias(f"{c}__min"),
            F.max(c).cast("string").alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max"))
        for c in columns]))
    return one.select(rows.alias("r")).select("r.*")


def people_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, stddev, min and max of age, id and name."""
    return describe_columns(_people(spark, folder), ["age", "id", "name"])


PEOPLE_DESCRIBE_SQL = """
SELECT 'age' AS "column", count(age) AS count, avg(age) AS mean, stddev_samp(age) AS stddev,
       CAST(min(age) AS VARCHAR) AS min, CAST(max(age) AS VARCHAR) AS max FROM people
UNION ALL
SELECT 'id', count(id), avg(id), stddev_samp(id), CAST(min(id) AS VARCHAR), CAST(max(id) AS VARCHAR) FROM people
UNION ALL
SELECT 'name', count(name), NULL, NULL, min(name), max(name) FROM people
"""


def total_age(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of all non-NULL ages as a 64-bit total, with their count."""
    return _people(spark, folder).agg(F.sum(F.col("age").cast("long")).alias("total"),
                                      F.count("age").alias("n"))


TOTAL_AGE_SQL = "SELECT CAST(sum(age) AS BIGINT) AS total, count(age) AS n FROM people"


def friends_indexed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each person with each friend, as text: every field tagged with its index, and all fields in one line."""
    text = lambda value: F.coalesce(value.cast("string"), F.lit("null"))
    friend = F.when(F.col("friend").isNull(), "null").otherwise(
        F.concat(F.lit("["), text(F.col("friend.name")), F.lit(","), text(F.col("friend.age")), F.lit("]")))
    fields = {"name": text(F.col("name")), "age": text(F.col("age")), "friend": friend}
    return _people(spark, folder).select(
        "record_id", "name", "age", F.posexplode("friends").alias("pos", "friend")).select(
        "record_id", "pos",
        *[F.concat(F.lit(f"{index}-"), value).alias(f"index_{name}") for index, (name, value) in enumerate(fields.items())],
        F.concat_ws(",", *fields.values()).alias("line"))


FRIENDS_INDEXED_TEXT_SQL = """
WITH pairs AS (
  SELECT record_id, coalesce(name, 'null') AS name, coalesce(CAST(age AS VARCHAR), 'null') AS age,
         unnest(friends) AS friend, CAST(generate_subscripts(friends, 1) - 1 AS INTEGER) AS pos FROM people),
shown AS (
  SELECT record_id, pos, name, age, CASE WHEN friend IS NULL THEN 'null' ELSE
    '[' || coalesce(friend.name, 'null') || ',' || coalesce(CAST(friend.age AS VARCHAR), 'null') || ']' END AS friend
  FROM pairs)
SELECT record_id, pos, '0-' || name AS index_name, '1-' || age AS index_age, '2-' || friend AS index_friend,
       name || ',' || age || ',' || friend AS line
FROM shown
"""


def payroll_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and salaries per (name, age) in people and payroll, and where each pair occurs; NULL equals NULL."""
    keys = ["name", "age"]
    people = _people(spark, folder).groupBy(*keys).agg(F.count("*").alias("n_people"))
    payroll = _payroll(spark, folder).groupBy(*keys).agg(
        F.count("*").alias("n_payroll"), F.sum("salary").alias("salary_total"))
    n_people, n_payroll = [F.coalesce(F.col(name), F.lit(0).cast("bigint")) for name in ("n_people", "n_payroll")]
    return null_safe_join(people, payroll, keys, "full").select(
        *keys, n_people.alias("n_people"), n_payroll.alias("n_payroll"), "salary_total",
        (n_people - n_payroll).alias("row_diff"),
        F.when(n_payroll == 0, "people_only").when(n_people == 0, "payroll_only").otherwise("both").alias("status"))


PAYROLL_RECONCILE_SQL = """
WITH counted AS (
  SELECT name, age, 1 AS person, 0 AS pay, NULL AS salary FROM people
  UNION ALL SELECT name, age, 0, 1, salary FROM payroll)
SELECT name, age, CAST(sum(person) AS BIGINT) AS n_people, CAST(sum(pay) AS BIGINT) AS n_payroll,
       CAST(sum(salary) AS BIGINT) AS salary_total, CAST(sum(person) - sum(pay) AS BIGINT) AS row_diff,
       CASE WHEN sum(pay) = 0 THEN 'people_only' WHEN sum(person) = 0 THEN 'payroll_only' ELSE 'both' END AS status
FROM counted GROUP BY name, age
"""
