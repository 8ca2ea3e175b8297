"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of
the documents table and ``sf_dir`` is the folder of the tables, and returns a
DataFrame.  It is written as Parquet and read again as the next stage's
``docs``, so a stage runs once, whatever is lost later.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, line_dedup, packing, quality, simhash
from tessera.llm.frames import held_out
from tessera.llm.queries import GOOD_QUALITY
from tessera.session import checkpoint_root, prepare
from tessera.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model, learned from the labels, finds bad."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out("doc_id", 5, 0))
    model = quality.fit_quality(docs, labels)
    return docs.filter(model.score(F.col("text")) >= GOOD_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are in no language, and fill in the language of those without one."""
    model = language.fit_languages(docs.filter(~held_out("doc_id", 4, 2)))
    found = docs.select(F.struct("*").alias("row"), language.predicted_language(spark, model, F.col("text")).alias("lang"))
    return found.filter(F.col("lang") != language.UNKNOWN).select(
        F.col("row").withField("lang", F.coalesce("row.lang", "lang")).alias("row")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that nearly repeat an earlier one; a document can end up empty but stays."""
    kind = docs.schema["n_chars"].dataType
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(kind))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle=4, max_distance=4)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; their results stay in a new folder of the checkpoint folder."""
    docs = read_table(prepare(spark), sf_dir, "documents")
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
