"""The text operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, collocations, exact_dedup, fingerprints, language, line_dedup, packing, quality, sharding,
                         simhash, toxicity, warc, whitening)
from tessera.llm.frames import held_out
from tessera.session import prepare
from tessera.sources.tables import read_table

# Scores from which a document counts as good, and as toxic.
GOOD_QUALITY, TOXIC = 0.3, 0.5
SHARDS = 24


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "documents")


def _hex(column: str):
    return F.lower(F.hex(column))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: a row for each piece, with its ids' CRC-32."""
    return packing.pack_documents(_documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as byte-level BPE tokens and back: token count and digests of the ids and the decoded bytes."""
    return bpe.encode_documents(_documents(spark, folder)).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(F.col("ids")), 256).alias("decoded_sha256"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they find both and the next document."""
    return fingerprints.compare_with_next(_documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        _hex("fingerprint").alias("fingerprint"), _hex("edited_fingerprint").alias("edited_fingerprint"),
        "near_edited", "near_next")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text, and the text's digest."""
    return exact_dedup.exact_duplicates(_documents(spark, folder), digests=True).withColumnRenamed("digest", "text_sha256")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash over four-word shingles and its group of near-duplicates (up to 4 bits apart)."""
    return simhash.near_duplicates(_documents(spark, folder), shingle=4, max_distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of any document."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a WARC record, written to ZIP-packaged archives and read back from them."""
    target = warc.archive_folder(prepare(spark))
    return warc.read_archives(warc.write_archives(read_table(spark, folder, "pages"), target), target, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside a held-out fold."""
    docs, out = _documents(spark, folder), held_out("doc_id", 4, 2)
    found = language.classify_languages(docs, language.fit_languages(docs.filter(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels outside a held-out fold."""
    docs, out = _documents(spark, folder), held_out("doc_id", 5, 0)
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").filter(~out))
    return docs.select("doc_id", out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document and its offending sentences, learned from the labels outside a held-out fold."""
    docs, out = _documents(spark, folder), held_out("doc_id", 5, 0)
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").filter(~out))
    return toxicity.judge_toxicity(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 24 equal ones by its id, its place there, and its shard if there were one more."""
    sized = _documents(spark, folder).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(sized, ["doc_id"], [1.0] * SHARDS).select(
        "row.*", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the four components that hold most variance, each scaled to variance 1."""
    return whitening.whiten_embeddings(read_table(prepare(spark), folder, "embeddings"), components=4).withColumn(
        "deviation", F.col("deviation").cast("bigint"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations.mine_collocations(_documents(spark, folder), longest=4, least=30, covered=80, best=2000)
