"""Document fingerprints that add up: a multiset hash of a text's paragraphs."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters of a fingerprint.  Each is kept modulo 2 to the power 16.
LANES = 256
_AT_ONCE = 40_000


def paragraphs(text: str) -> list[str]:
    """The parts that a fingerprint is made of: lines, long ones cut after full stops."""
    return [part for part in text.replace(". ", ".\n").split("\n") if part]


def paragraph_sums(texts: list[str]) -> np.ndarray:
    """The fingerprint of each text, as a row of ``LANES`` unsigned 16-bit counters.

    Every paragraph is hashed to a wide vector of +1 and -1 and the vectors
    are added modulo 2**16.  Sums do not depend on the order of paragraphs,
    and adding or subtracting a paragraph's vector inserts or deletes it.
    Counters wrap: 65,536 copies of one paragraph in a text add nothing.
    """
    sums = np.zeros((len(texts), LANES), np.uint16)
    hashes, owners = [], []

    def add() -> None:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, LANES)
        of = np.array(owners)
        starts = np.flatnonzero(np.diff(of, prepend=-1))
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.uint16)
        sizes = np.diff([*starts, len(of)]).astype(np.uint16)
        sums[of[starts]] += 2 * ones - sizes[:, None]

    for k, text in enumerate(texts):
        for part in paragraphs(text):
            hashes.append(blake2b(part.encode(), digest_size=LANES // 8).digest())
            owners.append(k)
            if len(hashes) == _AT_ONCE:
                add()
                hashes, owners = [], []
    if hashes:
        add()
    return sums


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows, the estimated share of common paragraphs, 0 to 1; 1 for equal fingerprints.

    The squared length of a difference estimates how many paragraphs only one side has.
    """
    size = lambda sums: (sums.view(np.int16).astype(np.float64) ** 2).sum(axis=1)
    whole = size(a) + size(b)
    return np.where(whole > 0, np.clip(1 - size(a - b) / np.maximum(whole, 1), 0, 1), 1.0)


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_text", pa.string()),
                     ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare(ids: list, texts: list[str], own: np.ndarray) -> pa.RecordBatch:
    """Results for all rows but the last, which is the next document of the one before it."""
    edited = [_edited(text, following) for text, following in zip(texts, texts[1:])]
    changed = paragraph_sums(edited)
    return pa.RecordBatch.from_arrays([
        pa.array(ids[:-1], pa.int64()), pa.array([len(text) for text in texts[:-1]], pa.int64()), pa.array(edited),
        pa.array([row.tobytes() for row in own[:-1]]), pa.array([row.tobytes() for row in changed]),
        pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))], schema=_RESULT)


def _along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted stretch with the one that follows it; guests end a stretch."""
    ids, texts, own, stretch, ended = [], [], [], None, False
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500).to_pydict()
            new = paragraph_sums(part["text"])
            for k, (bucket, guest) in enumerate(zip(part["bucket"], part["guest"])):
                if bucket != stretch:
                    ids, texts, own, stretch, ended = [], [], [], bucket, False
                if ended:
                    continue
                ids.append(part["doc_id"][k])
                texts.append(part["text"][k])
                own.append(new[k])
                ended = guest
                if ended or len(ids) > 500:
                    yield _compare(ids, texts, np.array(own))
                    ids, texts, own = ids[-1:], texts[-1:], own[-1:]


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare both with the next document.

    The next document is the one with the next larger ``doc_id`` (after the
    last: the first); the edited text has its last half, rounded down,
    replaced by as much of the next document's beginning.  Returns
    ``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint`` (little-
    endian 16-bit counters), ``near_edited`` and ``near_next``.

    The ids are cut at sampled quantiles into as many stretches as there are
    shuffle partitions.  Each text is shuffled once, to its stretch, and the
    first document of a stretch also goes, as a guest, to the end of the
    stretch before it.  Only one id for each stretch comes to the driver.

    A null text counts as empty.  Rows that share a ``doc_id`` follow each
    other in order of their text.  A row without an id is left out, as it has
    no place in the order.  A single document is its own next one.  Other
    columns are not read; no rows give no rows.
    """
    spark = docs.sparkSession
    rows = docs.filter(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest, cuts = rows.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", [k / tasks for k in range(1, tasks)] or [0.5], 20 * tasks)).first()
    firsts = [] if lowest is None else [lowest, *sorted({*cuts} - {lowest})][:max(1, tasks)]

    @F.arrow_udf("int")
    def stretch(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(firsts, ids.to_numpy(zero_copy_only=False), "right").astype(np.int32) - 1)

    dealt = rows.withColumn("bucket", stretch(F.col("doc_id")))
    is_first = F.col("doc_id").isin(firsts) if firsts else F.lit(False)
    before = F.when(F.col("bucket") == 0, F.lit(len(firsts) - 1)).otherwise(F.col("bucket") - 1)
    places = F.array_compact(F.array(F.struct("bucket", F.lit(False).alias("guest")),
                                     F.when(is_first, F.struct(before.alias("bucket"), F.lit(True).alias("guest")))))
    return dealt.select("doc_id", "text", F.inline(places)).repartitionById(
        max(1, len(firsts)), F.col("bucket")).sortWithinPartitions("bucket", "guest", "doc_id", "text").mapInArrow(
        _along, "doc_id bigint, n_chars bigint, edited_text string, fingerprint binary, "
                "edited_fingerprint binary, near_edited double, near_next double")
