"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.frames import fresh_key, saved

# Most variants that a task holds at a time; a larger set is split on one more bit.
VARIANTS_AT_ONCE = 2_000_000
_HASH_SEED = 42


def text_fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    import xxhash

    words = text.encode().lower().split()  # on bytes, both know ASCII alone
    if not words:
        return 0
    joined, hashed = memoryview(b" ".join(words)), xxhash.xxh64_intdigest
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    hashes = np.array([hashed(joined[a:b], _HASH_SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])],
                      "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 60_000):  # sums of so many bits fit 16 bits
        part = np.unpackbits(hashes[at:at + 60_000].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += part.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """The SimHash of a text column as a (signed) bigint; 0 for null, empty and blank texts."""

    @F.arrow_udf("bigint")
    def simhash(column: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(value.as_py() or "", shingle) for value in column), np.uint64,
                            len(column))
        return pa.array(found.view(np.int64))

    return simhash(text)


def _masks(bits: int, flips: int) -> np.ndarray:
    """All numbers of ``bits`` bits that have exactly ``flips`` bits set."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(bits), flips)], np.uint64)


class _Groups:
    """Merged groups of positions 0..n-1, each named by its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
            np.minimum.at(self.root, b, a)
            while (self.root != (up := self.root[self.root])).any():
                self.root = up


def _collide(points: np.ndarray, owners: np.ndarray, flips: np.ndarray, bits: int, groups: _Groups) -> None:
    """Merge the owners of points that share a variant.

    A point's variants are all numbers that differ from it in at most its
    number of ``flips`` among the lowest ``bits`` bits.
    """
    if len(points) < 2:
        return
    most = int(flips.max())
    sizes = np.cumsum([len(_masks(bits, k)) if bits <= 8 else [1, bits, bits * (bits - 1) // 2][k] if k < 3
                       else len(_masks(bits, k)) for k in range(most + 1)])
    if sizes[flips].sum() > VARIANTS_AT_ONCE and bits:
        top = np.uint64(1 << (bits - 1))
        for side in (np.uint64(0), top):
            here = (points & top) == side
            near = ~here & (flips > 0)
            _collide(np.concatenate([points[here], points[near] ^ top]),
                     np.concatenate([owners[here], owners[near]]),
                     np.concatenate([flips[here], flips[near] - 1]), bits - 1, groups)
        return
    variants, of = [], []
    for k in range(most + 1):
        masks, able = _masks(bits, k), flips >= k
        variants.append((points[able, None] ^ masks[None, :]).ravel())
        of.append(np.repeat(owners[able], len(masks)))
    variants, of = np.concatenate(variants), np.concatenate(of)
    order = np.argsort(variants)
    variants, of = variants[order], of[order]
    same = np.flatnonzero(variants[1:] == variants[:-1])
    groups.merge(of[same], of[same + 1])


def _links(bucket: int, members: np.ndarray, prefix: int, radius: int) -> pa.RecordBatch:
    """Links from each fingerprint of a bucket to the first of its group there."""
    low = 64 - prefix
    members = np.unique(members)
    away = np.bitwise_count((members >> np.uint64(low)) ^ np.uint64(bucket)).astype(np.int64)
    points = (members & np.uint64((1 << low) - 1)) | np.uint64(bucket << low)
    groups = _Groups(len(members))
    _collide(points, np.arange(len(members)), radius - away, low, groups)
    tied = np.flatnonzero(groups.root != np.arange(len(members)))
    return pa.RecordBatch.from_arrays([pa.array(members[tied].view(np.int64)),
                                       pa.array(members[groups.root[tied]].view(np.int64))], ["src", "dst"])


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """``(src, dst)`` links that connect all fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` has one bigint column without repeats.  Two numbers d bits
    apart have a common variant at most d / 2 bits from both, so each
    fingerprint stands for all its variants within half the distance and
    those that share one are linked.  Both are then within the distance (it
    must be even), so no shared variant is a false find.

    The variants are dealt out by their leading bits.  Rather than the
    variants, a fingerprint itself goes to every bucket that has some, and
    the bucket's task makes those that belong there, a bounded number at a
    time.  The number of leading bits follows the number of fingerprints, so
    buckets keep their size as the input grows.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number")
    radius, (name,) = max_distance // 2, fingerprints.columns
    spark = fingerprints.sparkSession
    prefix = min(24, max(4, (fingerprints.count() // 128).bit_length()))
    flips = [int(m) for k in range(min(radius, prefix) + 1) for m in _masks(prefix, k)]
    dealt = fingerprints.select(
        F.col(name).alias("member"),
        F.explode(F.array(*[F.lit(f) for f in flips]).cast("array<bigint>")).alias("flip")).select(
        F.shiftrightunsigned("member", 64 - prefix).bitwiseXOR(F.col("flip")).alias("bucket"), "member")

    def collide(batches):
        bucket, parts = None, []
        for batch in batches:
            buckets = batch.column(0).to_numpy()
            members = batch.column(1).to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1), len(buckets)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if buckets[a] != bucket and parts:
                    yield _links(bucket, np.concatenate(parts), prefix, radius)
                    parts = []
                bucket = int(buckets[a])
                parts.append(members[a:b])
        if parts:
            yield _links(bucket, np.concatenate(parts), prefix, radius)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(
        collide, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, shingle: int = 5, max_distance: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint bigint`` and ``component_id`` for every row of ``docs``.

    Documents are linked when their SimHashes over ``shingle``-word shingles
    differ in at most ``max_distance`` bits; ``component_id`` is the smallest
    ``doc_id`` that can be reached over such links.  Equal fingerprints are
    one node of the graph, however many documents have them.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other.  Repeated rows stay; other columns are not read; no rows give no rows.
    """
    marked = saved(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fingerprint")))
    nodes = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(near_links(nodes.select("fingerprint"), max_distance))
    labelled = nodes.join(found, nodes.fingerprint == found.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = fresh_key(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    names = fresh_key(labelled.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
