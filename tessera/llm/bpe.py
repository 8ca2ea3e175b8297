"""Byte-level BPE encoding and decoding from a file of token ranks."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_REMEMBERED_WORDS = 400_000


class TokenTable:
    """Token bytes to ids by a minimal perfect hash: as many slots as tokens, one probe for each lookup.

    Tokens are grouped by a first hash.  Each group gets the smallest seed
    that sends its tokens to free slots, largest groups first; a group of one
    token names its slot directly (as a negative number).
    """

    def __init__(self, tokens: dict[bytes, int]):
        import xxhash

        self._hash = xxhash.xxh3_64_intdigest
        self._size = len(tokens)
        self._seeds = [0] * max(1, self._size // 2)
        self._slots: list[tuple[bytes, int] | None] = [None] * self._size
        groups: dict[int, list[bytes]] = {}
        for token in tokens:
            groups.setdefault(self._hash(token) % len(self._seeds), []).append(token)
        free = self._size - 1
        for group, members in sorted(groups.items(), key=lambda g: (-len(g[1]), g[0])):
            if len(members) == 1:
                while self._slots[free] is not None:
                    free -= 1
                self._seeds[group], slots = -free - 1, [free]
            else:
                seed = 1
                while len({*(slots := [self._hash(t, seed) % self._size for t in members])}) < len(members) \
                        or any(self._slots[s] is not None for s in slots):
                    seed += 1
                self._seeds[group] = seed
            for slot, token in zip(slots, members):
                self._slots[slot] = (token, tokens[token])

    def get(self, token: bytes) -> int | None:
        if not self._size:
            return None
        seed = self._seeds[self._hash(token) % len(self._seeds)]
        found = self._slots[-seed - 1 if seed < 0 else self._hash(token, seed) % self._size]
        return found[1] if found is not None and found[0] == token else None


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the bytes of a word into tokens, always the pair of lowest rank, the leftmost first.

    The parts are a linked list over byte positions; a heap holds the pairs
    that can merge, and a pair whose parts have changed since is passed over.
    """
    n = len(word)
    end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it has been merged away
    before = list(range(-1, n - 1))
    rank = ranks.get
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := rank(word[i:end[stop]])) is not None:
                heappush(heap, (r, i, end[stop]))
        left = before[i]
        if left >= 0 and (r := rank(word[left:stop])) is not None:
            heappush(heap, (r, left, stop))
    ids, i = [], 0
    while i < n:
        ids.append(rank(word[i:end[i]]))
        i = end[i]
    return ids


class _SpacedWords(dict):
    """Token ids, as native 32-bit integers, of a space and the word that follows it."""

    def __init__(self, encoder: ByteEncoder):
        super().__init__()
        self._encoder = encoder

    def __missing__(self, word: str) -> bytes:
        found = self._encoder.encode_whole(" " + word)
        if len(word) <= 48:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


class ByteEncoder:
    """Encode texts with the ranks of one file; words already met are remembered up to a bound."""

    def __init__(self, ranks_file: str):
        import regex

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(
                bytes.strip, lines)))}
        self.table = TokenTable(ranks)
        self._ranks = ranks
        self.tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._space_in_spaces = regex.compile(r"[\s\x1c-\x1f] \s").search
        self._words = _SpacedWords(self)

    def encode_whole(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self._split(text):
            word = piece.encode()
            known = self.table.get(word)
            ids.extend([known] if known is not None else merge_bytes(word, self._ranks))
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, as native 32-bit integers.

        A space that has no white space on one of its sides always starts a
        new match of the split pattern, so a text of such is encoded word by word.
        """
        if "  " in text or self._space_in_spaces(text):
            return self.encode_whole(text)
        first, *words = text.split(" ")
        return self.encode_whole(first) + b"".join(map(self._words.__getitem__, words))


_ENCODERS: dict[str, ByteEncoder] = {}


def _encoder(ranks_file: str) -> ByteEncoder:
    return _ENCODERS.get(ranks_file) or _ENCODERS.setdefault(ranks_file, ByteEncoder(ranks_file))


def _ranks_file(ranks_file: str | None) -> str:
    return ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, ranks_file: str | None = None, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids array<int>``: each document's whole text as byte-level BPE tokens.

    A null or empty text has no tokens.  Every row is encoded by itself:
    repeated rows stay, other columns are not read, no rows give no rows.
    """
    ranks_file = _ranks_file(ranks_file)
    key = docs.schema[doc_id].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [encoder.encode(value.as_py() or "") for value in part.column(1)]
                offsets = np.zeros(len(found) + 1, np.int32)
                np.cumsum([len(ids) // 4 for ids in found], out=offsets[1:])
                values = pa.array(np.frombuffer(b"".join(found), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])

    schema = T.StructType([T.StructField("doc_id", key), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(encode, schema)


def decode_ids(ids: Column, ranks_file: str | None = None) -> Column:
    """The bytes that an ``array<int>`` column of token ids stands for; null for null."""
    ranks_file = _ranks_file(ranks_file)

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        token = _encoder(ranks_file).tokens.__getitem__
        return pa.array([None if row.values is None else b"".join(map(token, row.values.to_numpy().tolist()))
                         for row in column], pa.binary())

    return decode(ids)
