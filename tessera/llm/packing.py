"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, " \
         "sequence_id bigint, offset bigint"
# A task packs its documents in blocks of about this many tokens, which bounds its memory.
BLOCK_TOKENS = 4_000_000
_REMEMBERED_WORDS = 1_000_000
_WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class WordTokens(dict):
    """Token ids, as little-endian 32-bit bytes, of lower-case text without spaces.

    The tokenizer drops white space and never merges across it, so each word
    is tokenized once and looked up afterwards.
    """

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._pieces = regex.compile(_WORD_PIECES).findall

    def __missing__(self, word: str) -> bytes:
        pieces = self._pieces(word)
        if pieces == [word]:
            if word.isascii() and word.isprintable():  # the byte alphabet leaves these as they are
                ids = [token.id for token in self._tokenizer.model.tokenize(word)]
            else:
                ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            found = b"".join(i.to_bytes(4, "little") for i in ids)
        else:
            found = b"".join([self[piece] for piece in pieces])
        if len(word) <= 48:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
                self[""] = b""
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if not text.isascii():
            # Lower-case each character by itself: the word-final form of sigma depends on its neighbours.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.__getitem__, text.lower().replace("\n", " ").split(" ")))


def pack_lengths(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Lay documents of the given lengths out in sequences of ``capacity`` tokens.

    Yields pieces ``(document, start, length, sequence, offset)``; sequences
    are numbered from 0 and their pieces follow each other without a gap.

    Harmonic packing: a document's whole multiples of the capacity fill
    sequences of their own.  What remains belongs to class k if k, but not
    k + 1, such remainders surely fit, and every sequence takes exactly k
    remainders of class k.  The room that is left in a sequence is filled from
    the shortest remainders, the last of them cut where the sequence ends, so
    every sequence is full but the last, which is cut into powers of two.
    """
    sequence, rest = 0, []
    for doc, length in enumerate(lengths):
        for start in range(0, length - length % capacity, capacity):
            yield doc, start, capacity, sequence, 0
            sequence += 1
        if length % capacity:
            rest.append((length % capacity, doc))
    rest.sort(key=lambda r: (-r[0], r[1]))
    left = [size for size, _ in rest]
    first, last = 0, len(rest) - 1
    while first <= last:
        used, pieces, per_sequence = 0, [], capacity // left[first]
        while first <= last and len(pieces) < per_sequence and used + left[first] <= capacity:
            doc, size = rest[first][1], left[first]
            pieces.append((doc, lengths[doc] - size, size, used))
            used, first = used + size, first + 1
        while used < capacity and first <= last:
            doc, size = rest[last][1], min(left[last], capacity - used)
            pieces.append((doc, lengths[doc] - left[last], size, used))
            used, left[last] = used + size, left[last] - size
            last -= not left[last]
        if used == capacity:
            yield from ((doc, start, size, sequence, at) for doc, start, size, at in pieces)
            sequence += 1
        else:
            for piece in _powers_of_two(pieces, used, sequence):
                yield piece
            sequence += used.bit_count()


def _powers_of_two(pieces, used: int, sequence: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut a partly filled sequence into full ones whose lengths are powers of two."""
    sizes = [1 << bit for bit in reversed(range(used.bit_length())) if used >> bit & 1]
    ends = list(accumulate(sizes))
    k = 0
    for doc, start, size, at in pieces:
        while size:
            part = min(size, ends[k] - at)
            yield doc, start, part, sequence + k, at - (ends[k] - sizes[k])
            start, size, at = start + part, size - part, at + part
            k += at == ends[k]


_WORDS: dict[str, WordTokens] = {}


def _pack_block(ids: list, tokens: list[bytes], capacity: int, base: int):
    lengths = [len(t) // 4 for t in tokens]
    rows, size, last = [], 0, -1
    for doc, start, length, sequence, offset in pack_lengths(lengths, capacity):
        rows.append((ids[doc], start, length, tokens[doc][4 * start:4 * (start + length)], lengths[doc],
                     base + sequence, offset))
        size, last = size + length, max(last, sequence)
        if size >= 1_000_000:
            yield _piece_batch(rows), last
            rows, size = [], 0
    if rows:
        yield _piece_batch(rows), last


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every document and pack all tokens into sequences of ``capacity``.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of
    the document before the piece), ``length``, ``token_ids`` (little-endian
    unsigned 32-bit ids), ``doc_tokens`` (all tokens of the document),
    ``sequence_id`` and ``offset`` (where the piece stands in its sequence).
    ``end_id`` follows each document's tokens.

    Every task packs the documents of its own partition, in bounded blocks, so
    nothing is shuffled and no two tasks share a sequence.  No sequence needs
    padding: each is full or has a power of two of tokens.  A null or empty
    text is a document of ``end_id`` alone; repeated rows are packed as often
    as they occur; other columns are not read; no rows give no rows.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WORDS.get(tokenizer_file) or _WORDS.setdefault(tokenizer_file, WordTokens(tokenizer_file))
        base = TaskContext.get().partitionId() << 36
        ids, tokens, size = [], [], 0
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                ids.append(key.as_py())
                tokens.append(words.encode(value.as_py() or "") + end)
                size += len(tokens[-1]) // 4
                if size >= BLOCK_TOKENS:
                    for out, last in _pack_block(ids, tokens, capacity, base):
                        yield out
                    base, ids, tokens, size = base + last + 1, [], [], 0
        for out, _ in _pack_block(ids, tokens, capacity, base):
            yield out

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(pack, PIECES)
