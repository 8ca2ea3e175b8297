"""Packing and byte-level BPE against the tokenizer libraries."""

import base64
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tessera.llm import bpe, packing
from tests.llm.conftest import ROWS

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("capacity", [8, 64, 2048])
def test_every_token_has_one_place_and_no_sequence_needs_padding(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        lengths = [rng.randint(1, rng.choice([3, capacity, 4 * capacity])) for _ in range(rng.randint(0, 60))]
        tokens, sequences = [set() for _ in lengths], defaultdict(list)
        for doc, start, length, sequence, offset in packing.pack_lengths(lengths, capacity):
            places = set(range(start, start + length))
            assert length and not tokens[doc] & places
            tokens[doc] |= places
            sequences[sequence].append((offset, length))
        assert [len(t) for t in tokens] == lengths and sorted(sequences) == list(range(len(sequences)))
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity and end & (end - 1) == 0


def test_a_class_fills_its_sequences_with_a_fixed_number_of_documents():
    pieces = list(packing.pack_lengths([30] * 9, 100))  # class 3: three to a sequence, the rest of it cut from others
    for sequence in (0, 1):
        assert sum(length == 30 for _, _, length, s, _ in pieces if s == sequence) == 3


def test_packed_documents_are_the_tokenizers_ids(spark, odd_docs):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    found = defaultdict(dict)
    for row in packing.pack_documents(odd_docs.dropDuplicates()).collect():
        assert row.length * 4 == len(row.token_ids)
        found[row.doc_id][row.start] = bytes(row.token_ids)
    for doc_id, text, *_ in ROWS:
        ids = np.frombuffer(b"".join(part for _, part in sorted(found[doc_id].items())), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack_documents(odd_docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def encoder():
    return bpe.ByteEncoder(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


def test_encoding_equals_the_library(encoder):
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    assert all(encoder.table.get(token) == rank for token, rank in ranks.items())
    assert encoder.table.get(b"no such token") is None
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choice(" \n\ta1'és.\x1c\xa0ß ") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    for text in [*texts, *(row[1] or "" for row in ROWS), "don't we'll " * 9, "x" * 5000]:
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode_ordinary(text)


def test_documents_survive_the_round_trip(odd_docs):
    encoded = bpe.encode_documents(odd_docs)
    rows = encoded.select("doc_id", bpe.decode_ids(encoded.ids).alias("back")).collect()
    assert sorted((r.doc_id, bytes(r.back).decode()) for r in rows) == sorted((r[0], r[1] or "") for r in ROWS)
    assert bpe.encode_documents(odd_docs.limit(0)).count() == 0
