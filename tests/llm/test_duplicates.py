"""Duplicate finders and fingerprints against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tessera.llm import exact_dedup, fingerprints, line_dedup, line_words, queries, simhash
from tessera.llm.components import connected_components
from tests.llm.conftest import ROWS

SIGNED = lambda n: n - (1 << 64) if n >> 63 else n


def _smallest_reachable(names, linked):
    root = {name: name for name in names}

    def find(name):
        while root[name] != name:
            name = root[name]
        return name

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {name: find(name) for name in names}


def test_components_of_a_random_graph(spark):
    rng = random.Random(1)
    edges = [(rng.randint(-200, 200), rng.randint(-200, 200)) for _ in range(220)] + [(k, k + 1) for k in range(900, 960)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame([*edges, (None, 3), (4, None)], "src bigint, dst bigint")).collect()}
    assert found == _smallest_reachable({n for e in edges if e[0] != e[1] for n in e}, [e for e in edges if e[0] != e[1]])


def _brute_simhash(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    parts = [" ".join(words[k:k + size]) for k in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_links_connect_all_close_fingerprints(spark):
    rng = random.Random(2)
    points = {0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(300))}
    for point in list(points)[:80]:
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                point ^= 1 << bit
            points.add(point)
    found = {r.node: r.component for r in connected_components(simhash.near_links(
        spark.createDataFrame([(SIGNED(p),) for p in points], "f bigint"), 4)).collect()}
    names = sorted(map(SIGNED, points))
    numbers = np.array(names).view(np.uint64)
    close = [(names[i], names[j]) for i in range(len(names))
             for j in np.flatnonzero(np.bitwise_count(numbers ^ numbers[i]) <= 4) if i < j]
    assert {name: found.get(name, name) for name in names} == _smallest_reachable(names, close)


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs, shingle=4, max_distance=4).collect()
    assert sorted((r.doc_id, r.fingerprint) for r in rows) == sorted(
        (row[0], SIGNED(_brute_simhash(row[1], 4))) for row in ROWS)
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[6] == 1 and groups[2] == groups[3] == groups[4] == 2 and groups[5] == 5
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def _lower_sha256(text):
    return hashlib.sha256(re.sub("[A-Z]", lambda c: c[0].lower(), text or "").encode()).hexdigest()


def _check_exact_duplicates(rows, docs):
    """Every row comes back, and one of each group of equal texts, with the largest id, stays."""
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(_lower_sha256(text), []).append(doc_id)
    largest = {digest: max(ids, key=lambda i: (i is not None, i or 0)) for digest, ids in groups.items()}
    got = sorted((str(r.doc_id), r.digest, str(r.keep_id), r.group_size) for r in rows)
    assert got == sorted((str(i), d, str(largest[d]), len(ids)) for d, ids in groups.items() for i in ids)
    assert sorted((r.digest, str(r.doc_id)) for r in rows if r.kept) == sorted((d, str(i)) for d, i in largest.items())


def test_exact_duplicates_of_odd_rows(odd_docs):
    _check_exact_duplicates(exact_dedup.exact_duplicates(odd_docs, digests=True).collect(), [row[:2] for row in ROWS])
    assert exact_dedup.exact_duplicates(odd_docs.limit(0), digests=True).count() == 0


def test_exact_duplicates_with_repeated_and_missing_ids(spark):
    start = "x" * exact_dedup.PREFIX_CHARS
    docs = [(7, "a"), (7, "a"), (8, "bb"), (8, "ccc"), (None, "dddd"), (None, "A"), (None, "eeeee"), (None, "EEEEE"),
            (9, start + "a"), (9, start + "b"), (9, start + "A"), (3, None), (3, "")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    _check_exact_duplicates(exact_dedup.exact_duplicates(frame, digests=True).collect(), docs)
    plain = exact_dedup.exact_duplicates(frame).collect()
    assert len(plain) == len(docs) and {r.doc_id for r in plain if r.digest is None} == {8, None}


def test_exact_duplicates_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    rows = queries.find_exact_duplicates(spark, sf0001).withColumnRenamed("text_sha256", "digest").collect()
    _check_exact_duplicates(rows, [tuple(r) for r in docs.collect()])


def test_texts_that_share_length_and_beginning_are_told_apart(spark):
    start = "x" * exact_dedup.PREFIX_CHARS
    rows = [(1, start + "a"), (2, start + "b"), (3, start + "A"), (4, start + "É"), (5, start + "é")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 3, 2: 2, 3: 3, 4: 4, 5: 5}


def test_lines_that_repeat_go(spark):
    line = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame([
        (3, f"{line.upper()}\nshort line\n{line}", "kept"), (1, f"{line}\nshort line", None), (2, None, "kept"),
        (4, "", None), (5, f"{line}  \nquite another line of several words", "kept"), (5, f"{line}  \nquite another "
         "line of several words", "kept")], "doc_id bigint, text string, line string")
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    other = "quite another line of several words"
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, f"{line}\nshort line", None), (2, None, "kept"), (3, "", "kept"), (4, "", None),
        (5, other, "kept"), (5, other, "kept")], key=str)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_and_lines_without_spaces_go(spark):
    tabs, thai = "one\ttwo\tthree\tfour\tfive\tsix", "ภาษาไทยไม่เว้นวรรคระหว่างคำ"
    rows = [(1, f"}}\n\n{tabs}\n今日はとても良い天気ですね\n{thai}"),
            (2, f"}}\n\n{tabs.replace('six', 'ten')}\n今日はとても良い天気ですよ\n{thai}ๆ\n明後日から雨が降るでしょう\nshort")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "\n明後日から雨が降るでしょう\nshort"}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_pairs_of_many_near_lines_grow_with_their_number():
    # Made-up lines that differ in their last word.
    text = "".join(f"one and the same beginning of quite a long line {k}\n" for k in range(900)).encode()
    (rows,) = line_words.read_lines(5)(iter([pa.record_batch([[1], [1], [text]], names=["doc_key", "doc_id", "text"])]))
    lines = pa.record_batch([*(rows[name] for name in ("line", "size", "low", "high")), rows["letters"].cast("binary")],
                            names=["line", "size", "low", "high", "letters"])
    none = np.array([], np.int64)
    keyed = line_words.line_keys(0.8, none, none, 0, 1, 1)(iter([lines]))
    pairs = sum(batch.num_rows - batch["dst"].null_count for batch in line_words.first_pairs(0.8)(keyed))
    assert len(set(rows["line"].to_pylist())) == 900 and 899 <= pairs < 900 * 20


def test_unlike_long_lines_need_no_letters(spark):
    # Made-up lines of 300 words from a small vocabulary, and a copy of each with 60 edits, as many as are allowed.
    rng = random.Random(5)
    word = lambda: f"w{int(1000 ** rng.random())}"
    lines = [[word() for _ in range(300)] for _ in range(20)]
    for line in lines[:20]:
        changed = set(rng.sample(range(300), 60))
        lines.append([word() if k in changed else part for k, part in enumerate(line)])
    nodes = line_dedup._lines(spark.createDataFrame(
        [(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id bigint, text string"), "doc_id", "text", 5).cache()
    place = {row.line: row.doc_id for row in nodes.collect()}
    pairs = nodes.select(nodes.line.alias("src")).crossJoin(nodes.select(nodes.line.alias("dst"))).filter("src < dst")
    found = {tuple(sorted((place[r.src], place[r.dst]))) for r in line_dedup._may_be_near(pairs, nodes, 0.8).collect()}
    assert {(k, k + 20) for k in range(20)} <= found and len(found) < 40


def test_unlike_lines_of_a_key_make_no_pairs():
    # Made-up lines: long ones from a small vocabulary, each with a copy that has all the edits allowed, and beginnings of one line.
    rng = random.Random(6)
    word = lambda: f"w{int(1000 ** rng.random())}"
    lines = [[word() for _ in range(150)] for _ in range(20)]
    for line in lines[:20]:
        changed = set(rng.sample(range(150), 30))
        lines.append([word() if k in changed else part for k, part in enumerate(line)])
    whole = [f"v{k}" for k in range(50)]
    lines += [whole, whole[:40], ["other", "three", "words", *whole[3:40]]]
    text = "".join(" ".join(line) + "\n" for line in lines).encode()
    (rows,) = line_words.read_lines(5)(iter([pa.record_batch([[1], [1], [text]], names=["doc_key", "doc_id", "text"])]))
    place = {line: k for k, line in enumerate(rows["line"].to_pylist())}
    of_key = pa.record_batch([pa.array([7] * len(lines)), *(rows[name] for name in ("line", "size", "low", "high")), rows["line"],
                              *(rows[name].fill_null(0) for name in line_words.COUNTERS)],
                             names=["key", "line", "size", "low", "high", "part", *line_words.COUNTERS])
    found = {tuple(sorted((place[a], place[b]))) for batch in line_words.pairs_between_parts(0.8)(iter([of_key]))
             for a, b in zip(*(column.to_pylist() for column in batch.columns))}
    assert found == {*((k, k + 20) for k in range(20)), (40, 41), (41, 42)}


@pytest.mark.parametrize("similarity", [0.8, 0.6])
def test_all_lines_with_few_changed_added_or_missing_words_go(spark, similarity):
    # Made-up lines: edited copies, lines around one common passage, and table rows that share most of their words.
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(14)]
    lines = [[word() for _ in range(rng.choice((5, 6, 9, 10, 14, 20, 40)))] for _ in range(60)]
    lines += [[word() for _ in range(rng.randint(2, 5))] + passage + [word()] for _ in range(40)]
    lines += [[part for _ in range(6) for part in ("|", str(rng.randrange(12)))] for _ in range(60)]
    for line in lines[:110]:
        copy = list(line)
        for _ in range(rng.randint(1, len(line) // 4 + 1)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = [word()] * rng.randint(0, 1)
        lines.append(copy)
    lines = [line for line in lines if len(line) >= 5]
    rng.shuffle(lines)
    near = [(a, b) for b in range(len(lines)) for a in range(b) if _edits(lines[a], lines[b]) <= int(
        (1 - similarity) * max(len(lines[a]), len(lines[b])) + 1e-9)]
    first = _smallest_reachable(range(len(lines)), near)
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(
        [(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id bigint, text string"), similarity=similarity)
    assert {r.doc_id for r in found.collect() if r.text} == {k for k, start in first.items() if k == start}


def test_fingerprints_add_up():
    a, b, c = "first paragraph", "second one", "a third"
    of = lambda *parts: fingerprints.paragraph_sums(["\n".join(parts)])[0]
    assert (of(a, b, c) == of(c, a, b)).all() and (of(a, b, c) - of(b) == of(a, c)).all()
    assert (of(a, a) != of(a)).any() and not of("").any()
    assert (of(b, *[a] * 65_536) == of(b)).all() and (of(b, *[a] * 30_000) != of(b)).any()


def test_each_document_meets_the_next(spark):
    rng = random.Random(3)
    texts = {k * 3: ". ".join(f"s{rng.randint(0, 10**9)} x" for _ in range(rng.randint(0, 60))) for k in range(200)}
    texts[30] = texts[33]
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(7)
    found = {r.doc_id: r for r in fingerprints.compare_with_next(rows).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for doc_id, following in zip(ids, [*ids[1:], ids[0]]):
        row, half = found[doc_id], len(texts[doc_id]) // 2
        assert row.edited_text == texts[doc_id][:len(texts[doc_id]) - half] + texts[following][:half]
        assert row.fingerprint == fingerprints.paragraph_sums([texts[doc_id]])[0].tobytes()
    assert found[30].near_next == 1.0 and np.mean([r.near_next for r in found.values()]) < 0.1
    assert 0.3 < np.mean([r.near_edited for r in found.values()]) < 0.8


def test_fingerprints_of_odd_rows(odd_docs):
    rows = fingerprints.compare_with_next(odd_docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(row[0] for row in ROWS)
    assert fingerprints.compare_with_next(odd_docs.limit(0)).count() == 0
    (single,) = fingerprints.compare_with_next(odd_docs.filter("doc_id = 1")).collect()
    assert single.near_next == 1.0
