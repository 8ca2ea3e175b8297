import os

import pytest


def _valid(p):
    return (p.name is not None and p.id is not None and p.phone is not None
            and all(e is not None and e.number is not None for e in p.phone))


def _person(p):
    phones = None if p.phone is None else tuple((e.number, e.type) for e in p.phone)
    return (p.name, p.id, p.email, phones)


def _varint(b, i):
    shift = out = 0
    while True:
        if i >= len(b) or shift > 63:
            raise ValueError("cut")
        x = b[i]
        i += 1
        out |= (x & 0x7F) << shift
        shift += 7
        if not x & 0x80:
            return out, i


def _fields(b):
    i, out = 0, []
    while i < len(b):
        key, i = _varint(b, i)
        num, wt = key >> 3, key & 7
        if num == 0:
            raise ValueError("field 0")
        if wt == 0:
            v, i = _varint(b, i)
        elif wt == 1:
            v, i = b[i:i + 8], i + 8
        elif wt == 5:
            v, i = b[i:i + 4], i + 4
        elif wt == 2:
            n, i = _varint(b, i)
            v, i = b[i:i + n], i + n
        else:
            raise ValueError("wire type")
        if i > len(b):
            raise ValueError("cut")
        out.append((num, wt, v))
    return out


def _int32(v):
    v &= (1 << 64) - 1
    v = v - (1 << 64) if v >> 63 else v
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >> 31 else v


def brute_decode(payload):
    """A separate reading of the proto2 wire format for the Person message."""
    if payload is None:
        return (False, None, None, None, None)
    try:
        name = pid = email = None
        phones = []
        for num, wt, v in _fields(bytes(payload)):
            if num == 1 and wt == 2:
                name = bytes(v).decode("utf-8")
            elif num == 2 and wt == 0:
                pid = _int32(v)
            elif num == 3 and wt == 2:
                email = bytes(v).decode("utf-8")
            elif num == 4 and wt == 2:
                number = ptype = None
                for n2, w2, v2 in _fields(bytes(v)):
                    if n2 == 1 and w2 == 2:
                        number = bytes(v2).decode("utf-8")
                    elif n2 == 2 and w2 == 0:
                        ptype = _int32(v2)
                    elif n2 in (1, 2):
                        raise ValueError("wire type")
                if number is None:
                    raise ValueError("number")
                phones.append((number, ptype))
            elif num in (1, 2, 3, 4):
                raise ValueError("wire type")
        if name is None or pid is None:
            raise ValueError("required")
        return (True, name, pid, email, tuple(phones))
    except (ValueError, UnicodeDecodeError):
        return (False, None, None, None, None)


def test_read_text_lines(spark, tmp_path):
    from tessera.sources.text import read_text_lines
    (tmp_path / "a.txt").write_text('{"a":1}\n"q"|x\n\nlast\n')
    (tmp_path / "b.txt").write_text("one")
    got = sorted(tuple(r) for r in read_text_lines(spark, str(tmp_path)).collect())
    assert got == [("a.txt", 1, '{"a":1}'), ("a.txt", 2, '"q"|x'), ("a.txt", 3, ""), ("a.txt", 4, "last"),
                   ("b.txt", 1, "one")]


def test_read_text_lines_across_splits(spark, tmp_path):
    from tessera.sources.text import read_text_lines
    lines = [f'{{"n": {i}}}|line {i}' for i in range(3000)]
    (tmp_path / "big.txt").write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() >= 1
        got = sorted((r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, v) for i, v in enumerate(lines)]
