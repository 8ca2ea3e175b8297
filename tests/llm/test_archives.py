"""WARC records in ZIP archives: exact round trips."""

import io
import zipfile
from hashlib import sha1

from tessera.llm import warc


def test_members_of_plain_and_large_archives():
    for count in (3, 70_000):  # more than 65,535 members need the ZIP64 end record
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w", zipfile.ZIP_STORED) as archive:
            for k in range(count):
                with archive.open(f"m{k}", "w", force_zip64=k % 2 == 0) as member:
                    member.write(b"%d" % k)
            archive.comment = b"PK a comment"
        members = warc.zip_members(data, len(data.getvalue()))
        assert len(members) == count
        for k in (0, 1, count - 1):
            assert members[k].name == f"m{k}" and warc.read_range(data, members[k].start, members[k].size) == b"%d" % k


def test_pages_come_back_as_they_were(spark, tmp_path):
    large = "<p>ä</p>" * 400
    pages = [(1, "http://a/ b\r\n", large), (2, None, large), (3, "http://c", large), (4, "http://d", None),
             (5, "http://e", ""), (6, "http://f", "\r\n\r\nsmall"), (7, "http://g", "\r\n\r\nsmall"),
             (8, "http://h", "x" * 3_000_000)]
    table = spark.createDataFrame([(*p, "other") for p in pages], "page_id bigint, url string, html string, name string")
    folder = str(tmp_path / "archives")
    archives = warc.write_archives(table, folder)
    found = {r.page_id: r for r in warc.read_archives(archives, folder).collect()}
    assert sorted(found) == [p[0] for p in pages]
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha1(payload).hexdigest())
        revisit = page_id in (1, 2)
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert row.payload is None if revisit else row.payload == payload
    empty = warc.write_archives(table.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(empty, str(tmp_path / "none")).count() == 0


def test_pages_that_share_an_id_keep_their_own_payloads(spark, tmp_path):
    one, other = "<p>one</p>" * 200, "<p>other</p>" * 200
    rows = [(1, "u", one), (1, "u", other), (2, "u", one), (2, "u", one)]
    folder = str(tmp_path / "archives")
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    found = warc.read_archives(archives, folder, payloads=False).collect()
    digest = lambda html: sha1(html.encode()).hexdigest()
    assert sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to or 0) for r in found) == sorted([
        (1, digest(one), "revisit", 2), (1, digest(other), "response", 0), *[(2, digest(one), "response", 0)] * 2])
    assert all(r.payload is None for r in found)


def test_records_are_read_in_bounded_lists(monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 100)
    monkeypatch.setattr(warc, "READ_RECORDS", 3)
    places = [{"length": n} for n in (250, 10, 10, 10, 60, 60, 1)]
    assert [[p["length"] for p in part] for part in warc._parts(places)] == [[250], [10, 10, 10], [60, 60], [1]]
