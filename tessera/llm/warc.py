"""Web pages as WARC records in ZIP-packaged archives, written and read in place."""

from __future__ import annotations

import base64
import gzip
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import saved
from tessera.session import checkpoint_root

# An archive is closed when its records have taken this many bytes.
ARCHIVE_BYTES = 64 << 20
# Records are read in lists that end at so many records, or once they have so many compressed bytes.
READ_RECORDS, READ_BYTES = 500, 4 << 20
RECORDS_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, " \
          "payload_digest string, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# ZIP archives ------------------------------------------------------------------------------------

@dataclass(frozen=True)
class Member:
    """A file in a ZIP archive: its name, how it is packed (0: stored), and where its bytes lie."""

    name: str
    method: int
    start: int
    size: int


def read_range(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def zip_members(file, size: int) -> list[Member]:
    """The members of the ZIP archive in a seekable ``file`` of ``size`` bytes.

    Reads the end record, its ZIP64 form where a count or an offset does not
    fit the plain one, the central directory, and each member's local header.
    """
    tail_at = max(0, size - 65_557 - 20)
    tail = read_range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if (count == 0xFFFF or 0xFFFFFFFF in (length, at)) and tail[end - 20:end - 16] == b"PK\x06\x07":
        record = read_range(file, struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, length, at = struct.unpack_from("<QQQ", record, 32)
    directory, members, k = read_range(file, at, length), [], 0
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, k + 8)
        packed, whole = struct.unpack_from("<II", directory, k + 20)
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", directory, k + 28)
        header, = struct.unpack_from("<I", directory, k + 42)
        name = directory[k + 46:k + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        wide = _zip64_numbers(directory[k + 46 + name_size:k + 46 + name_size + extra_size])
        # The extra field holds only the numbers that do not fit, in this order.
        whole, packed, header = (next(wide) if n == 0xFFFFFFFF else n for n in (whole, packed, header))
        local = struct.unpack_from("<HH", read_range(file, header + 26, 4))
        members.append(Member(name, method, header + 30 + sum(local), packed))
        k += 46 + name_size + extra_size + comment_size
    return members


def _zip64_numbers(extra: bytes) -> Iterator[int]:
    k = 0
    while k + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, k)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, k + 4)
        k += 4 + size


# WARC records ------------------------------------------------------------------------------------

def _uri(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record or, if ``refers_to`` is given, a revisit without the payload."""
    digest = base64.b32encode(sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date, "WARC-Target-URI": _uri(url), "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in
            (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def parse_record(packed: bytes) -> tuple:
    """The columns of ``RECORDS`` from one gzip member; a response's size and digest are of its actual payload."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
    common = number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"]
    if fields["warc-type"] == "revisit":
        digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
        return *common, number(fields["warc-refers-to"]), int(_fields(http)["content-length"]), digest, None
    return *common, None, len(payload), sha1(payload).hexdigest(), payload


# Jobs --------------------------------------------------------------------------------------------

def _open_folder(folder: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages (page_id, url, html)``; returns the archives' ``name`` and ``records``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest ``page_id`` is written in full and the others as revisits
    of it.  Only digests and ids are shuffled to find them.  A null html is an
    empty payload, a null url is left out of the record, and rows without a
    ``page_id`` are left out, as nothing could refer to them.  Rows that share
    a ``page_id`` each get a record of their own.

    Every task streams its records into archives of its own, so a repeated
    task leaves at most an unlisted file.  ``folder`` is a path or URI that
    all workers reach.
    """
    pages = pages.filter("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1("html"))
    digests = saved(pages.select("page_id", "digest", F.octet_length("html").alias("size")).filter(
        F.col("size") >= min_revisit_bytes).select("page_id", "digest"))
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
    revisits = digests.join(groups.filter("pages > 1").select(F.concat("digest", F.lit("")).alias("digest"), "refers_to"),
                            "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        archive = None
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, html, refers_to = (value.as_py() for value in row)
                if archive is None:
                    name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
                    stream = system.open_output_stream(f"{path}/{name}")
                    archive = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                    member = archive.open(RECORDS_MEMBER, "w", force_zip64=True)
                record = warc_record(page_id, url, html.encode(), refers_to, date)
                member.write(record)
                index.append(json.dumps({"id": page_id, "url": url, "offset": at, "length": len(record)}))
                at += len(record)
                if at >= ARCHIVE_BYTES:
                    yield close(archive, member, stream, name, index)
                    archive = None
        if archive is not None:
            yield close(archive, member, stream, name, index)

    def close(archive, member, stream, name, index) -> pa.RecordBatch:
        member.close()
        archive.writestr(INDEX_MEMBER, "\n".join(index))
        archive.close()
        stream.close()
        return pa.RecordBatch.from_pydict({"name": [name], "records": [len(index)]})

    system, path = _open_folder(folder)
    system.create_dir(path, recursive=True)
    return saved(pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to").mapInArrow(
        write, "name string, records bigint"))


def _parts(places: Iterable[dict]) -> Iterator[list[dict]]:
    """Places of records in lists of at most ``READ_RECORDS`` that end once they have ``READ_BYTES``."""
    part, size = [], 0
    for place in places:
        part.append(place)
        size += place["length"]
        if size >= READ_BYTES or len(part) == READ_RECORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records (columns of ``RECORDS``) of the archives named in ``archives.name``.

    Each record is read by its range from where it lies in the stored archive
    member; nothing is extracted.  A revisit has no payload of its own.
    Without ``payloads`` they are read and measured, but their column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_file(f"{path}/{name}") as file:
                    members = {member.name: member for member in zip_members(file, file.size())}
                    data, index = members[RECORDS_MEMBER], members[INDEX_MEMBER]
                    if data.method or index.method:
                        raise ValueError(f"{name}: only stored members can be read in place")
                    lines = read_range(file, index.start, index.size).decode().splitlines()
                    for places in _parts(map(json.loads, lines)):
                        rows = []
                        for p in places:
                            *fields, payload = parse_record(read_range(file, data.start + p["offset"], p["length"]))
                            rows.append((*fields, payload if payloads else None))
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return archives.select("name").mapInArrow(read, RECORDS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
