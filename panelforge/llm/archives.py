"""Web archives packaged as ZIP files: write WARC records, and read them in place.

A package holds stored (uncompressed) members: WARC files below ``archive/`` and
CDXJ indexes below ``indexes/``, whose lines give each record's file, offset and
length.  The reader parses the ZIP directory at the end of the file, ZIP64
included, finds the members and fetches each record by its byte range; nothing is
unpacked.  Packages made by other tools can be read as well.  A page whose payload
equals that of a page with a smaller id is written as a revisit of it, without
the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.storage import stored, table
from panelforge.workspace import run_folder

ARCHIVES, INDEXES = "archive/", "indexes/"
RECORDS, INDEX = "data.warc.gz", "index.cdxj"
#: A package is closed once it holds this much, and read in ranges of about this much.
PACKAGE_BYTES, RANGE_BYTES = 256 << 20, 4 << 20
PAGE_URN = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Signatures of the ZIP records and the fixed part of each after its signature.
END, END64_LOCATOR, END64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\7", b"PK\6\6", b"PK\1\2", b"PK\3\4"
END_FIELDS, LOCATOR_FIELDS, END64_FIELDS = "<4xHHHHIIH", "<4xIQI", "<4xQHHIIQQQQ"
ENTRY_FIELDS, LOCAL_FIELDS = "<4xHHHHHHIIIHHHHHII", "<4xHHHHHIIIHH"
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF


def _read_at(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def zip_directory(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member of a ZIP file of ``size`` bytes.

    Reads the end of the file, the central directory and the members' short
    local headers only.  Compressed members are left out.  Raises ValueError if
    the file has no ZIP directory.
    """
    tail_at = max(0, size - 22 - FULL_16)
    tail = _read_at(file, tail_at, size - tail_at)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("no ZIP directory at the end of the file")
    *_, entries, length, start, _ = struct.unpack_from(END_FIELDS, tail, at)
    if entries == FULL_16 or FULL_32 in (length, start):
        locator = _read_at(file, tail_at + at - 20, 20)
        if locator[:4] != END64_LOCATOR:
            raise ValueError("the ZIP64 directory is missing")
        end64 = _read_at(file, struct.unpack(LOCATOR_FIELDS, locator)[1], 56)
        *_, entries, length, start = struct.unpack(END64_FIELDS, end64)
    directory, at, members = _read_at(file, start, length), 0, {}
    while directory[at : at + 4] == ENTRY:
        fields = struct.unpack_from(ENTRY_FIELDS, directory, at)
        method, packed, plain, name_size, extra_size, comment_size = fields[3], *fields[7:12]
        offset, at = fields[-1], at + 46
        name = directory[at : at + name_size].decode("utf-8", "replace")
        extra = directory[at + name_size : at + name_size + extra_size]
        at += name_size + extra_size + comment_size
        if FULL_32 in (plain, packed, offset):
            plain, packed, offset = _wide_fields(extra, plain, packed, offset)
        if method == zipfile.ZIP_STORED:
            local = struct.unpack(LOCAL_FIELDS, _read_at(file, offset, 30))
            members[name] = offset + 30 + local[-2] + local[-1], plain
    return members


def _wide_fields(extra: bytes, *short: int) -> list[int]:
    """The 32-bit fields of an entry, those that are full replaced from its ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if value == FULL_32 else value for value in short]
        at += 4 + size
    raise ValueError("a ZIP entry lacks its ZIP64 field")


def _target(url: str | None) -> str:
    """``url`` without characters that would end a header or an index field."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank")


def index_line(url: str | None, date: str, offset: int, length: int) -> str:
    """The CDXJ line of a record: the URL with its host name reversed, the time and the place."""
    target = _target(url)
    parts = re.fullmatch(r"(?i)https?://(?:www\.)?([^/:?#]+)(?::\d+)?(.*)", target)
    key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}".lower() if parts else target
    fields = {"url": target, "filename": RECORDS, "offset": str(offset), "length": str(length)}
    return f"{key} {re.sub(r'[^0-9]', '', date)[:14]} {json.dumps(fields)}\n"


def warc_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC response, or a revisit without payload if ``refers_to`` is a page id."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        **({"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>", "WARC-Profile": SAME_PAYLOAD} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    """The fields below the first line of ``head``, by lower-case name."""
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_warc(record: bytes) -> dict:
    """The fields of one WARC record of any type; fields that it lacks are None.

    The payload is what follows the HTTP headers, or the whole block of a record
    without them, and None for a revisit.  ``payload_bytes`` of a revisit is the
    length that its HTTP headers state.  A missing digest is worked out.
    Raises ValueError if a payload doesn't match its SHA-1 digest.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    block, http = rest[: int(headers["content-length"])], {}
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(b"\r\n\r\n")
        http = _headers(http_head)
    revisit = headers["warc-type"] == "revisit"
    kind, _, digest = headers.get("warc-payload-digest", "").rpartition(":")
    if not revisit:
        sha1 = hashlib.sha1(block)
        actual = base64.b32encode(sha1.digest()).decode()
        # A digest covers the payload after transfer coding is undone.
        if kind.lower() == "sha1" and "transfer-encoding" not in http and digest.upper() not in (actual, sha1.hexdigest().upper()):
            raise ValueError(f"payload of {headers['warc-record-id']} is damaged")
        digest = digest or actual
    stated = http.get("content-length", "")
    return {
        "record_id": headers["warc-record-id"].strip("<>"),
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": len(block) if not revisit else int(stated) if stated.isdigit() else None,
        "payload_digest": digest or None,
        "payload": None if revisit else block,
    }


RECORD_SCHEMA = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)
RANGE_SCHEMA = "path string, start long, offsets array<long>, lengths array<long>"


def _write_package(path: str, rows: Iterator[tuple], date: str) -> int:
    """Write records from ``rows`` to a new package until it is full; the number of records."""
    store, name = fs.FileSystem.from_uri(path)
    index, at = [], 0
    with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVES + RECORDS, "w", force_zip64=True) as data:
            for page_id, url, html, refers_to in rows:
                record = warc_record(page_id, url, html.encode("utf-8", "replace"), refers_to, date)
                packed = gzip.compress(record, 6, mtime=0)
                data.write(packed)
                index.append(index_line(url, date, at, len(packed)))
                at += len(packed)
                if at >= PACKAGE_BYTES:
                    break
        package.writestr(INDEXES + INDEX, "".join(sorted(index)))
    return len(index)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to packages below ``folder``; returns their path and records.

    Null html is an empty payload.  Among equal payloads of at least
    ``min_revisit_bytes`` the page with the smallest id is the response; repeated
    rows give repeated records.  Only
    packages listed in the result count: a task that was lost may have left
    another file behind.  ``folder`` must exist for local paths or be a URI that
    every executor reaches.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.filter(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha1("html").alias("sha"))
    firsts = digests.groupBy("sha").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = (
        digests.join(firsts.filter("last > refers_to"), "sha")
        .filter("page_id > refers_to")
        .select("page_id", "refers_to")
        .distinct()
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "html", "refers_to"]
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in columns), strict=True))
        first = next(rows, None)
        while first is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            head, first = first, None
            yield pd.DataFrame({"path": [path], "records": [_write_package(path, _chained(head, rows), date)]})
            first = next(rows, None)

    linked = pages.join(revisits, "page_id", "left").withColumn("refers_to", F.col("refers_to").cast("string"))
    return stored(
        linked.withColumn("page_id", F.col("page_id").cast("string")).mapInPandas(write, "path string, records long"),
        "archive-list",
    )


def _chained(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def indexed_records(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """Offset and length in a package of every record that its indexes list, in file order.

    Indexes may be compressed, and several may list the same record.
    """
    members, places = zip_directory(file, size), set()
    for name, place in members.items():
        if name.startswith(INDEXES) and re.search(r"\.cdxj?(\.gz)?$", name):
            for line in _unpacked(_read_at(file, *place)).splitlines():
                if b"{" in line and not line.startswith(b"!"):
                    entry = json.loads(line[line.index(b"{") :])
                    start, _ = members[ARCHIVES + entry["filename"].removeprefix(ARCHIVES)]
                    places.add((start + int(entry["offset"]), int(entry["length"])))
    return sorted(places)


def _unpacked(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Byte ranges of neighbouring records in each package, with each record's place in its range."""

    def range_of(path: str, records: list[tuple[int, int]]) -> pd.DataFrame:
        start = records[0][0]
        offsets, lengths = [at - start for at, _ in records], [length for _, length in records]
        return pd.DataFrame({"path": [path], "start": [start], "offsets": [offsets], "lengths": [lengths]})

    for batch in batches:
        for path in batch["path"]:
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                places = indexed_records(file, file.size())
            together = []
            for at, length in places:
                if together and at + length - together[0][0] > RANGE_BYTES:
                    yield range_of(path, together)
                    together = []
                together.append((at, length))
            if together:
                yield range_of(path, together)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start, offsets, lengths in batch[["path", "start", "offsets", "lengths"]].itertuples(index=False):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                chunk = _read_at(file, start, int(offsets[-1] + lengths[-1]))
            rows = [parse_warc(_unpacked(chunk[at : at + length])) for at, length in zip(offsets, lengths, strict=True)]
            yield pd.DataFrame(rows).astype({"payload_bytes": "Int64"})


def read_archives(packages: DataFrame) -> DataFrame:
    """The WARC records that the packages listed in ``packages(path)`` have in their indexes, one row each.

    A large package is read by many tasks, each fetching its own byte range.
    """
    ranges = stored(packages.select("path").mapInPandas(_ranges, RANGE_SCHEMA), "archive-ranges")
    spread = ranges.repartition(max(1, ranges.sparkSession.sparkContext.defaultParallelism * 4))
    return spread.mapInPandas(_records, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC packages, read them back, and list each page's record."""
    folder = run_folder(spark, "web-archive")
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name)
    records = read_archives(write_archives(table(spark, root, "pages"), folder))

    def page(urn: str):
        return F.substring_index(urn, ":", -1).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
