import gzip
import io
import zipfile

import pytest

from panelforge.llm.archives import index_line, parse_warc, read_archives, warc_record, write_archives, zip_directory


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", b"first" * 20)
        package.writestr("packed", b"no" * 50, zipfile.ZIP_DEFLATED)
        package.writestr("ü/b", b"second" * 20)
    members = zip_directory(file, len(file.getvalue()))
    data = {name: file.getvalue()[at : at + size] for name, (at, size) in members.items()}
    assert data == {"a": b"first" * 20, "ü/b": b"second" * 20}


def test_files_that_are_no_zip():
    with pytest.raises(ValueError):
        zip_directory(io.BytesIO(b"x" * 100), 100)


def test_damaged_payload():
    record = warc_record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        parse_warc(record.replace(b"payload", b"pay1oad"))


def test_pages_come_back(spark, scratch_dir):
    pages = [
        (1, "http://a/1", "<p>é\r\n\r\nsame</p>"), (2, None, None), (3, "http://a/x y\n", ""), (4, "", "<p>é\r\n\r\nsame</p>"),
        (5, "http://a/5", "long " * 200_000), (6, "http://a/6", "only"), (6, "http://a/6", "only"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' AS payload", "1 AS path")
    packages = write_archives(table, f"file://{scratch_dir}")
    found = read_archives(packages).collect()
    assert len(found) == len(pages)
    first = {}
    for page_id, _, html in pages:
        first.setdefault(html or "", page_id)
    texts = {page_id: html or "" for page_id, _, html in pages}
    for record in found:
        page_id = int(record["record_id"].split(":")[-1])
        text, source = texts[page_id], first[texts[page_id]]
        assert record["payload_bytes"] == len(text.encode())
        assert record["refers_to"] == (None if source == page_id else f"urn:page:{source}")
        assert record["payload"] == (text.encode() if source == page_id else None)


def test_no_pages(spark, scratch_dir):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(table, f"file://{scratch_dir}")).count() == 0


def test_package_of_another_tool(spark, scratch_dir):
    """Standard index lines in a compressed index, two WARC files, records of several types and without digest."""

    def record(kind, block, **fields):
        lines = [f"WARC-Type: {kind}", f"warc-record-id:<urn:{kind}>", f"Content-Length: {len(block)}"]
        lines += [f"{name.replace('_', '-')}: {value}" for name, value in fields.items()]
        return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"

    http = {"Content_Type": "application/http;msgtype=any", "WARC_Target_URI": "http://example.org/"}
    records = [
        record("warcinfo", b"software: made up for this test"),
        record("request", b"GET / HTTP/1.1\r\nHost: example.org\r\n\r\n", **http),
        record("response", b"HTTP/1.1 200 OK\r\n\r\nhello", **http),
        record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", WARC_Payload_Digest="sha1:ABC", **http),
    ]
    plain = record("resource", b"one\r\n\r\ntwo", WARC_Target_URI="file:///a")
    packed = [gzip.compress(r) for r in records]
    starts = [sum(map(len, packed[:i])) for i in range(4)]
    line = 'org,example)/ 20240101000000 {{"offset": "{}", "length": "{}", "filename": "{}", "status": "200"}}\n'
    index = "".join(line.format(starts[i], len(packed[i]), "a.warc.gz") for i in (3, 2, 1, 2))
    with zipfile.ZipFile(f"{scratch_dir}/other.wacz", "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("indexes/index.cdx.gz", gzip.compress(b'!meta 0 {"format": "cdxj"}\n' + index.encode()))
        package.writestr("indexes/more.cdxj", line.format(0, len(plain), "b.warc"))
        package.writestr("archive/a.warc.gz", b"".join(packed))
        package.writestr("archive/b.warc", plain)
    found = read_archives(spark.createDataFrame([(f"file://{scratch_dir}/other.wacz",)], "path string")).collect()
    payloads = {r["record_type"]: r["payload"] and bytes(r["payload"]) for r in found}
    assert len(found) == 4
    assert payloads == {"request": b"", "response": b"hello", "revisit": None, "resource": b"one\r\n\r\ntwo"}
    digests = {r["record_type"]: (r["payload_bytes"], r["payload_digest"]) for r in found}
    assert digests["response"] == (5, "VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N")
    assert digests["revisit"] == (None, "ABC")


def test_index_line():
    line = index_line("https://www.Example.org/A b", "2024-01-02T03:04:05Z", 7, 9)
    assert line.startswith('org,example)/a%20b 20240102030405 {"url": "https://www.Example.org/A%20b"')
    assert index_line(None, "2024-01-02T03:04:05Z", 7, 9).startswith("about:blank 2024")
