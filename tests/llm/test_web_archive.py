import base64
import glob
import gzip
import hashlib

import pytest

from sparkeda.llm import web_archive
from sparkeda.sources.workspace import run_dir


def test_round_trip(spark):
    # Pages made up for the test.
    pages = [(5, "http://a", "<p>same</p>"), (3, "http://b", "<p>same</p>"), (9, None, None), (8, "http://c", ""), (None, "http://d", "<p>same</p>"), (1, "http://e\r\nX: y", "\r\n\r\n0\r\n\r\nWARC/1.1 é" * 9000)]
    path = run_dir(spark, "archive-test")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in web_archive.read_archives(spark, path).collect()}
    assert len(found) == len(pages) and not any(r.problem for r in found.values())
    for page, _, html in pages:
        raw = (html or "").encode()
        assert found[page].payload_bytes == len(raw)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert found[page].payload in (raw, None)
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 8), 8: ("response", None), None: ("revisit", 3), 1: ("response", None)
    }
    raw = b"".join(gzip.open(f).read() for f in glob.glob(f"{path}/part-*"))
    assert raw.count(b"WARC-Type: continuation") > 5


def test_missing_segments():
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n0\r\n\r\n"
    parts = [{"segment": i + 1, "total": None, "record_type": "response", "block": b} for i, b in enumerate((block[:50], block[50:55], block[55:]))]
    parts[2]["total"] = len(block)
    assert web_archive.reassemble(parts[::-1]) == (3, b"abc")
    for broken in (parts[:2], parts[1:], [*parts[:2], parts[2] | {"total": 7}], [parts[0], parts[2]]):
        with pytest.raises(ValueError):
            web_archive.reassemble(broken)
