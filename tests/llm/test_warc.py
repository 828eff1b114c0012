import base64
import hashlib

from marquee.llm import warc

PAGE = """<html lang="en"><head><title>A &amp; B</title><style>p{}</style></head><body>
<script>var t="</p>";</script><!-- x --><h1>Head</h1><p class="a > b">One&nbsp;two<br>three
<a href="/x?a=1&amp;b=2">link</a></p><ul><li>1</li><li>2 &lt; 3</li></ul>"""
SCHEMA = ("source_id long, record_id string, target_uri string, date string, "
          "http_headers string, payload string, block string")


def test_records_link_to_their_response(spark):
    row = (7, "urn:uuid:1", "http://a/", "2026-01-01T00:00:00Z",
           "HTTP/1.1 200 OK\r\nServer: s\r\nX-A: b: c", PAGE, "other")
    out = {r.record_type: r for r in
           warc.derivative_records(spark.createDataFrame([row], SCHEMA)).collect()}
    text = out["conversion"]
    assert text.block == "Head\nOne two\nthree\nlink\n1\n2 < 3"
    want = "sha1:" + base64.b32encode(hashlib.sha1(text.block.encode()).digest()).decode()
    assert text.block_digest == want and f"WARC-Block-Digest: {want}\r\n" in text.headers
    assert f"Content-Length: {len(text.block.encode())}\r\n" in text.headers
    lines = out["metadata"].block.split("\r\n")
    assert {"source-status: HTTP/1.1 200 OK", "source-header-server: s", "source-header-x-a: b: c",
            "title: A & B", "language: en", "outlink: /x?a=1&b=2",
            f"source-payload-digest: {text.payload_digest}"} < set(lines)
    for record in out.values():
        assert record.source_id == 7 and record.refers_to == "urn:uuid:1"
        assert "WARC-Refers-To: <urn:uuid:1>\r\n" in record.headers
        assert "WARC-Target-URI: http://a/\r\n" in record.headers
    assert f"WARC-Concurrent-To: <{text.record_id}>" in out["metadata"].headers


def test_nulls_repeats_and_no_rows(spark):
    rows = [(None,) * 7, (1, None, None, None, None, "<p>x", None)] * 2
    out = warc.derivative_records(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 8 and all(r.refers_to.startswith("urn:uuid:") for r in out)
    assert warc.derivative_records(spark.createDataFrame([], SCHEMA)).count() == 0


def test_broken_pages_end():
    for page in ("<!--" * 50_000, "<a" * 100_000, "<script>" * 50_000, '<a "' * 50_000, "<" * 99_999):
        warc.derive("urn:x", "", "", "", page.encode())
    assert warc.readable_text("a <b c") == "a <b c"


def test_payloads_in_other_charsets(spark):
    page = "<title>Café</title><p>naïve".encode("latin-1")
    headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset="
    rows = [(1, headers + "ISO-8859-1", page), (2, "", b'<meta charset="latin-1">' + page), (3, headers + "none", page)]
    responses = spark.createDataFrame(rows, "source_id long, http_headers string, payload binary") \
        .selectExpr("*", "'urn:x' AS record_id", "'' AS target_uri", "'' AS date")
    out = {(r.source_id, r.record_type): r for r in warc.derivative_records(responses).collect()}
    assert [out[i, "conversion"].block for i in (1, 2, 3)] == ["naïve", "naïve", "na\ufffdve"]
    assert out[1, "metadata"].payload_digest == warc.digest(page)
    assert "title: Café\r\n" in out[1, "metadata"].block
    # Text columns can hold bytes that are not UTF-8, too.
    assert warc.derivative_records(responses.withColumn("payload", responses.payload.cast("string"))).count() == 6
