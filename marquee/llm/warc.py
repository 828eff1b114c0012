"""WARC derivatives: for each archived response a metadata record and a plain-text conversion.

Both refer to the response by its record identifier and keep its target address and date. The
metadata record lists the response's status, headers and payload digest with what the page says
about itself; the conversion holds the readable text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm._common import pieces

# Comments and elements without readable text; an unclosed one runs to the end.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|title)\b[^<>]*>"
                    r".*?(?:</\1\s*>|\Z)", re.I | re.S)
BLOCK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|section|article|header|"
                   r"footer|nav|main|aside|form|pre|blockquote|figure|body)\b"
                   r"""(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>""", re.I)
TAG = re.compile(r"""<[a-zA-Z/!?](?:[^<>"']|"[^"<]*"|'[^'<]*')*+>|</?[a-zA-Z][^<>]*>""")
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
TITLE = re.compile(r"<title\b[^<>]*>(.*?)</title", re.I | re.S)
LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*[\"']?([^\"'\s<>]+)", re.I)
CHARSET = re.compile(r"""\bcharset\s*=\s*["']?([\w.:-]+)""", re.I)

RECORD = ("source_id {key}, record_id string, record_type string, refers_to string, "
          "target_uri string, headers string, block string, block_digest string, "
          "payload_digest string, n_links int")


def readable_text(page: str) -> str:
    """The text a reader sees: blocks on lines of their own, entities resolved."""
    text = TAG.sub("", BLOCK.sub("\n", HIDDEN.sub(" ", page)))
    text = BLANKS.sub(" ", html.unescape(text).replace("\r", "\n"))
    return LINES.sub("\n", text).strip()


def digest(data: bytes) -> str:
    """A labelled digest as WARC headers carry it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def one_line(value: str) -> str:
    return " ".join(value.split())


def decode(page: bytes, http_headers: str) -> str:
    """The page's text by the charset of its Content-Type header, or else of its beginning, or else
    UTF-8. Bytes that do not fit become replacement characters."""
    named = CHARSET.search(http_headers) or CHARSET.search(page[:1024].decode("ascii", "replace"))
    try:
        return page.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, ValueError):
        return page.decode("utf-8", "replace")


def derive(record_id: str, uri: str, date: str, http_headers: str, page: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    source, payload = digest(page), decode(page, http_headers)
    title, language = TITLE.search(payload), LANGUAGE.search(payload)
    links = list(dict.fromkeys(html.unescape(x) for x in LINK.findall(payload)))
    fields = [("source-payload-digest", source)]
    status, *headers = http_headers.splitlines() or [""]
    fields += [("source-status", status)] if status else []
    fields += [(f"source-header-{k.strip().lower()}", v) for k, sep, v in
               (h.partition(":") for h in headers) if sep]
    fields += [("title", html.unescape(title[1]))] if title else []
    fields += [("language", language[1])] if language else []
    fields += [("outlink", link) for link in links]
    blocks = {"metadata": ("application/warc-fields",
                           "".join(f"{k}: {one_line(v)}\r\n" for k, v in fields)),
              "conversion": ("text/plain; charset=utf-8", readable_text(payload))}
    ids = {kind: uuid.uuid5(uuid.NAMESPACE_URL, f"{record_id} {kind}").urn for kind in blocks}
    out = []
    for kind, (content_type, block) in blocks.items():
        data = block.encode()
        other = "conversion" if kind == "metadata" else "metadata"
        named = [("WARC-Type", kind), ("WARC-Record-ID", f"<{ids[kind]}>"),
                 ("WARC-Refers-To", f"<{record_id}>"), ("WARC-Concurrent-To", f"<{ids[other]}>"),
                 ("WARC-Target-URI", one_line(uri)), ("WARC-Date", date),
                 ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type),
                 ("Content-Length", str(len(data)))]
        text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named if v)
        out.append((ids[kind], kind, record_id, uri, text, block, digest(data), source,
                    len(links)))
    return out


def derivative_records(responses: DataFrame) -> DataFrame:
    """Two records for each response, a ``metadata`` and a ``conversion``.

    ``responses`` has source_id (any key, kept), record_id (the response's identifier, a URN),
    target_uri, date, http_headers (status line and headers) and payload (the page, binary or text).
    The payload's digest is that of its bytes, whatever their charset. A NULL counts as empty; a response without identifier gets one from its address, date and payload. Repeated
    responses give repeated records.
    """
    names = ["record_id", "target_uri", "date", "http_headers", "payload"]
    schema = RECORD.format(key=responses.schema["source_id"].dataType.simpleString())
    columns = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for part in pieces(batch, "payload"):
                rows, given = [], batch.slice(part.start, part.stop - part.start)
                for one in zip(*(given.column(n).to_pylist() for n in names)):
                    record_id = one[0] or uuid.uuid5(
                        uuid.NAMESPACE_URL, "\n".join([*one[1:3], digest(one[4])])).urn
                    rows += derive(record_id, *one[1:])
                out = list(zip(*rows))
                twice = pa.array([i // 2 for i in range(len(rows))], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [given.column("source_id").take(twice), *(pa.array(c, pa.string()) for c in out[:-1]),
                     pa.array(out[-1], pa.int32())], names=columns)

    filled = [F.coalesce(F.make_valid_utf8(F.col(n).cast("string")), F.lit("")).alias(n)
              for n in names[:-1]]
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    return responses.select("source_id", *filled, payload.alias("payload")).mapInArrow(run, schema)


def record_text() -> F.Column:
    """A derived record as it stands in a WARC file."""
    return F.concat("headers", F.lit("\r\n"), "block", F.lit("\r\n\r\n"))
