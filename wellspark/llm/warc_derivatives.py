"""WARC derivatives: metadata and plain-text conversion records made from response records.

Each response gives two records that refer to it by its record id. The
conversion record holds the page's plain text, the metadata record describes
source and text and names the conversion record. The response's own headers
are carried over, with its payload digest, so a derivative can be traced and
checked without the source file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.common import read_table
from wellspark.llm.html_text import page_text, page_title

#: Response headers that derived records repeat under a name of their own.
SOURCE_HEADERS = {
    "WARC-Target-URI": "WARC-Target-URI",
    "WARC-Date": "WARC-Refers-To-Date",
    "WARC-Payload-Digest": "WARC-Source-Payload-Digest",
    "WARC-IP-Address": "WARC-IP-Address",
    "WARC-Warcinfo-ID": "WARC-Warcinfo-ID",
}
_SCHEMA = (
    "key long, warc_type string, record_id string, refers_to string, target_uri string, "
    "source_digest string, block_digest string, content_length long, headers string, content string"
)


def sha1_digest(block: bytes) -> str:
    """A digest the way WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _record_id(*parts: object) -> str:
    """An id that stays the same when a record is made again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _one_line(value: object) -> str:
    return " ".join(str(value).split())


def derive(key: int | None, source: dict[str, str | None], body: bytes | None, created: str) -> list[tuple]:
    """The metadata and the conversion record of one response (rows of the result)."""
    payload = body or b""
    html = payload.decode("utf-8", "replace")
    source = {name: _one_line(value) for name, value in source.items() if value is not None}
    source.setdefault("WARC-Payload-Digest", sha1_digest(payload))
    response = source.get("WARC-Record-ID") or _record_id("response", key, source.get("WARC-Target-URI"), source["WARC-Payload-Digest"])
    text = page_text(html).encode()
    ids = {kind: _record_id(kind, response) for kind in ("metadata", "conversion")}
    fields = {
        "title": page_title(html),
        "sourceLength": len(payload),
        "sourceDigest": source["WARC-Payload-Digest"],
        "textLength": len(text),
        "textDigest": sha1_digest(text),
        "conversionRecord": ids["conversion"],
    }
    described = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields.items()).encode()
    records = []
    for kind, content_type, block in (
        ("metadata", "application/warc-fields", described),
        ("conversion", "text/plain; charset=utf-8", text),
    ):
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Date": created,
            "WARC-Refers-To": response,
            **{own: source[name] for name, own in SOURCE_HEADERS.items() if name in source},
            "WARC-Block-Digest": sha1_digest(block),
            "Content-Type": content_type,
            "Content-Length": len(block),
        }
        head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items())
        records.append(
            (key, kind, ids[kind], response, source.get("WARC-Target-URI"), source["WARC-Payload-Digest"],
             headers["WARC-Block-Digest"], len(block), head, block.decode())
        )
    return records


def derivatives(responses: DataFrame, key: str, payload: str, headers: Column, created: str) -> DataFrame:
    """Two rows per response: its metadata record and its conversion record.

    ``headers`` is a map of the response's WARC headers; a response without a
    record id or payload digest gets both from its content. ``created`` is the
    WARC-Date of the new records. ``headers`` and ``content`` of a row,
    joined by an empty line, are the record as it stands in a file. A NULL
    payload is an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sources, bodies = (c.to_pylist() for c in batch.columns)
            for at in range(0, len(keys), 500):
                made = [
                    record
                    for k, s, b in zip(keys[at : at + 500], sources[at : at + 500], bodies[at : at + 500])
                    for record in derive(k, dict(s or {}), b, created)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names=names)

    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    types = [pa.int64() if c.endswith(" long") else pa.string() for c in _SCHEMA.split(", ")]
    source = responses.select(responses[key].cast("long").alias("key"), headers.alias("headers"), responses[payload].cast("binary").alias("body"))
    return source.mapInArrow(run, _SCHEMA).withColumnRenamed("key", key)


def warc_derivatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and conversion records of every crawled page."""
    pages = read_table(spark, folder, "pages")
    headers = F.create_map(F.lit("WARC-Target-URI"), F.col("url"))
    return derivatives(pages, "page_id", "html", headers, created="2026-01-01T00:00:00Z")
