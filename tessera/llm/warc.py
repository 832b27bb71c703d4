"""Derivatives of archived web responses: linked metadata and plain-text records.

Input rows are WARC ``response`` records: ``record_id``, ``target_uri``,
``date`` (as in the record's headers) and ``block``, the HTTP message as
bytes. Each gives a ``metadata`` record about the response and, if it is a
successful HTML or text response, a ``conversion`` record with its plain text.
Both keep the source's address and date and refer to its record id; the metadata
holds all HTTP headers. Text is taken from the body with its codings undone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.html_text import lines
from tessera.llm.texts import slices

SCHEMA = "record_id string, type string, refers_to string, target_uri string, date string, headers map<string,string>, content string"


def digest(data: bytes) -> str:
    """SHA-1 in base 32, the usual form of WARC digests."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_http(block: bytes) -> tuple[int, list[tuple[str, str]], bytes]:
    """Status (0 if unreadable), headers in order with lower-case names, and body of an HTTP message."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *rest = re.sub(r"\r\n[ \t]+", " ", head.decode("latin-1")).split("\r\n")
    status = re.match(r"HTTP/\S+ (\d{3})", first)
    if not status:
        return 0, [], block
    pairs = (x.partition(":") for x in rest if ":" in x)
    return int(status[1]), [(k.strip().lower(), " ".join(v.split())) for k, _, v in pairs], body


def join_chunks(data: bytes) -> bytes:
    """The body sent in chunks; what does not start with a chunk was joined before it was archived."""
    out, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n").match(data, at):
        at = size.end() + int(size[1], 16)
        out.append(data[size.end() : at])
        if not out[-1]:
            break
        at += 2
    return b"".join(out) if out else data


def decompress(data: bytes, coding: str) -> bytes | None:
    """The data before a content coding was applied, as far as it goes if cut off; null if it cannot be read."""
    if coding in ("", "identity") or not data:
        return data
    out = []
    try:
        if coding in ("gzip", "x-gzip"):
            while data.startswith(b"\x1f\x8b"):
                part = zlib.decompressobj(31)
                out.append(part.decompress(data))
                data = part.unused_data
            return b"".join(out) if out else data  # without the mark it was archived as plain data
        if coding == "deflate":
            # Some servers leave out the zlib header.
            wrapped = data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0
            return zlib.decompressobj(15 if wrapped else -15).decompress(data)
        if coding in ("br", "zstd"):
            with pa.CompressedInputStream(pa.BufferReader(data), {"br": "brotli"}.get(coding, coding)) as stream:
                while part := stream.read(1 << 16):
                    out.append(part)
            return b"".join(out)
    except (zlib.error, OSError):
        return b"".join(out) or None
    return None


def decoded(http: dict[str, str], body: bytes) -> bytes | None:
    """The body with transfer and content codings undone, the last applied first."""
    codings = [c.strip().lower() for name in ("content-encoding", "transfer-encoding") for c in http.get(name, "").split(",")]
    for coding in reversed(codings):
        body = join_chunks(body) if coding == "chunked" else decompress(body, coding)
        if body is None:
            return None
    return body


def derive_one(record_id: str, target_uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The derived records of one response. Their ids follow from the source's, so a repeated run gives the same."""
    block = block or b""
    status, fields, body = parse_http(block)
    http: dict[str, str] = {}
    for k, v in fields:
        http[k] = f"{http[k]}, {v}" if k in http and k.endswith("-encoding") else v
    source = {"WARC-Refers-To": record_id, "WARC-Target-URI": target_uri, "WARC-Date": date}
    kind = http.get("content-type", "")
    charset = re.search(r"charset=[\"']?([\w-]+)", kind, re.I)
    about = {"http-status": str(status), "content-type": kind, "payload-length": str(len(body)), "payload-digest": digest(body), "block-digest": digest(block)}
    described = [*about.items(), *((f"http-{k}", v) for k, v in fields)]
    texts = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in described))]
    readable = 200 <= status < 300 and re.match(r"text/|application/xhtml", kind, re.I)
    if readable and (body := decoded(http, body)) is not None:
        try:
            page = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            page = body.decode("utf-8", "replace")
        plain = page if kind.lower().startswith("text/plain") else "\n".join(x[0] for x in lines(page))
        texts.append(("conversion", "text/plain", plain))
    out = []
    for name, content_type, text in texts:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {record_id}')}>"
        data = text.encode()
        headers = {"WARC-Type": name, "WARC-Record-ID": own, **source, "WARC-Source-Payload-Digest": about["payload-digest"]}
        headers |= {"WARC-Block-Digest": digest(data), "Content-Type": content_type, "Content-Length": str(len(data))}
        out.append((own, name, record_id, target_uri, date, [(k, v) for k, v in headers.items() if v is not None], text))
    return out


def derive(responses: DataFrame) -> DataFrame:
    """Derived records of all responses; rows without a record id or with a null block give metadata of an empty block.

    Repeated responses give repeated records with equal ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.map_(pa.string(), pa.string()), pa.string()]
        for b in slices(batches, "block"):
            rows = [r for x in zip(*(c.to_pylist() for c in b.columns)) for r in derive_one(*x)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["record_id", "type", "refers_to", "target_uri", "date", "headers", "content"])

    rows = responses.select(F.coalesce("record_id", F.lit("")).alias("record_id"), "target_uri", "date", "block")
    return rows.mapInArrow(run, SCHEMA)


def write(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each partition, to a new folder."""
    lead = F.concat_ws("\r\n", F.lit("WARC/1.0"), *[F.concat(F.lit(f"{k}: "), F.col("headers")[k]) for k in (
        "WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Date", "WARC-Source-Payload-Digest", "WARC-Block-Digest", "Content-Type", "Content-Length")])
    text = F.concat(lead, F.lit("\r\n\r\n"), F.col("content"))
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
