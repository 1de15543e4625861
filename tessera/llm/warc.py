"""Derive metadata and plain-text records from archived web responses.

Input is one WARC response record per row.  Each gives a ``metadata`` record with the
source's headers and digests and, where the payload is text, a ``conversion`` record
with the plain text.  Both refer to the source by its identifier.  New identifiers
follow from the source's, so a repeated task writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.html_blocks import leaf_blocks

Headers = list[tuple[str, str]]


class Response(NamedTuple):
    headers: Headers        # of the WARC record
    status: str
    http_headers: Headers
    payload: bytes          # as transferred


def parse_headers(lines: list[str]) -> Headers:
    """Named fields; a line that begins with white space continues the field before."""
    found: Headers = []
    for line in lines:
        if line[:1] in " \t" and found:
            found[-1] = (found[-1][0], f"{found[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            found.append((name.strip(), value.strip()))
    return found


def field(headers: Headers, name: str, default: str = "") -> str:
    """The first value of a field, whatever its case."""
    return next((v for n, v in headers if n.lower() == name.lower()), default)


def parse_response(record: bytes) -> Response:
    """Read a response record; ValueError tells what is wrong with any other."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = parse_headers(lines)
    if not version.startswith("WARC/") or not gap:
        raise ValueError("not a WARC record")
    if field(headers, "WARC-Type").lower() != "response":
        raise ValueError("not a response record")
    if not field(headers, "WARC-Record-ID"):
        raise ValueError("no record identifier")
    length = field(headers, "Content-Length")
    if not length.isdecimal() or int(length) > len(rest):
        raise ValueError("wrong content length")
    head, _, payload = rest[:int(length)].partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return Response(headers, status, parse_headers(lines), payload)


def unchunked(data: bytes) -> bytes:
    """Join the chunks of a chunked transfer; data that ends early keeps what is there."""
    parts, at = [], 0
    while match := re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r?\n").match(data, at):
        size = int(match[1], 16)
        if not size:
            break
        parts.append(data[match.end():match.end() + size])
        at = match.end() + size
    return b"".join(parts) if parts else data


# How to undo each content encoding that can be undone.
UNPACK = {"": bytes, "identity": bytes, "gzip": gzip.decompress, "x-gzip": gzip.decompress, "deflate": zlib.decompress}


def payload_text(response: Response) -> str | None:
    """The plain text of an HTML or text payload; None for other kinds and for
    payloads that are broken or packed in an unknown way."""
    kind = field(response.http_headers, "Content-Type", "text/html").lower()
    if not re.match(r"text/|application/xhtml", kind):
        return None
    data = response.payload
    if field(response.http_headers, "Transfer-Encoding").lower() == "chunked":
        data = unchunked(data)
    try:
        for packing in reversed(field(response.http_headers, "Content-Encoding").lower().split(",")):
            data = UNPACK[packing.strip()](data)
    except (KeyError, OSError, EOFError, zlib.error):
        return None
    named = re.search(r"charset=[\"']?([\w-]+)", kind) or re.search(r"<meta[^>]+charset=[\"']?([\w-]+)", data[:2048].decode("latin-1"), re.I)
    try:
        text = data.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        text = data.decode("utf-8", "replace")
    if not re.match(r"text/html|application/xhtml", kind):
        return text
    return "\n".join(b.text for b in leaf_blocks(text) if not any(tag in ("head", "title") for tag, _ in b.path))


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(headers: Headers, content: bytes) -> bytes:
    """A whole record; records written one after another make a WARC file."""
    fields = [*headers, ("WARC-Block-Digest", digest(content)), ("Content-Length", str(len(content)))]
    return "".join(["WARC/1.1\r\n", *(f"{n}: {v}\r\n" for n, v in fields), "\r\n"]).encode() + content + b"\r\n\r\n"


def derived_id(source: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"


def derive(response: Response) -> Iterator[tuple[str, str, bytes, str | None]]:
    """(type, identifier, record, text) of the metadata and conversion records of a response."""
    source = field(response.headers, "WARC-Record-ID")
    kept = [(n, v) for n in ("WARC-Target-URI", "WARC-Date") if (v := field(response.headers, n))]
    text = payload_text(response)
    ids = {kind: derived_id(source, kind) for kind in ("metadata", "conversion")}

    def headers(kind: str, content_type: str) -> Headers:
        return [("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Refers-To", source), *kept, ("Content-Type", content_type)]

    stated = field(response.headers, "WARC-Payload-Digest")
    about = [*((f"source-{n}", v) for n, v in response.headers), ("http-status", response.status),
             *((f"http-{n}", v) for n, v in response.http_headers), ("payload-digest", digest(response.payload))]
    if stated.lower().startswith("sha1:"):
        about.append(("payload-digest-agrees", str(stated[5:].upper() == digest(response.payload)[5:]).lower()))
    if text is not None:
        about.append(("conversion", ids["conversion"]))
    fields = "".join(f"{n}: {v}\r\n" for n, v in about)
    yield "metadata", ids["metadata"], record_bytes(headers("metadata", "application/warc-fields"), fields.encode()), None
    if text is not None:
        yield "conversion", ids["conversion"], record_bytes(headers("conversion", "text/plain; charset=utf-8"), text.encode("utf-8", "replace")), text


def derivatives(responses: DataFrame, id_column: str, record_column: str = "record") -> DataFrame:
    """Metadata and conversion records of all responses.

    Returns the id, ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``source_digest`` (the
    payload digest that the source states), ``text`` (of conversions), ``record`` (the whole new
    record) and ``problem``.  A record that is null or no readable response gives one row
    with only the id and ``problem``.  Repeated rows each give their records, with equal
    identifiers.  An empty table gives an empty result.
    """
    names = ["id", "warc_type", "record_id", "refers_to", "target_uri", "source_digest", "text", "record", "problem"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                out = []
                for i, record in enumerate(batch.column(1).slice(first, 256).to_pylist(), first):
                    try:
                        response = parse_response(record or b"")
                        made = list(derive(response))
                        shared = [field(response.headers, n) or None for n in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Payload-Digest")]
                        out += [(i, kind, new, *shared, text, data, None) for kind, new, data, text in made]
                    except ValueError as error:
                        out.append((i, *[None] * 7, str(error)))
                at, *rest = zip(*out)
                kinds = [pa.string()] * 6 + [pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at))] + [pa.array(c, k) for c, k in zip(rest, kinds)], names=names)

    kind = responses.schema[id_column].dataType.simpleString()
    return responses.select(id_column, record_column).mapInArrow(
        run, f"id {kind}, warc_type string, record_id string, refers_to string, target_uri string, source_digest string, "
             "text string, record binary, problem string").withColumnRenamed("id", id_column)
