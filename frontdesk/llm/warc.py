"""Web archives: writing pages as WARC files and reading them back as a table of payload chunks.

A payload is handled in pieces of bounded size on both sides.  The reader returns one row per record and chunk number, so
an oversized record never has to fit in memory, and every row carries the digest and size of the payload up to there.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontdesk.llm.tables import map_rows

CHUNK_BYTES = 1 << 18
#: Payloads from this size on are stored once; later captures refer to the stored one.
REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:page:{}>"

CHUNK_SCHEMA = ("record_id string, page_id bigint, url string, record_type string, refers_to bigint, chunk int, content binary, "
                "digest_so_far string, bytes_so_far bigint, last_chunk boolean")


def mark_revisits(pages: DataFrame, smallest: int = REVISIT_BYTES) -> DataFrame:
    """Add ``payload``, its ``digest`` and ``refers_to``: the page whose record holds the same payload, or null.

    Of equal payloads of at least ``smallest`` bytes the one with the largest ``page_id`` is stored.  A null html is an
    empty payload.
    """
    payloads = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    stored = (payloads.where(F.octet_length("payload") >= smallest).groupBy("digest")
              .agg(F.max("page_id").alias("stored_id"), F.min("page_id").alias("first_id"))
              .where("first_id < stored_id").select("digest", "stored_id"))
    other = F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id"))
    return payloads.join(stored, "digest", "left").withColumn("refers_to", other).drop("stored_id")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Iterator[bytes]:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    record_id = f"<{uuid.uuid4().urn}>" if page_id is None else _RECORD_ID.format(page_id)
    headers = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}",
               "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
               "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()]
    if url is not None:
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_RECORD_ID.format(refers_to)}", f"WARC-Profile: {_PROFILE}"]
        payload = b""
    yield "\r\n".join([*headers, f"Content-Length: {len(http) + len(payload)}"]).encode() + b"\r\n\r\n" + http
    for start in range(0, len(payload), CHUNK_BYTES):
        yield payload[start:start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record, one archive per partition, and return the archives' paths as ``path``.

    A page without an id gets a record with a name of its own, and always holds its payload.

    ``folder`` is a path or URI that all executors share.  Each attempt at a partition writes a file of its own and only
    the files of attempts that succeeded are listed, so lost executors leave no half-written archive in the result.
    """
    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        first = next(rows, None)
        if first is None:
            return
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for row in chain([first], rows):
                # One compressed member per record, so a reader can start at any of them.
                with gzip.GzipFile("", "wb", 3, out, 0) as member:
                    for part in _record(*row):
                        member.write(part)
        yield (f"{folder.rstrip('/')}/{name}",)

    columns = mark_revisits(pages).select("page_id", "url", "payload", "digest", "refers_to")
    return map_rows(columns, write, "path string").checkpoint()


def _store(path: str) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    return store, root.rstrip("/")


def _headers(stream: BinaryIO) -> dict[str, str] | None:
    """The header lines up to the next blank line, by lower-case name; None at the end of the file."""
    headers: dict[str, str] = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers if headers or line else None


def _page_of(record_id: str) -> int | None:
    """The page that a record is named after, if any."""
    scheme, _, number = record_id.strip("<>").rpartition(":")
    return int(number) if scheme == "urn:page" else None


def read_records(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The rows of ``CHUNK_SCHEMA`` for each record of an open archive; an empty payload has one empty chunk."""
    while (warc := _headers(stream)) is not None:
        if "warc-type" not in warc:
            continue  # the blank lines between records
        start = stream.tell()
        http = _headers(stream) or {}
        left = int(warc["content-length"]) - (stream.tell() - start)
        name = warc["warc-record-id"]
        page = name, _page_of(name), warc.get("warc-target-uri"), warc["warc-type"]
        if warc["warc-type"] == "revisit":
            digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield *page, _page_of(warc["warc-refers-to"]), 0, b"", digest, int(http["content-length"]), True
            continue
        digest, size, number = hashlib.sha1(), 0, 0
        while True:
            content = stream.read(min(chunk_bytes, left - size))
            if not content and size < left:
                raise EOFError(f"archive ends inside the record {name}")
            digest.update(content)
            size += len(content)
            yield *page, None, number, content, digest.hexdigest(), size, size == left
            if size == left:
                break
            number += 1


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All records of the archives at ``path``, one row per record and chunk number.

    ``digest_so_far`` and ``bytes_so_far`` cover the payload up to and including the row's ``content``, so the row with
    ``last_chunk`` describes all of it.  A revisit has one row with no content and the figures of the payload it stands for.
    Each partition of ``archives`` is one task; ``write_archives`` returns one archive in each.
    """
    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            store, root = _store(path)
            with store.open_input_file(root) as compressed, gzip.GzipFile(fileobj=compressed) as stream:
                yield from read_records(stream, chunk_bytes)

    return map_rows(archives.select("path"), read, CHUNK_SCHEMA)
