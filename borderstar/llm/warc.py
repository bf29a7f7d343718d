"""Web archives (WARC 1.1) written from and read into a table of payload chunks.

A record of any size passes through the workers as rows of one record identifier and rising chunk numbers, so no worker
holds a whole payload: the writer sends each chunk through the record's own gzip member, and the reader yields a row as
soon as it has read a chunk. Every row of the reader carries the length and digest of the payload up to that chunk; the
last row of a record has those of all of it.

Payloads that occur more than once are stored once: the page with the smallest identifier holds the response, the others
are revisits that refer to it.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderstar.llm.staging import frame, staged, whole_numbers
from borderstar.operators.joins import broadcast_if_bounded

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
#: Shorter payloads are always stored, as a revisit would take about as much room.
MIN_REVISIT_BYTES = 100
#: Rows of repeated payloads (32 characters and a number each) that may be sent to all executors.
MAX_SENT_PAYLOADS = 300_000
#: Rows and bytes that the reader gathers before it hands them on.
HELD_ROWS, HELD_BYTES = 4096, 4 << 20

RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, chunk_no long, chunk binary, "
    "payload_bytes long, payload_digest string, is_last boolean, intact boolean"
)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The rows that ``write_archives`` writes: one per chunk of each page's payload, in order; revisits have one empty chunk."""
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b"").cast("binary"))
    measured = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("digest"),
    )
    first = F.min("page_id").alias("first_page")
    repeated = staged(
        measured.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(first, F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    refers_to = F.when(F.col("page_id").isNull() | (F.col("first_page") < F.col("page_id")), F.col("first_page"))
    known = measured.join(broadcast_if_bounded(repeated, max_rows=MAX_SENT_PAYLOADS), "digest", "left").withColumn("refers_to", refers_to)
    last = F.when(F.col("refers_to").isNull(), F.floor((F.greatest("payload_bytes", F.lit(1)) - 1) / chunk_bytes)).otherwise(0)
    return known.withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        "page_id", "url", "payload_bytes", "digest", "refers_to", "chunk_no",
        F.when(F.col("refers_to").isNull(), F.substring("payload", (F.col("chunk_no") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes))).alias("chunk"),
    )


def record_id(page_id: int | None, digest: str) -> str:
    """Names a record after its page and payload, so that a repeated write gives the same name."""
    return f"urn:page:{'' if page_id is None else page_id}:{digest[:32]}"


def _fields(first_line: str, fields: dict[str, str]) -> bytes:
    return "".join([first_line, "\r\n", *(f"{name}: {value}\r\n" for name, value in fields.items()), "\r\n"]).encode("utf-8", "replace")


def _page_head(page_id: int | None, url: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """The WARC and HTTP headers of a page's record."""
    http = _fields("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(size)})
    own = record_id(page_id, digest)
    # Control characters and blanks in an address would end the field or the line.
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]|{}\\^`\"<>", encoding="utf-8", errors="replace") if url else own
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{own}>", "WARC-Date": date, "WARC-Target-URI": target}
    if refers_to is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{record_id(refers_to, digest)}>", "WARC-Profile": _PROFILE}
    length = len(http) + (size if refers_to is None else 0)
    fields |= {"WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(length)}
    return _fields("WARC/1.1", fields) + http


class _Archive:
    """One archive file, written record by record; each record is a gzip member of its own."""

    def __init__(self, folder: str, date: str, level: int):
        self.path, self.level, self.records, self.size = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", level, 0, 0
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.file, self.member = store.open_output_stream(path, compression=None), None
        about = b"format: WARC File Format 1.1\r\n"
        self.begin(_fields("WARC/1.1", {
            "WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date,
            "Content-Type": "application/warc-fields", "Content-Length": str(len(about)),
        }) + about)

    def _put(self, data: bytes) -> None:
        self.file.write(data)
        self.size += len(data)

    def begin(self, head: bytes) -> None:
        self.end()
        self.member = zlib.compressobj(self.level, zlib.DEFLATED, 31)
        self.add(head)

    def add(self, chunk: bytes) -> None:
        self._put(self.member.compress(chunk))

    def end(self) -> None:
        if self.member:
            self._put(self.member.compress(b"\r\n\r\n") + self.member.flush())
            self.member, self.records = None, self.records + 1

    def close(self) -> tuple[str, int, int]:
        self.end()
        self.file.close()
        return self.path, self.records, self.size


def write_archives(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES, archive_bytes: int = ARCHIVE_BYTES, level: int = 4) -> DataFrame:
    """Writes one record for each row of ``pages(page_id, url, html, ...)`` to gzipped archives in ``folder``.

    Returns the list of archives: ``path, n_records, n_bytes``. Only these count: a task that was lost or run twice may leave
    further files in the folder, which are on no list. ``folder`` must be a place that all executors reach: a mounted folder, or
    an address that Arrow's file systems know. An archive is closed once it holds ``archive_bytes``.

    Among pages with equal payloads of at least 100 bytes the one with the smallest page_id is the response and the others are
    revisits; a page_id that occurs twice with the same payload is a response twice. Null html is an empty payload. A page
    without a page_id is never referred to. A page without an address has its record's name as address.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = None
        for batch in batches:
            rows = zip(
                whole_numbers(batch["page_id"]), batch["url"].tolist(), batch["payload_bytes"].tolist(), batch["digest"].tolist(),
                whole_numbers(batch["refers_to"]), batch["chunk_no"].tolist(), batch["chunk"].tolist(),
            )
            for page_id, url, size, digest, refers_to, chunk_no, chunk in rows:
                if chunk_no == 0:
                    if archive and archive.size >= archive_bytes:
                        yield frame([archive.close()], schema)
                        archive = None
                    archive = archive or _Archive(folder, date, level)
                    archive.begin(_page_head(page_id, url, size, digest, refers_to, date))
                if chunk:
                    archive.add(chunk)
        if archive:
            yield frame([archive.close()], schema)

    schema = "path string, n_records long, n_bytes long"
    return staged(page_chunks(pages, chunk_bytes).mapInPandas(write, schema), "archive-list")


def _header(file: BinaryIO) -> dict[str, str]:
    """The named fields up to the next empty line, names in lower case; folded lines belong to the field before."""
    fields: dict[str, str] = {}
    name = ""
    while line := file.readline().rstrip(b"\r\n"):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def records_of(file: BinaryIO, chunk_bytes: int = CHUNK_BYTES, content: bool = True) -> Iterator[tuple]:
    """The rows of ``read_archives`` for one opened archive, gzipped or plain."""
    file = io.BufferedReader(file, 1 << 18)
    if file.peek(2)[:2] == b"\x1f\x8b":
        file = io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 18)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = _header(file)
        kind, left = fields.get("warc-type"), int(fields["content-length"])
        http: dict[str, str] = {}
        if fields.get("content-type", "").startswith("application/http"):
            block = io.BytesIO()
            while left and (line := file.readline(left)):
                left -= len(line)
                block.write(line)
                if line in (b"\r\n", b"\n"):
                    break
            block.seek(0)
            block.readline()
            http = _header(block)
        stated = fields.get("warc-payload-digest", "").removeprefix("sha256:") if "sha256:" in fields.get("warc-payload-digest", "") else None
        names = [fields.get(n, "").strip("<>") or None for n in ("warc-record-id", "warc-target-uri", "warc-refers-to")]
        about = (names[0], kind, names[1], names[2])
        if kind == "revisit":
            size = http.get("content-length")
            yield (*about, 0, None, int(size) if size else None, stated, True, None)
            file.read(left)
            continue
        digest, seen, number = hashlib.sha256(), 0, 0
        while True:
            chunk = file.read(min(chunk_bytes, left))
            if left and not chunk:
                raise EOFError(f"record {names[0]} ends before its stated length")
            digest.update(chunk)
            seen, left = seen + len(chunk), left - len(chunk)
            found = digest.hexdigest()
            intact = None if left or stated is None else found == stated
            yield (*about, number, chunk if content else None, seen, found, not left, intact)
            number += 1
            if not left:
                break


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, content: bool = True) -> DataFrame:
    """Reads the archives whose addresses are in the column ``path`` into rows of payload chunks.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to`` (a record_id), ``chunk_no`` from 0, ``chunk`` (null without
    ``content``), ``payload_bytes`` and ``payload_digest`` (SHA-256 in hexadecimal) up to this chunk, ``is_last``, and ``intact``: on
    the last row, whether the digest is the one that the record states (null if it states none). A revisit has one row, with
    the length and digest that it states. An archive that ends within a record, or holds something else, fails the read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as file:
                for row in records_of(file, chunk_bytes, content):
                    rows.append(row)
                    held += len(row[5] or b"")
                    if len(rows) >= HELD_ROWS or held >= HELD_BYTES:
                        yield frame(rows, RECORDS)
                        rows, held = [], 0
            if rows:
                yield frame(rows, RECORDS)

    paths = archives.select("path")
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInPandas(read, RECORDS)


def page_records(archives: DataFrame) -> DataFrame:
    """What the archives hold of each page: length and digest of its payload, and whether it is a response or revisits another page."""
    page = {name: F.split_part(name, F.lit(":"), F.lit(3)).try_cast("long") for name in ("record_id", "refers_to")}
    return read_archives(archives, content=False).where("is_last AND record_type IN ('response', 'revisit')").select(
        page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page["refers_to"].alias("refers_to"), "intact"
    )
