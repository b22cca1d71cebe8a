"""WARC archives of pages, written and read as records in chunks.

Writing: each task writes one archive, a gzip member per record.  Of pages with
equal payloads one is stored as a response, the others as revisits that refer to it.

Reading: an archive becomes a table with a row per chunk of a record's payload:
the record's identifier, the chunk's number, its bytes, and the size and SHA-256 of
the payload up to its end.  A record is never held as a whole, however large; its
last chunk carries the digest of all of it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import saved
from tidemart.llm.shared_files import new_file, new_folder, open_file

CHUNK_BYTES = 1 << 20
#: Smaller payloads are stored each time: a revisit record would take as much room.
LEAST_REVISITED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
CHUNKS = (
    "page_id long, chunk int, last boolean, record_type string, refers_to long, stored_digest string, "
    "payload_bytes long, payload_digest string, data binary"
)


def record_plan(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) plus the payload's digest and ``first_page``, the page whose response holds it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    first = digests.where(F.col("size") >= LEAST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n"))
    again = digests.join(first.where("n > 1").drop("n"), "digest").where("page_id > first_page").select("page_id", "first_page").distinct()
    return pages.select("page_id", "url", "html").join(again, "page_id", "left").withColumn("digest", F.sha2(payload, 256))


def record_head(page_id: int, url: str | None, size: int, digest: str, first_page: int | None, date: str) -> bytes:
    """The WARC header of a page and the HTTP header that begins its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first_page is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([] if first_page is None else [f"WARC-Refers-To: <{RECORD_ID}{first_page}>", f"WARC-Profile: {REVISIT_PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if first_page is None else 0)}",
    ]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(pages: DataFrame, date: str = "2024-01-01T00:00:00Z", folder: str | None = None) -> DataFrame:
    """Writes one record per page; returns the archives, one row per file: ``file`` and ``n_records``.

    A null html is an empty payload.  Rows that repeat a page_id are stored each.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        with new_file(folder, ".warc.gz") as (address, out):
            for batch in batches:
                html = batch.column("html").cast(pa.large_binary())
                for page_id, url, digest, first_page, payload in zip(
                    *(batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "first_page")), html, strict=True
                ):
                    body = memoryview(payload.as_buffer()) if payload.is_valid else memoryview(b"")
                    member = zlib.compressobj(4, zlib.DEFLATED, 31)
                    out.write(member.compress(record_head(page_id, url, len(body), digest, first_page, date)))
                    for at in range(0, len(body) if first_page is None else 0, CHUNK_BYTES):
                        out.write(member.compress(body[at : at + CHUNK_BYTES]))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    n += 1
        yield pa.RecordBatch.from_pydict({"file": [address], "n_records": pa.array([n], pa.int64())})

    return saved(record_plan(pages).mapInArrow(write, "file string, n_records long")).where("n_records > 0")


class Inflated:
    """The contents of an archive's gzip members as one stream, inflated in steps of ``CHUNK_BYTES`` at most."""

    def __init__(self, file):
        self.file, self.member, self.packed, self.data = file, zlib.decompressobj(31), b"", bytearray()

    def more(self) -> bool:
        if self.member.eof:
            self.packed, self.member = self.member.unused_data or self.packed, zlib.decompressobj(31)
        self.packed = self.packed or self.file.read(CHUNK_BYTES)
        if not self.packed:
            return False
        self.data += self.member.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.member.unconsumed_tail
        return True

    def head(self) -> dict[str, str] | None:
        """The fields of the header that comes next, with its first line as ""; None at the end."""
        while (end := self.data.find(b"\r\n\r\n")) < 0:
            if not self.more():
                return None
        first, *lines = self.data[:end].decode().split("\r\n")
        del self.data[: end + 4]
        self.head_bytes = end + 4
        return {"": first} | {k.lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in chunks; an empty chunk if ``size`` is 0."""
        while True:
            now = min(size, CHUNK_BYTES)
            while len(self.data) < now:
                if not self.more():
                    raise EOFError("the archive ends within a record")
            yield bytes(self.data[:now])
            del self.data[:now]
            size -= now
            if not size:
                return


def page_number(record_id: str | None) -> int | None:
    return None if record_id is None else int(record_id.strip("<>").removeprefix(RECORD_ID))


def read_chunks(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The records of the archives in chunks, as described above.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the chunk's end.
    A revisit has one chunk without data; its size and digest are those of the
    payload it refers to.  ``with_data=False`` leaves ``data`` null.
    """

    def chunks(file: str) -> Iterator[tuple]:
        with open_file(file) as packed:
            stream = Inflated(packed)
            while (record := stream.head()) is not None:
                http = stream.head()
                page, kind = page_number(record["warc-record-id"]), record["warc-type"]
                stored, refers = record["warc-payload-digest"].removeprefix("sha256:"), page_number(record.get("warc-refers-to"))
                left = int(record["content-length"]) - stream.head_bytes
                if kind == "revisit":
                    yield page, 0, True, kind, refers, stored, int(http["content-length"]), stored, None
                else:
                    so_far, size = hashlib.sha256(), 0
                    for number, data in enumerate(stream.take(left)):
                        so_far.update(data)
                        size += len(data)
                        yield page, number, size == left, kind, refers, stored, size, so_far.hexdigest(), data if with_data else None
                if b"".join(stream.take(4)) != b"\r\n\r\n":
                    raise ValueError(f"record {page} in {file} is longer than its header says")

    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows, held = [], 0
                for row in chunks(file):
                    rows.append(row)
                    held += len(row[-1] or b"") + 200
                    if held > 4 * CHUNK_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("file").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)


def records(archives: DataFrame) -> DataFrame:
    """One row per record: page_id, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    whole = read_chunks(archives, with_data=False).where("last")
    return whole.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
