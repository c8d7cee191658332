"""WARC archives: writing pages as records, and reading what damaged archives still hold.

Each record is a gzip member of its own. A reader that meets a record which fails its
checks looks for the next place where a valid member or a version line begins, goes on
from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gridmart.session import stored
from gridmart.sources.files import open_file

END = b"\r\n\r\n"
# Separates records in a compressed archive: a gzip member without content.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_BYTES = 1000

# Bytes of an archive that are read at a time, and bytes of payload in a batch of records.
PART = 1 << 18
BATCH_BYTES = 1 << 23
LONGEST_HEADER = 1 << 20
START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")

RECORDS = (
    "archive string, offset long, length long, record_type string, record_id string, refers_to string, "
    "target_uri string, payload binary, payload_bytes long, payload_digest string, problem string"
)


def header_line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def record_name(record: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.url_encode(record.cast("string")), F.lit(">"))


def record_bytes(refers_to: Column, record: Column, url: Column, payload: Column, digest: Column, date: str) -> Column:
    """A record up to the blank lines that end it. A revisit has the headers of the page, but no payload."""
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit("\r\n\r\n"),
    ).cast("binary")
    block = F.when(refers_to.isNull(), F.concat(http, payload)).otherwise(http)
    # A URL can't break out of its line: white space and control characters are written as escapes.
    address = F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        header_line("WARC-Type", F.when(refers_to.isNull(), "response").otherwise("revisit")),
        header_line("WARC-Record-ID", F.coalesce(record_name(record), F.lit("<urn:record:>"))),
        header_line("WARC-Date", F.lit(date)),
        header_line("WARC-Target-URI", address),
        header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        header_line("WARC-Refers-To", record_name(refers_to)),
        header_line("WARC-Profile", F.when(refers_to.isNotNull(), IDENTICAL_PAYLOAD)),
        header_line("Content-Type", F.lit("application/http; msgtype=response")),
        header_line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return F.concat(head.cast("binary"), block)


@F.pandas_udf(BinaryType())
def gzip_member(records: pd.Series) -> pd.Series:
    return records.map(lambda record: gzip.compress(record + END, mtime=0))


def write_archives(
    pages: DataFrame,
    folder: str,
    record: str = "page_id",
    url: str = "url",
    payload: str = "html",
    revisit_bytes: int = REVISIT_BYTES,
    compress: bool = True,
) -> None:
    """Write a WARC record for every row of ``pages`` to archives in the new ``folder``.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest id holds the payload and the others refer to it. A null payload counts as empty.
    Rows that repeat an id and its payload each get a whole record. A null URL is left out
    of its record, and so is a null id. Other columns are ignored.

    Every task writes one archive through Spark, so the folder can be in any store. The
    payloads are only shuffled where there are too many revisits to broadcast.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(record).alias("record"), F.col(url).cast("string").alias("url"), content.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= revisit_bytes).select("record", "digest")
    kept = large.groupBy("digest").agg(F.max("record").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    revisits = stored(
        large.join(kept, "digest").where("record < kept or record is null and kept is not null")
        .select(F.col("record").alias("again"), F.col("digest").alias("same"), "kept").distinct(),
        "revisits",
    )
    known = F.col("record").eqNullSafe(F.col("again")) & (F.col("digest") == F.col("same"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    whole = record_bytes(F.col("kept"), F.col("record"), F.col("url"), F.col("payload"), F.col("digest"), date)
    records = rows.join(revisits, known, "left").select(whole.alias("value"))
    if compress:
        records = records.select(gzip_member("value").alias("value"))
    # The text writer puts its separator after each record and leaves the bytes as they are.
    (
        records.select(F.col("value").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", (EMPTY_MEMBER if compress else END).decode("latin-1"))
        .text(folder)
    )


class Damaged(ValueError):
    """No valid record begins here."""


class Archive:
    """An open archive, read part by part."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size
        self.start, self.part = 0, b""

    def at(self, offset: int, least: int = 1) -> memoryview:
        """Some bytes from ``offset`` on, at least as many as asked for unless the archive ends."""
        place = offset - self.start
        if place < 0 or place + least > len(self.part):
            self.file.seek(offset)
            self.start, self.part, place = offset, self.file.read(max(PART, least)), 0
        return memoryview(self.part)[place:]

    def member(self, offset: int) -> tuple[bytes, int]:
        """The content of the gzip member at ``offset``, and where the member ends."""
        unpacker, content = zlib.decompressobj(31), []
        while not unpacker.eof:
            part = self.at(offset)
            if not part:
                raise Damaged("the archive ends inside a member")
            try:
                content.append(unpacker.decompress(part))
            except zlib.error as error:
                raise Damaged(f"broken member: {error}") from None
            offset += len(part) - len(unpacker.unused_data)
        return b"".join(content), offset

    def plain(self, offset: int) -> tuple[bytes, int]:
        """The uncompressed record at ``offset``, as long as its header says, and where it ends."""
        for least in (1, LONGEST_HEADER):
            head = bytes(self.at(offset, least)[:LONGEST_HEADER])
            if (blank := head.find(END)) >= 0:
                break
        else:
            raise Damaged("the header does not end")
        length = blank + len(END) + content_length(headers_of(head[:blank])) + len(END)
        if offset + length > self.size:
            raise Damaged("the archive ends inside a record")
        return bytes(self.at(offset, length)[:length]), offset + length

    def next_start(self, offset: int) -> int:
        """Where the next version line or readable member with one begins, or the archive's end."""
        while offset < self.size:
            part = self.at(offset, 8)
            for found in START.finditer(part):
                place = offset + found.start()
                if self.begins_record(place):
                    return place
            offset += max(1, len(part) - 7)
        return self.size

    def begins_record(self, offset: int) -> bool:
        self.file.seek(offset)
        head = self.file.read(1024)
        if head.startswith(b"\x1f"):
            try:
                head = zlib.decompressobj(31).decompress(head, 16)
            except zlib.error:
                return False
        return bool(VERSION_LINE.match(head))


def headers_of(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    pairs = [line.partition(":") for line in lines]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def content_length(headers: dict[str, str]) -> int:
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("no content length")
    return int(length)


def sha1_hex(digest: str | None) -> str | None:
    """The hexadecimal form of a ``sha1:`` header, which may hold base 32 instead."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    try:
        return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()
    except ValueError:
        raise Damaged("unreadable digest") from None


def checked(record: bytes) -> dict:
    """A record's fields, once its form, length and digest have been checked."""
    head, blank, rest = record.partition(END)
    if not VERSION_LINE.match(head + b"\r\n") or not blank:
        raise Damaged("no version line")
    headers = headers_of(head)
    length = content_length(headers)
    if rest[length:] != END:
        raise Damaged("the record is not as long as its header says")
    payload, http = rest[:length], {}
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(END)
        http = headers_of(http_head)
    kind, digest = headers.get("warc-type"), sha1_hex(headers.get("warc-payload-digest"))
    size = len(payload)
    if kind == "revisit":
        size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    else:
        found = hashlib.sha1(payload).hexdigest()
        if digest not in (None, found):
            raise Damaged("the payload does not have its digest")
        digest = found
    return {
        "record_type": kind,
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def salvage(file, size: int) -> Iterator[dict]:
    """Every valid record of an archive and every gap between them, in order."""
    archive = Archive(file, size)
    offset, gap, problem = 0, None, None
    while offset < size:
        begin = bytes(archive.at(offset, 5)[:5])
        try:
            if begin.startswith(b"\x1f\x8b"):
                record, end = archive.member(offset)
            elif begin == b"WARC/":
                record, end = archive.plain(offset)
            else:
                raise Damaged("no record begins here")
            fields = checked(record) if record else None
        except Damaged as damage:
            if gap is None:
                gap, problem = offset, str(damage)
            offset = archive.next_start(offset + 1)
            continue
        if fields:
            if gap is not None:
                yield {"offset": gap, "length": offset - gap, "problem": problem}
                gap = None
            yield {"offset": offset, "length": end - offset, **fields}
        offset = end
    if gap is not None:
        yield {"offset": gap, "length": size - gap, "problem": problem}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, and a row for each gap between valid records.

    A record has its place in the archive, its type, ids and URL, the payload and that
    payload's size and SHA-1. A revisit has no payload; its size and digest are those of
    the page it refers to. A gap has only its place and the ``problem`` that began it, which
    is null for records. Archives may be compressed, plain or both; empty ones give no rows.
    ``payloads=False`` leaves the payloads out once they are checked.

    A task reads an archive part by part and holds one record at a time, however large the
    archive is. In an uncompressed archive, a damaged record whose payload itself contains
    WARC records gives those.
    """
    schema = spark.createDataFrame([], RECORDS).schema
    arrow = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = pa.schema([(f.name, arrow[f.dataType.simpleString()]) for f in schema])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for address, size in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                with open_file(address) as file:
                    for row in salvage(file, size):
                        if not payloads:
                            row.pop("payload", None)
                        rows.append({"archive": address, **row})
                        held += len(row.get("payload") or b"") + 500
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, fields)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, fields)

    return spark.read.format("binaryFile").load(folder).select("path", "length").mapInArrow(read, schema)
