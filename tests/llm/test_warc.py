"""WARC archives: round trips, and what is recovered from archives that the tests damage."""

from __future__ import annotations

import glob
import gzip
import hashlib
import io
import os

import pytest
from pyspark.sql import functions as F

from gridmart.llm import jobs, warc
from gridmart.session import new_work_dir

# Made-up pages; the long ones repeat.
LONG = "<p>long é</p>" * 200
PAGES = [
    (1, "http://a.example/1", LONG, "x"),
    (2, None, LONG, "x"),
    (3, "http://a.example/\r\nWARC-Type: x", LONG, None),
    (4, "http://a.example/4", "short", "x"),
    (5, "http://a.example/5", "short", "x"),
    (6, "http://a.example/6", None, "x"),
    (7, "http://a.example/7", "", "x"),
    (8, "http://a.example/8", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 3, "x"),
    (9, "http://a.example/9", "z" * 700_000, "x"),
    (9, "http://a.example/9", "z" * 700_000, "x"),
    (None, "http://a.example/none", LONG, "x"),
]
SCHEMA = "page_id long, url string, html string, digest string"


@pytest.mark.parametrize("compress", [True, False])
def test_pages_come_back(spark, compress):
    folder = new_work_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), folder, compress=compress)
    rows = warc.read_archives(spark, folder).collect()
    assert not [r for r in rows if r["problem"]]
    found = [(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in rows]
    expected = []
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        again = html == LONG and page_id != 3
        name = f"<urn:record:{'' if page_id is None else page_id}>"
        expected.append((name, "revisit" if again else "response", "<urn:record:3>" if again else None, len(data), hashlib.sha1(data).hexdigest()))
    assert sorted(found, key=str) == sorted(expected, key=str)
    payloads = {r["record_id"]: bytes(r["payload"]) for r in rows}
    assert payloads["<urn:record:3>"] == LONG.encode() and payloads["<urn:record:1>"] == b""
    assert {r["target_uri"] for r in rows if r["record_id"] == "<urn:record:3>"} == {"http://a.example/%20WARC-Type:%20x"}


def test_compressed_archives_are_ordinary_gzip_files(spark):
    folder = new_work_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(PAGES[:5], SCHEMA).coalesce(1), folder)
    (part,) = glob.glob(f"{folder.removeprefix('file:')}/part-*")
    with gzip.open(part) as file:
        assert file.read().count(b"WARC-Type: ") == 5


def archive(compress: bool, count: int = 30) -> tuple[list[bytes], list[bytes]]:
    """Made-up records as an archive holds them, and their payloads."""
    payloads = [f"page {i} ".encode() * (3 + 400 * (i % 4)) for i in range(count)]
    records = []
    for i, payload in enumerate(payloads):
        head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r{i}>\r\nWARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}\r\n"
        record = f"{head}Content-Length: {len(payload)}\r\n\r\n".encode() + payload + warc.END
        records.append(gzip.compress(record) if compress else record)
    return records, payloads


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("harm", ["flipped", "cut", "inserted", "missing", "ended", "begun late", "length"])
def test_later_records_survive_damage(compress, harm):
    records, payloads = archive(compress)
    hurt = records[7]
    middle = len(hurt) // 2
    records[7] = {
        "flipped": hurt[:middle] + bytes([hurt[middle] ^ 255]) + hurt[middle + 1 :],
        "cut": hurt[:middle],
        "inserted": hurt + b"\x1f\x8b\x08 not a member, WARC/1 not a record" * 9,
        "missing": b"",
        "length": hurt.replace(b"Content-Length: ", b"Content-Length: 9"),
    }.get(harm, hurt)
    if harm == "ended":
        records[-1] = records[-1][:-20]
    if harm == "begun late":
        records[0] = records[0][9:]
    data = b"".join(records)
    rows = list(warc.salvage(io.BytesIO(data), len(data)))
    whole = [r for r in rows if not r.get("problem")]
    lost = {"flipped": [7], "cut": [7], "missing": [7], "ended": [29], "begun late": [0], "length": [] if compress else [7]}.get(harm, [])
    assert [r["payload"] for r in whole] == [p for i, p in enumerate(payloads) if i not in lost]
    gaps = [r for r in rows if r.get("problem")]
    assert len(gaps) == (0 if harm == "missing" or (harm == "length" and compress) else 1)
    # Records and gaps cover every byte once.
    place = 0
    for row in rows:
        assert row["offset"] == place
        place += row["length"]
    assert place == len(data)


def test_archive_without_records(spark):
    assert list(warc.salvage(io.BytesIO(b"nothing here" * 50_000), 600_000)) == [
        {"offset": 0, "length": 600_000, "problem": "no record begins here"}
    ]
    folder = new_work_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_whole_table(spark, sf001):
    found = jobs.archived_pages(spark, sf001).toPandas().set_index("page_id")
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet")).select("page_id", F.coalesce("html", F.lit("")).alias("html")).toPandas()
    data = pages["html"].str.encode("utf-8")
    pages["size"], pages["digest"] = data.map(len), data.map(lambda b: hashlib.sha1(b).hexdigest())
    newest = pages.groupby("digest")["page_id"].max()
    assert len(found) == len(pages)
    for page in pages.itertuples():
        row, first = found.loc[page.page_id], newest[page.digest]
        again = page.size >= 1000 and first != page.page_id
        assert (row.payload_bytes, row.payload_digest, row.record_type) == (page.size, page.digest, "revisit" if again else "response")
        assert row.refers_to == first if again else row.refers_to != row.refers_to
