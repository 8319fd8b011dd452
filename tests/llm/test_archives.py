"""Pages come back from archives as they went in, whatever they hold."""

from __future__ import annotations

import gzip
import hashlib
import os

from marketlens.llm.archives import read_archives, write_archives


def test_round_trip_with_copies_and_records_inside_pages(spark, scratch):
    # Made-up pages; one holds a whole record, one a start without an end.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    pages = [(5, "same é" * 30), (3, "same é" * 30), (None, "same é" * 30), (4, "short"), (6, "short"), (7, None), (8, ""), (1, f"<p>{inner}{inner}</p>"),
             (2, "WARC/1.0\r\nContent-Length: 999\r\n\r\n"), (9, "\r\n\r\n" * 40), (9, "\r\n\r\n" * 40)]
    pages += [(i, f"page {i} " * 20) for i in range(100, 160)]
    write_archives(spark.createDataFrame([(p, "http://x/\n", h, 1) for p, h in pages], "page_id long, url string, html string, digest int"), f"{scratch}/a")
    found = read_archives(spark, f"{scratch}/a", with_payload=True).collect()
    firsts = {}
    for p, h in pages:
        if len((h or "").encode()) >= 100 and p is not None:
            firsts[h] = min(p, firsts.get(h, p))
    want = []
    for p, h in pages:
        data, first = (h or "").encode(), firsts.get(h)
        revisit = first is not None and first != p
        want.append((-1 if p is None else p, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else -1, b"" if revisit else data))
    null = lambda x: -1 if x is None else x
    assert sorted((null(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, null(r.refers_to), bytes(r.payload)) for r in found) == sorted(want)


def test_plain_files_and_records_after_damage(spark, scratch):
    record = lambda n, body: f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{n}>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    os.makedirs(f"{scratch}/b")
    with open(f"{scratch}/b/1.warc", "wb") as file:
        file.write(record(1, "a") + record(2, "b") + b"damage" + record(3, "c"))
    with gzip.open(f"{scratch}/b/2.warc.gz", "wb") as file:
        file.write(record(4, "d"))
    assert sorted(r.page_id for r in read_archives(spark, f"{scratch}/b").collect()) == [1, 2, 4]


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/c")
    assert read_archives(spark, f"{scratch}/c").collect() == []
