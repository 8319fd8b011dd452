"""Web pages to WARC archives and back.

Reading does not trust what looks like the start of a record: a page can hold such text itself. Tasks
list every candidate with the offset where the next record must begin if it is real. Records that
can be reached from the start of their file over this chain are real, and pointer jumping finds
them in a number of rounds that grows with the logarithm of the records per file.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

END = "\r\n\r\n"
START = re.compile(rb"WARC/1\.[01]\r\n")
ARCHIVE_RECORDS = 2048
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to new gzip files in ``path``.

    The payload is the html in UTF-8, null as empty. Of equal payloads of at least ``least_bytes``
    the one with the smallest page_id is stored as a response; the others are revisits that refer to it. Rows
    without page_id are revisits where a numbered page has their payload, else responses.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), payload.alias("payload"), F.octet_length(payload).alias("size"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"), F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\r\n]+", " ").alias("url"))
    firsts = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left")
    revisit = F.coalesce((F.col("size") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    head = [F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
            F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))), F.lit(f"WARC-Date: {date}"),
            F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
            F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))), F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
            F.when(revisit, F.concat(F.lit("X-Payload-Length: "), F.col("size"))), F.lit("Content-Type: text/html; charset=utf-8"),
            F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")))]
    record = F.concat(F.concat_ws("\r\n", *head), F.lit(END), F.when(revisit, "").otherwise(F.col("payload")))
    (rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", ARCHIVE_RECORDS)
     .option("compression", "gzip").text(path))


def _candidates(data: bytes, with_payload: bool) -> Iterator[tuple]:
    """Everything in a file that reads as a record: offset, next offset and what its header says."""
    for match in START.finditer(data):
        stop = data.find(b"\r\n\r\n", match.end())
        fields = {}
        for line in data[match.end():max(stop, match.end())].split(b"\r\n"):
            key, _, value = line.partition(b":")
            fields[key.strip().lower()] = value.strip().decode("utf-8", "replace")
        length = fields.get(b"content-length", "")
        if stop < 0 or not length.isascii() or not length.isdigit():
            continue
        begin, after = stop + 4, stop + 4 + int(length)
        if data[after:after + 4] != b"\r\n\r\n":
            continue
        number = lambda key: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(key, ""))) else None
        revisit = fields.get(b"warc-type") == "revisit"
        payload = data[begin:after]
        size = fields.get(b"x-payload-length", "")
        yield (match.start(), after + 4, number(b"warc-record-id"), fields.get(b"warc-target-uri"), fields.get(b"warc-type"), number(b"warc-refers-to"),
               int(size) if revisit and size.isdigit() else len(payload),
               fields.get(b"warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
               payload if with_payload else None)


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Records of all archives in ``path``, one row each.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest (SHA-256, computed from
    the payload; for a revisit what its header says) and payload (null unless asked for, and for revisits empty).
    What follows a damaged record in its file is not reached. A file, which may be
    compressed with gzip, must fit into a task's memory.
    """
    kinds = {"at": "long", "next": "long", "page_id": "long", "url": "string", "record_type": "string", "refers_to": "long",
             "payload_bytes": "long", "payload_digest": "string", "payload": "binary"}
    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = content.as_buffer().to_pybytes()
                rows = list(_candidates(gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data, with_payload))
                columns = zip(*rows) if rows else [()] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_64_intdigest(name) - 2**63] * len(rows), pa.int64()), *(pa.array(values, arrow[kind]) for values, kind in zip(columns, kinds.values()))],
                                                 names=["file", *kinds])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = stored(files.mapInArrow(scan, "file long, " + ", ".join(f"{name} {kind}" for name, kind in kinds.items())), "archives")
    return found.join(_reachable(found.select("file", "at", "next")), ["file", "at"]).drop("file", "at", "next")


def _reachable(links: DataFrame) -> DataFrame:
    """Candidates on the chain from offset 0 of each file, by pointer jumping: (file, at).

    After n rounds the pointers span 2 ** n records and as many are known to be real.
    """
    real, jump = links.where("at = 0").select("file", "at"), links
    known = real.count()
    while known:
        step = jump.withColumnRenamed("next", "to")
        more = real.join(step, ["file", "at"]).select("file", F.col("to").alias("at")).join(links.select("file", "at"), ["file", "at"], "left_semi")
        real = stored(real.unionByName(more), "archives")
        if (now := real.count()) == known:
            break
        known = now
        onward = jump.select("file", F.col("at").alias("to"), F.col("next").alias("end"))
        jump = stored(step.join(onward, ["file", "to"]).select("file", "at", F.col("end").alias("next")), "archives")
    return real
