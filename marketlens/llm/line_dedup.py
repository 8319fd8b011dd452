"""Reversible removal of lines that many documents repeat.

The index is exact: a reference table says which document holds which line, so documents can be
added and taken out again and every count follows. In front of it stand cuckoo filters, one per
shard of the line keys, that hold the keys repeated often enough to matter. Looking up a
document's lines asks the small filters first and the exact table only for the few lines that
pass; unlike a Bloom filter, a cuckoo filter also lets a key go when its count falls.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shingles import mix
from marketlens.llm.storage import stored
from marketlens.llm.tables import with_result

SPACE = b" \t\n\v\f\r"
SHARD_KEYS = 1 << 19
PART_ROWS = 1 << 18
PARTS = 16
KICKS = 500


class CuckooFilter:
    """A set of 64-bit hashes as 16-bit marks, four to a bucket, with batch operations."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.mask = np.uint64(len(marks) - 1)

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for about ``keys`` hashes at half load."""
        return cls(np.zeros((1 << max(1, int(keys // 2).bit_length()), 4), dtype=np.uint16))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = ((hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        one = hashes & self.mask
        return mark, one.astype(np.int64), self._other(mark, one).astype(np.int64)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return (bucket.astype(np.uint64) ^ mix(mark.astype(np.uint64))) & self.mask

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """True for every hash in the set, and by chance for one in about 8,000 others."""
        mark, one, two = self._places(hashes)
        return (self.marks[one] == mark[:, None]).any(axis=1) | (self.marks[two] == mark[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add distinct hashes. False if the filter is too full; it must then be built larger."""
        mark, one, two = self._places(hashes)
        left = self._fill(mark, one)
        mark, two = mark[left], two[left]
        left = self._fill(mark, two)
        mark, two = mark[left], two[left]
        return all(self._push(np.uint16(m), int(b)) for m, b in zip(mark, two))

    def _fill(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Put marks into free places of their buckets; True where there was none."""
        by = np.argsort(bucket, kind="stable")
        sorted_bucket = bucket[by]
        start = np.searchsorted(sorted_bucket, sorted_bucket)
        turn = np.arange(len(by)) - start
        free = self.marks[sorted_bucket] == 0
        place = np.argmax(free.cumsum(axis=1) == turn[:, None] + 1, axis=1)
        fits = turn < free.sum(axis=1)
        self.marks[sorted_bucket[fits], place[fits]] = mark[by[fits]]
        left = np.ones(len(by), dtype=bool)
        left[by[fits]] = False
        return left

    def _push(self, mark: np.uint16, bucket: int) -> bool:
        for turn in range(KICKS):
            free = np.flatnonzero(self.marks[bucket] == 0)
            if len(free):
                self.marks[bucket, free[0]] = mark
                return True
            mark, self.marks[bucket, turn % 4] = self.marks[bucket, turn % 4], mark
            bucket = int(self._other(np.array([mark]), np.array([bucket]))[0])
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted before."""
        for mark, one, two in zip(*self._places(hashes)):
            for bucket in (one, two):
                found = np.flatnonzero(self.marks[bucket] == mark)
                if len(found):
                    self.marks[bucket, found[0]] = 0
                    break


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Key of a line: a 128-bit hash of it without outer white space and with a-z for A-Z.

    None for lines of under ``min_chars`` characters, which are never removed.
    """
    line = line.strip(SPACE).lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _hashes(keys: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The last eight bytes of each 16-byte key."""
    joined = b"".join(keys.to_pylist())
    return np.frombuffer(joined, dtype="<u8").reshape(-1, 2)[:, 1].copy()


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which lines.

    ``references`` has one row per (key, doc_id); ``filters`` one cuckoo filter per shard, over
    the keys that at least ``min_docs`` documents hold.
    """

    references: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> LineIndex:
        """Index the lines of all ``docs`` (doc_id, text). Rows without doc_id are left out."""
        return cls._over(stored(_references(docs, min_chars), "lines"), min_docs, min_chars)

    @classmethod
    def _over(cls, references: DataFrame, min_docs: int, min_chars: int) -> LineIndex:
        repeated = stored(_counts(references).where(F.col("refs") >= min_docs).select("key"), "lines")
        shards = 1 + repeated.count() // SHARD_KEYS

        def fill(rows: pa.Table) -> pa.Table:
            hashes, room = _hashes(rows.column("key")), rows.num_rows
            made = CuckooFilter.sized(room)
            while not made.insert(hashes):
                room *= 2
                made = CuckooFilter.sized(room)
            return _filter_row(rows.column("shard")[0].as_py(), made)

        filters = repeated.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(fill, "shard int, marks binary")
        return cls(references, stored(filters, "lines"), shards, min_docs, min_chars)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with ``docs`` added. Lines of a known doc_id join those it has already."""
        new = stored(_references(docs, self.min_chars).join(self.references, ["key", "doc_id"], "left_anti"), "lines")
        return self._changed(new, self.references.unionByName(new))

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """The index as if the documents in column ``doc_id`` had never been added."""
        gone = doc_ids.select("doc_id").distinct()
        old = stored(self.references.join(gone, "doc_id", "left_semi").select("key", "doc_id"), "lines")
        return self._changed(old, self.references.join(gone, "doc_id", "left_anti").select("key", "doc_id"))

    def _changed(self, delta: DataFrame, references: DataFrame) -> LineIndex:
        """Move keys whose count has passed ``min_docs``, up or down, into or out of the filters."""
        references = stored(references, "lines")
        touched = delta.select("key").distinct()
        before, after = (_counts(rows.join(touched, "key", "left_semi")) for rows in (self.references, references))
        moved = (touched.join(before.withColumnRenamed("refs", "old"), "key", "left")
                 .join(after.withColumnRenamed("refs", "new"), "key", "left")
                 .select("key", (F.coalesce("old", F.lit(0)) >= self.min_docs).alias("was"),
                         (F.coalesce("new", F.lit(0)) >= self.min_docs).alias("is"))
                 .where("was <> is").withColumn("shard", _shard(self.shards)))

        def move(filters: pa.Table, keys: pa.Table) -> pa.Table:
            marks = np.frombuffer(filters.column("marks")[0].as_py(), dtype=np.uint16) if filters.num_rows else None
            new = CuckooFilter(marks.reshape(-1, 4).copy()) if filters.num_rows else CuckooFilter.sized(SHARD_KEYS)
            now = keys.column("is").to_numpy()
            hashes = _hashes(keys.column("key")) if keys.num_rows else np.zeros(0, dtype=np.uint64)
            new.delete(hashes[~now] if keys.num_rows else hashes)
            fits = not keys.num_rows or new.insert(hashes[now])
            return _filter_row((filters if filters.num_rows else keys).column("shard")[0].as_py(), new if fits else None)

        filters = stored(self.filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInArrow(move, "shard int, marks binary"), "lines")
        if filters.where("marks is null").head(1):
            # A filter cannot grow without its keys; the exact table has them.
            return self._over(references, self.min_docs, self.min_chars)
        return replace(self, references=references, filters=filters)

    def repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Lines to drop, as (doc_id, keys): repeated ones that a larger doc_id also holds.

        The filters are spread over ``parts`` so that a line held by a large share of all
        documents is looked up by many tasks.
        """
        lines = stored(_references(docs, self.min_chars), "lines") if docs is not None else self.references
        parts = PARTS + lines.count() // (self.shards * PART_ROWS)
        lines = lines.withColumn("shard", _shard(self.shards)).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
        filters = self.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(int(parts - 1)))))

        def ask(rows: pa.Table, filters: pa.Table) -> pa.Table:
            rows = rows.select(["key", "doc_id"])
            if not rows.num_rows or not filters.num_rows:
                return rows.slice(0, 0)
            marks = np.frombuffer(filters.column("marks")[0].as_py(), dtype=np.uint16).reshape(-1, 4)
            return rows.filter(pa.array(CuckooFilter(marks).contains(_hashes(rows.column("key")))))

        maybe = lines.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInArrow(ask, "key binary, doc_id long")
        exact = (self.references.groupBy("key").agg(F.count("*").alias("refs"), F.max("doc_id").alias("keeper"))
                 .where(F.col("refs") >= self.min_docs))
        return maybe.join(exact, "key").where("doc_id < keeper").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _filter_row(shard: int, made: CuckooFilter | None) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int32()), "marks": pa.array([made.marks.tobytes() if made else None], pa.binary())})


def _counts(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("refs"))


def _references(docs: DataFrame, min_chars: int) -> DataFrame:
    """Distinct (key, doc_id) of all lines that can be removed."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                value = text.as_buffer().to_pybytes() if text.is_valid else b""
                own = {line_key(line, min_chars) for line in value.split(b"\n")} - {None}
                keys += own
                owners += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(owners, pa.int64())], names=["key", "doc_id"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.where("doc_id is not null").mapInArrow(read, "key binary, doc_id long").distinct()


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Remove lines that at least ``min_docs`` documents hold, except from the largest doc_id with it.

    Lines are compared without outer white space and with A-Z as a-z; those of under
    ``min_chars`` characters stay. All columns are kept, ``text`` with the remaining lines, and
    ``n_lines`` (before) and ``n_dropped`` are added or replaced. A null text counts as one empty
    line and comes back empty. Rows that repeat a doc_id count as one document. Rows without
    doc_id neither count nor change.
    """
    drops = LineIndex.build(docs, min_docs, min_chars).repeated_lines(None)

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def clean(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, lines, dropped = [], [], []
        for text, gone in zip(texts, keys):
            value = text.as_buffer().to_pybytes() if text.is_valid else b""
            n = left = value.count(b"\n") + 1
            if gone.is_valid:
                gone = set(gone.as_py())
                rest = [line for line in value.split(b"\n") if line_key(line, min_chars) not in gone]
                value, left = b"\n".join(rest), len(rest)
            kept.append(value)
            lines.append(n)
            dropped.append(n - left)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()),
                                           pa.array(dropped, pa.int64())], names=["text", "n_lines", "n_dropped"])

    return with_result(docs, drops, "keys", lambda text, keys: clean(text.cast("string"), keys), ["text", "n_lines", "n_dropped"])
