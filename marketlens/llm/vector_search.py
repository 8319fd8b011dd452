"""Exact top-k search among vectors by distributed histogram selection.

Every query is scored against every vector, in blocks. Instead of ranking the scores, each pass
counts them in bins, finds the bin that holds a query's k-th best score over all blocks, and the next
pass looks into that bin with narrower ones, down to a single value. A last pass fetches just
the vectors that reach it. A block reports only its best bins, so what is shuffled is a few rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

BIN_BITS = (10, 5, 0)
CHUNKS, CHUNK_ROWS, QUERY_ROWS = 64, 16384, 1024


def whole_parts(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors as packed long integers floor(scale * x): vec_id, parts.

    Left out are rows without vec_id and vectors that are null, empty or hold null or non-finite
    parts. A repeated vec_id counts once, with its smallest packed vector.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                vector = np.array(values.values.to_numpy(zero_copy_only=False) if values.is_valid else [], dtype=np.float64)
                if vec_id is not None and len(vector) and np.isfinite(vector).all():
                    ids.append(vec_id)
                    found.append(np.floor(scale * vector).astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], names=["vec_id", "parts"])

    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.mapInArrow(pack, "vec_id long, parts binary").groupBy("vec_id").agg(F.min("parts").alias("parts"))


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i8").reshape(len(column), -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of two sets of rows, in the fastest type that holds them."""
    bound = np.sqrt((a.astype(np.float64) ** 2).sum(axis=1).max() * (b.astype(np.float64) ** 2).sum(axis=1).max())
    kind = np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product per query, all if there are fewer.

    Both tables come from ``whole_parts``. Vectors match within their length only, and a query's own vec_id is no
    match. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    """
    total = vectors.count()
    chunks, turns = CHUNKS + total // CHUNK_ROWS, 1 + queries.count() // QUERY_ROWS
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    bucket = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread = vectors.withColumn("chunk", bucket(chunks)).withColumn("turn", numbers(turns)).groupBy(F.length("parts"), "chunk", "turn")

    def scored(limits: DataFrame, report, schema: str) -> DataFrame:
        """Score all blocks and let ``report`` pick rows from (query rows, vec_ids, scores)."""
        def score(rows: pa.Table, asked: pa.Table) -> pa.Table:
            if not rows.num_rows or not asked.num_rows:
                return report(asked.slice(0, 0), np.zeros(0, np.int64), np.zeros((0, 0), np.int64), np.zeros((0, 0), bool))
            ids = rows.column("vec_id").to_numpy()
            by = np.argsort(ids)
            scores = inner_products(_rows(asked.column("parts")), _rows(rows.column("parts"))[by])
            return report(asked, ids[by], scores, asked.column("vec_id").to_numpy()[:, None] != ids[by][None, :])

        asked = limits.withColumn("turn", bucket(turns)).withColumn("chunk", numbers(chunks))
        return spread.cogroup(asked.groupBy(F.length("parts"), "chunk", "turn")).applyInArrow(score, schema)

    # Per query: the k-th best score lies in bin ``bin``, and ``above`` scores lie in higher ones.
    limits = queries.withColumn("bin", F.lit(None).cast("long")).withColumn("above", F.lit(0).cast("long"))
    for before, bits in zip((None, *BIN_BITS), BIN_BITS):
        def count(asked: pa.Table, ids: np.ndarray, scores: np.ndarray, other: np.ndarray, before=before, bits=bits) -> pa.Table:
            found = []
            for row, (query, held, above) in enumerate(zip(*(asked.column(name).to_pylist() for name in ("vec_id", "bin", "above")))):
                own = scores[row][other[row] if held is None else other[row] & (scores[row] >> before == held)]
                need = k - above
                if len(own) > need:
                    own = own[own >= np.partition(own, len(own) - need)[len(own) - need] >> bits << bits]
                found += [(query, int(b), int(n)) for b, n in zip(*np.unique(own >> bits, return_counts=True))]
            return pa.table([pa.array(values, pa.int64()) for values in (zip(*found) if found else [()] * 3)], names=["vec_id", "bin", "n"])

        bins = scored(limits, count, "vec_id long, bin long, n long").groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        best = Window.partitionBy("vec_id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
        upto = bins.join(limits.select("vec_id", F.col("above").alias("before")), "vec_id").withColumn("upto", F.sum("n").over(best) + F.col("before"))
        at = (upto.where(F.col("upto") >= k).groupBy("vec_id").agg(F.max(F.struct("bin", (F.col("upto") - F.col("n")).alias("above"))).alias("at"))
              .select("vec_id", "at.bin", "at.above"))
        # A query with under k matches has no such bin; it keeps null and gets them all.
        limits = stored(queries.join(at, "vec_id", "left").withColumn("above", F.coalesce("above", F.lit(0))), "search")

    def fetch(asked: pa.Table, ids: np.ndarray, scores: np.ndarray, other: np.ndarray) -> pa.Table:
        found = []
        for row, (query, least) in enumerate(zip(asked.column("vec_id").to_pylist(), asked.column("bin").to_pylist())):
            better = np.flatnonzero(other[row] if least is None else other[row] & (scores[row] > least))
            level = np.zeros(0, np.int64) if least is None else np.flatnonzero(other[row] & (scores[row] == least))[:k]
            found += [(query, int(ids[i]), int(scores[row, i])) for i in (*better, *level)]
        return pa.table([pa.array(values, pa.int64()) for values in (zip(*found) if found else [()] * 3)], names=["query_id", "vec_id", "score"])

    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (scored(limits, fetch, "query_id long, vec_id long, score long").withColumn("rank", ranked).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
