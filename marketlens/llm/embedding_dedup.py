"""Near copies among embeddings by an epsilon grid order join.

For unit vectors, a cosine of at least c is a distance of at most epsilon = sqrt(2 - 2c). The
vectors are rotated onto their principal directions and sorted by the grid cells, epsilon wide,
of the leading ones. Neighbours then lie near each other in the sequence, which is cut into blocks. Joining
the sequence with itself starts from the whole and goes down to smaller intervals, leaving out
every two intervals whose bounding boxes are more than epsilon apart. Vectors of different lengths
have no cosine; the length leads the order and the boxes, so each length is joined with itself only.

The blocks are stored once. Each task that compares some of them reads them from there, so the disk
space grows with the vectors and not with the pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from marketlens.llm.graph import connected_components, smallest_linked
from marketlens.llm.storage import stored

LEADING = 6
BLOCK = 8192
# Vectors of a block that are compared at once with another block.
ROWS = 1024
FAN = 4
SLACK = 1e-9
# Distance between the boxes of neighbouring lengths; epsilon is at most 2.
APART = 4.0


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers). One row per input row:
    vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable by
    links, itself included) and kept (vec_id = component_id). Null or zero vectors, those with null or
    non-finite parts and rows without vec_id link with nothing. Only vectors of one length can link.
    """
    packed, kind = _packed(vectors)
    units = stored(packed.drop("vector"), "vectors")
    lengths = units.where("length is not null").groupBy("length").count().where("count > 1")
    lengths = {row["length"]: row["count"] for row in lengths.collect()}
    usable, counts = F.col("length").isin(list(lengths)), (F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = units.where(usable).groupBy("class").agg(*counts)
    distinct = packed.where(usable).groupBy("class").agg(*counts, F.first("vector").alias("vector"))
    blocks = stored(_grid_order(distinct, classes.count(), _directions(packed.where(usable), lengths, kind), kind, sqrt(2 - 2 * cosine)), "vectors")
    links = stored(_join_blocks(blocks, kind, sqrt(2 - 2 * cosine), cosine), "vectors")
    counted = links.where("links > 0").groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    reached = connected_components(links.where("a <> b").select("a", "b")).withColumnRenamed("node", "vec_id")
    found = (classes.join(counted, "vec_id", "left").join(reached, "vec_id", "left")
             .select("class", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (units.select("vec_id", "class").join(found, "class", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _packed(vectors: DataFrame) -> tuple[DataFrame, str]:
    """Vectors as packed numbers and the type of these, with a 128-bit class that vectors of one direction share."""
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType == FloatType() else "<f8"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, lengths, packed = [], [], []
            for vec_id, values in zip(batch.column("vec_id"), batch.column("embedding")):
                vector = np.array([np.nan] if not values.is_valid or not len(values) else
                                  values.values.to_numpy(zero_copy_only=False), dtype=np.float64)
                largest = np.abs(vector).max()
                usable = bool(vec_id.is_valid and np.isfinite(largest) and largest > 0)
                classes.append(xxhash.xxh3_128_digest(_scaled(vector[None]).tobytes()) if usable else None)
                lengths.append(len(vector) if usable else None)
                packed.append(vector.astype(kind).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(classes, pa.binary()), pa.array(lengths, pa.int32()),
                                              pa.array(packed, pa.binary())], names=["vec_id", "class", "length", "vector"])

    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.mapInArrow(pack, "vec_id long, class binary, length int, vector binary"), kind


def _scaled(rows: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None] + 0.0


def _by_length(column: pa.Array, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length in a column, shortest first: the rows that have it and their packed numbers."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, np.frombuffer(b"".join(column.take(pa.array(at)).to_pylist()), dtype=kind).reshape(len(at), -1)


def _directions(usable: DataFrame, lengths: dict[int, int], kind: str) -> dict[int, np.ndarray]:
    """The leading principal directions of the vectors of each length, from their summed second moments.

    Where one block can hold all vectors of a length, their first components do.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in _by_length(batch.column("vector"), kind):
                units = _scaled(rows.astype(np.float64))
                totals[rows.shape[1]] = totals.get(rows.shape[1], 0) + units.T @ units
        for length, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, length, np.int32)), pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             names=["length", "at", "value"])

    large = [length for length, count in lengths.items() if count > BLOCK]
    moments = {length: np.zeros(length * length) for length in large}
    sums = usable.where(F.col("length").isin(large)).select("vector").mapInArrow(add, "length int, at long, value double")
    for row in sums.groupBy("length", "at").agg(F.sum("value").alias("value")).collect() if large else ():
        moments[row["length"]][row["at"]] = row["value"]
    directions = {length: np.eye(length, LEADING) for length in lengths}
    for length, values in moments.items():
        leading = np.linalg.eigh(values.reshape(length, length))[1][:, ::-1][:, :LEADING]
        directions[length][:, :leading.shape[1]] = leading
    return directions


def _grid_order(distinct: DataFrame, count: int, directions: dict[int, np.ndarray], kind: str, epsilon: float) -> DataFrame:
    """The sorted sequence in blocks: place, the bounding box in length and leading directions, and the vectors."""
    @F.arrow_udf("array<int>")
    def cell(vectors: pa.Array) -> pa.Array:
        cells = np.zeros((len(vectors), 1 + LEADING), np.int32)
        for at, rows in _by_length(vectors, kind):
            cells[at, 0] = rows.shape[1]
            cells[at, 1:] = np.floor(_scaled(rows.astype(np.float64)) @ directions[rows.shape[1]] / epsilon)
        return pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), 1 + LEADING).cast(pa.list_(pa.int32()))

    ordered = distinct.drop("class").withColumn("cell", cell("vector"))
    ordered = ordered.repartitionByRange(1 + count // BLOCK, "cell", "vec_id").sortWithinPartitions("cell", "vec_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, vectors in _by_length(batch.column("vector"), kind):
                for start in range(0, len(at), BLOCK):
                    rows, packed = batch.take(pa.array(at[start:start + BLOCK])), vectors[start:start + BLOCK]
                    place = np.insert(_scaled(packed.astype(np.float64)) @ directions[packed.shape[1]], 0, APART * packed.shape[1], axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part]), pa.array([number]), pa.array([place.min(axis=0).tolist()]), pa.array([place.max(axis=0).tolist()]),
                         pa.array([rows.column("vec_id").to_pylist()]), pa.array([rows.column("copies").to_pylist()]),
                         pa.array([packed.tobytes()], pa.binary())],
                        names=["part", "number", "low", "high", "ids", "copies", "vectors"])
                    number += 1

    schema = "part long, number long, low array<double>, high array<double>, ids array<long>, copies array<long>, vectors binary"
    return ordered.select("vec_id", "copies", "vector").mapInArrow(pack, schema)


def _near(epsilon: float):
    """Whether the boxes a and b are at most epsilon apart."""
    gaps = F.zip_with(F.zip_with("a_low", "b_high", lambda low, high: low - high),
                      F.zip_with("b_low", "a_high", lambda low, high: low - high), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap) <= epsilon * epsilon + SLACK


def _join_blocks(blocks: DataFrame, kind: str, epsilon: float, cosine: float) -> DataFrame:
    """Join the sequence with itself, interval by interval: (a, b, links).

    ``links`` adds up, over the rows of a vector ``a``, to the vectors of other classes linked with
    it. Rows with different ``a`` and ``b`` tie linked vectors together.
    """
    boxes = stored(blocks.select((F.row_number().over(Window.orderBy("part", "number")) - 1).alias("at"), "part", "number", "low", "high"), "vectors")
    count, depth = boxes.count(), 0
    while FAN ** depth < count:
        depth += 1
    least, most = ([F.min(F.col("low")[i]) for i in range(1 + LEADING)], [F.max(F.col("high")[i]) for i in range(1 + LEADING)])
    pairs = None
    for level in range(depth, -1, -1):
        box = boxes.groupBy(F.floor(F.col("at") / FAN ** level).alias("at")).agg(F.array(*least).alias("low"), F.array(*most).alias("high"))
        one, two = (box.select(*(F.col(name).alias(f"{side}_{name}" if name != "at" else side) for name in box.columns)) for side in "ab")
        if pairs is None:
            pairs = one.select("a").withColumn("b", F.col("a"))
            continue
        children = F.sequence(F.lit(0), F.lit(FAN - 1))
        pairs = (pairs.withColumn("i", F.explode(children)).withColumn("j", F.explode(children))
                 .select((F.col("a") * FAN + F.col("i")).alias("a"), (F.col("b") * FAN + F.col("j")).alias("b")).where("a <= b")
                 .join(one, "a").join(two, "b").where(_near(epsilon)).select("a", "b"))
    if pairs is None:
        pairs = boxes.select(F.col("at").alias("a"), F.col("at").alias("b"))
    # Only the short lists of partners are sent around; the tasks read the blocks themselves where they are stored.
    partners = stored(pairs, "vectors").groupBy(F.col("a").alias("at")).agg(F.collect_set("b").alias("partners"))
    places = boxes.select("at", "part", "number")
    blocks = blocks.drop("low", "high")
    one = blocks.join(F.broadcast(places.join(partners, "at")), ["part", "number"]).select("at", "partners", "ids", "copies", "vectors")
    two = blocks.join(F.broadcast(places), ["part", "number"]).select(F.col("at").alias("other"), *(F.col(name).alias(f"other_{name}") for name in ("ids", "copies", "vectors")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, copies, units, other_ids, other_copies, others = (
                    _scaled(np.frombuffer(value.as_buffer(), dtype=kind).astype(np.float64).reshape(len(batch.column(f"{side}ids")[row]), -1))
                    if name == "vectors" else value.values.to_numpy()
                    for side in ("", "other_") for name in ("ids", "copies", "vectors") for value in [batch.column(f"{side}{name}")[row]])
                yield _linked(ids, copies, units, other_ids, other_copies, others, batch.column("at")[row] == batch.column("other")[row], cosine)

    return one.join(two, F.array_contains("partners", F.col("other"))).drop("partners").mapInArrow(compare, "a long, b long, links long")


def _linked(ids: np.ndarray, copies: np.ndarray, units: np.ndarray, other_ids: np.ndarray, other_copies: np.ndarray, others: np.ndarray,
            same: bool, cosine: float) -> pa.RecordBatch:
    """Links between two blocks, or within one if they are the ``same``."""
    found, single = [], others.astype(np.float32).T
    for start in range(0, len(ids), ROWS):
        # Single precision finds every pair that can reach the threshold; double precision decides.
        i, j = np.nonzero(units[start:start + ROWS].astype(np.float32) @ single >= np.float32(cosine - 1e-4))
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 65536):
            one, two = i[k:k + 65536], j[k:k + 65536]
            near = np.einsum("ij,ij->i", units[one], others[two]) >= cosine
            found.append((one[near], two[near]))
    i, j = (np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    if not same:
        j = j + len(ids)
        ids, copies = np.concatenate((ids, other_ids)), np.concatenate((copies, other_copies))
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    held = np.flatnonzero(links)
    first = smallest_linked(len(ids), i, j)
    return pa.RecordBatch.from_arrays([pa.array(ids[held], pa.int64()), pa.array(ids[first[held]], pa.int64()), pa.array(links[held].astype(np.int64))],
                                      names=["a", "b", "links"])
