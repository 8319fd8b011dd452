"""Exact Jaccard similarity join of documents on word shingles, by vertical partitioning.

All shingles of the collection have one global order, that of their hashes. Cutting the order into
fragments cuts every document's shingle set with it.

* Two sets above the threshold differ in few shingles, so most of their fragments are equal. Each set shows just
  enough fragments that such a pair meets in at least SHARED of them. Fragments of only common
  shingles, as counted over every document, come last, then small ones. A quoted passage makes no
  candidates, however many documents there are, because it seldom fills whole fragments.
* Candidates are then compared exactly, in blocks of bounded size: the overlaps are counted in
  one fragment of the order after the other and summed per pair.

Documents with equal sets are one class from the start and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.graph import connected_components
from marketlens.llm.shingles import mix, shingle_sets
from marketlens.llm.storage import stored

SLOT_BITS = 21
SLOT_PART = 1 << 13
SHARED = 3
# Sets smaller than this have too few fragments to share SHARED of them.
FEW = 64
# Shingles in slots that hold this many sixteenths of the mean count as common.
COMMON = 64
CUTS = 4
SMALL_GROUP = 48
BLOCK = 512
FRAGMENT = 8192


def similar_documents(docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard index of at least ``threshold``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. One row per input
    row: doc_id, n_shingles (set size), component_id (smallest doc_id reachable by links, itself
    included) and n_links (other documents linked directly). A null text counts as
    empty; texts without words have no shingles and link with nothing. Rows that repeat a doc_id
    count as documents of their own with that id. A row without doc_id links with nothing and has a
    null component_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = docs.sparkSession.sparkContext.broadcast(_rarity(docs, width))
    sets = stored(docs.mapInArrow(_fragments(width, threshold, order),
                                  "doc_id long, class long, n int, fragments array<long>"), "jaccard")
    classes = sets.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                                       F.first("n").alias("n"))
    shared = (sets.where("fragments is not null").select("class", "n", F.explode("fragments").alias("fragment"))
              .repartition("fragment").mapInArrow(_partial_overlaps(threshold), "a long, b long, shared long, need int"))
    candidates = shared.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("need").alias("need")).where("shared >= need")
    groups = connected_components(candidates.select("a", "b"))
    links = stored(_links(docs, groups, classes, width, threshold), "jaccard")
    linked = links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    reached = connected_components(links.where("b is not null").select("a", "b"))
    classes = (classes.join(linked, "class", "left").join(reached.withColumnRenamed("node", "class"), "class", "left")
               .select("class", "doc_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "class").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = classes.join(smallest, "component").select("class", "n_links", "component_id")
    return (sets.select("doc_id", "class", "n").join(found, "class", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def most_different(n: int, threshold: Fraction) -> int:
    """Shingles in which a set of n differs from any set it links with, at most."""
    return floor(n * (1 - threshold) / threshold)


def shown_fragments(hashes: np.ndarray, common: np.ndarray, threshold: Fraction) -> list[np.ndarray]:
    """Hashes of the fragments that a set shows to find the sets it links with.

    ``common`` marks the shingles that many documents hold. How fine the order is cut depends on the size of the larger set of a pair, up to the
    next power of two, so a set shows fragments for every such size of a partner. If d shingles differ,
    all but d of the fragments are equal, and the first d + SHARED in any order common to all sets include SHARED
    equal ones. A set that fills too few fragments for that shows all of them and is cut again in another
    order; after CUTS orders, such sets of one size all meet.
    """
    n, found = len(hashes), []
    apart = most_different(n, threshold)
    size = 1 << (n - 1).bit_length()
    while apart and size < 2 * (n / threshold):
        least = SHARED if size >= FEW else 1
        count = ceil((most_different(size, threshold) + least) * 1.2) + 1
        for cut in range(CUTS):
            code = mix(np.array([size * CUTS + cut], dtype=np.uint64))
            places = mix(hashes + code) if cut else hashes
            by = np.argsort(places) if cut else slice(None)
            part = (places[by] >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            fragments = mix(np.add.reduceat(hashes[by], starts) + code)
            lengths = np.diff(np.append(starts, n))
            order = np.lexsort((fragments, -lengths, np.logical_and.reduceat(common[by], starts)))
            found.append(fragments[order[:apart + least]])
            if len(fragments) >= apart + least:
                break
        else:
            found.append(mix(np.arange(least, dtype=np.uint64) + code))
        size *= 2
    return found


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _rarity(docs: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each slot are, in sixteenths of the mean: one byte per slot.

    Every document is counted. The table has 2 ** SLOT_BITS slots at any input size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for hashes in shingle_sets(batch.column("text"), width):
                np.add.at(counts, _slots(hashes), 1)
        spread = TaskContext.get().partitionId() % 64
        for part, chunk in enumerate(counts.reshape(-1, SLOT_PART)):
            if chunk.any():
                yield _counts_row(part, spread, chunk).to_batches()[0]

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(SLOT_PART, dtype=np.int64)
        for value in rows.column("counts"):
            total += np.frombuffer(value.as_buffer(), dtype="<i8")
        return _counts_row(rows.column("part")[0].as_py(), 0, total)

    schema = "part int, spread int, counts binary"
    sums = docs.select("text").mapInArrow(count, schema)
    sums = sums.groupBy("part", "spread").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema)
    counts = np.zeros(1 << SLOT_BITS, dtype=np.int64).reshape(-1, SLOT_PART)
    for row in sums.collect():
        counts[row["part"]] = np.frombuffer(row["counts"], dtype="<i8")
    return np.minimum(255, counts.ravel() * 16 // max(1, int(counts.mean()))).astype(np.uint8)


def _counts_row(part: int, spread: int, counts: np.ndarray) -> pa.Table:
    return pa.table({"part": pa.array([part], pa.int32()), "spread": pa.array([spread], pa.int32()),
                     "counts": pa.array([counts.astype("<i8").tobytes()], pa.binary())})


def _class_of(hashes: np.ndarray) -> int:
    """One 64-bit value for a whole shingle set."""
    size = mix(np.array([len(hashes)], dtype=np.uint64))
    return int(mix(hashes.sum(keepdims=True, dtype=np.uint64) + size).view(np.int64)[0])


def _fragments(width: int, threshold: Fraction, order):
    """Per document: its class (hash of the whole set), set size and the fragments that the set shows.

    A task gives the fragments once per class; later copies in it have null there.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, seen = order.value, set()
        for batch in batches:
            classes, sizes, shown = [], [], []
            named = batch.column("doc_id").is_valid().to_pylist()
            for known, hashes in zip(named, shingle_sets(batch.column("text"), width)):
                n = len(hashes)
                key = _class_of(hashes) if n and known else None
                classes.append(key)
                sizes.append(n)
                if key is not None and key not in seen:
                    seen.add(key)
                    parts = shown_fragments(hashes, rarity[_slots(hashes)] >= COMMON, threshold)
                    shown.append(np.concatenate(parts).view(np.int64) if parts else None)
                else:
                    shown.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(classes, pa.int64()), pa.array(sizes, pa.int32()),
                                              pa.array(shown, pa.list_(pa.int64()))], names=["doc_id", "class", "n", "fragments"])
    return cut


def _gather(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    batches = list(batches)
    return {name: np.concatenate([b.column(name).to_numpy(zero_copy_only=False) for b in batches])
            for name in batches[0].schema.names} if batches else {}


def _partial_overlaps(threshold: Fraction):
    """Count, for the fragments of one partition, how many of them each pair of classes shares.

    A fragment held by more than SMALL_GROUP classes ties them all to the first of them instead,
    which keeps them together for the exact comparison without listing their pairs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _gather(batches)
        if not rows or not len(rows["fragment"]):
            return
        by = np.lexsort((rows["class"], rows["fragment"]))
        fragment, owner, n = (rows[name][by] for name in ("fragment", "class", "n"))
        fresh = np.ones(len(by), dtype=bool)
        fresh[1:] = (fragment[1:] != fragment[:-1]) | (owner[1:] != owner[:-1])
        fragment, owner, n = fragment[fresh], owner[fresh], n[fresh]
        start = np.flatnonzero(np.concatenate(([True], fragment[1:] != fragment[:-1])))
        size = np.diff(np.append(start, len(fragment)))
        first, group = np.repeat(start, size), np.repeat(size, size)
        found = []
        large = np.flatnonzero((group > SMALL_GROUP) & (first != np.arange(len(first))))
        if len(large):
            ties = np.unique(np.stack([owner[first[large]], owner[large]]), axis=1)
            found.append((ties[0], ties[1], np.full(ties.shape[1], SHARED), np.ones(ties.shape[1], dtype=np.int32)))
        share, low, high = float(threshold), [], []
        places = np.flatnonzero((group > 1) & (group <= SMALL_GROUP))
        for step in range(1, SMALL_GROUP):
            places = places[places + step < first[places] + group[places]]
            if not len(places):
                break
            a, b = places, places + step
            near = np.minimum(n[a], n[b]) >= share * np.maximum(n[a], n[b]) - 1e-6
            low.append(a[near])
            high.append(b[near])
        if low:
            low, high = np.concatenate(low), np.concatenate(high)
            by = np.lexsort((owner[high], owner[low]))
            low, high = low[by], high[by]
            new = np.flatnonzero(np.concatenate(([True], (owner[low][1:] != owner[low][:-1]) | (owner[high][1:] != owner[high][:-1])))) if len(low) else low
            least = np.where(np.minimum(n[low[new]], n[high[new]]) >= FEW, SHARED, 1).astype(np.int32)
            found.append((owner[low[new]], owner[high[new]], np.diff(np.append(new, len(low))), least))
        for a, b, shared, need in found:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(shared, pa.int64()),
                                              pa.array(need, pa.int32())], names=["a", "b", "shared", "need"])
    return count


def _links(docs: DataFrame, groups: DataFrame, classes: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compare the classes of each candidate group exactly: (a, b, links).

    A group is split into blocks of about BLOCK classes by hash, and every two blocks of it meet
    in a task of their own. Small groups share a bin. ``links`` adds up, over the rows of a
    class ``a``, to the documents of other classes linked with it; the rows with a ``b`` are a
    spanning forest of the links.
    """
    members = classes.join(groups.withColumnRenamed("node", "class"), "class").select("class", "doc_id", "copies", "component")
    members = stored(members, "jaccard")
    bins = max(1, members.count() // BLOCK)
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, "component")
    with_text = docs.join(members.hint("shuffle_hash"), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, keep = [], []
            for row, (key, hashes) in enumerate(zip(batch.column("class").to_pylist(), shingle_sets(batch.column("text"), width))):
                if _class_of(hashes) == key:
                    whole.append(hashes.tobytes())
                    keep.append(row)
            kept = batch.select(["class", "copies", "component", "blocks"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(whole, pa.binary())], names=["class", "copies", "component", "blocks", "hashes"])

    sets = with_text.mapInArrow(cut, "class long, copies long, component long, blocks int, hashes binary")
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    sets = (sets.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
            .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component"))))
    return (sets.groupBy("bin", F.col("blocks") == 1, "x", "y")
            .applyInArrow(lambda table: _compare(table, threshold), "a long, b long, links long"))


def _compare(table: pa.Table, threshold: Fraction) -> pa.Table:
    rows = {name: table.column(name).to_numpy() for name in ("class", "copies", "component", "own", "x", "y")}
    hashes = [np.frombuffer(value.as_buffer(), dtype=np.uint64) for value in table.column("hashes").combine_chunks()] \
        if table.num_rows else []
    by = np.lexsort((rows["class"], rows["component"]))
    ends = np.flatnonzero(np.concatenate((rows["component"][by][1:] != rows["component"][by][:-1], [True])))
    found, start = [], 0
    for end in (ends + 1).tolist():
        part = by[start:end]
        part = part[np.concatenate(([True], rows["class"][part][1:] != rows["class"][part][:-1]))]
        start = end
        linked = _linked([hashes[i] for i in part], threshold)
        if rows["x"][part[0]] != rows["y"][part[0]]:
            linked &= rows["own"][part][:, None] != rows["own"][part][None, :]
        found += _forest(rows["class"][part], rows["copies"][part], linked)
    a, b, links = zip(*found) if found else ((), (), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(links, pa.int64())})


def _linked(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Which pairs of sets reach the threshold: overlaps are counted per fragment and summed."""
    size = np.array([len(s) for s in sets], dtype=np.int64)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    held = count[column] > 1
    place = np.cumsum(count > 1) - 1
    column, owner = place[column[held]], owner[held]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.int64)
    by = np.argsort(column, kind="stable")
    column, owner = column[by], owner[by]
    for low in range(0, int(place[-1]) + 1, FRAGMENT):
        at, to = np.searchsorted(column, (low, low + FRAGMENT))
        part = np.zeros((len(sets), min(FRAGMENT, int(place[-1]) + 1 - low)), dtype=np.float32)
        part[owner[at:to], column[at:to] - low] = 1
        overlap += np.rint(part @ part.T).astype(np.int64)
    union = size[:, None] + size[None, :] - overlap
    linked = threshold.denominator * overlap >= threshold.numerator * union
    np.fill_diagonal(linked, False)
    return linked


def _forest(classes: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> list[tuple[int, int | None, int]]:
    """Link counts of every class with links, and a spanning forest of its links."""
    rows = [(int(classes[i]), None, int(copies[linked[i]].sum())) for i in np.flatnonzero(linked.any(axis=1))]
    waiting = linked.any(axis=1)
    while waiting.any():
        edge = [int(np.argmax(waiting))]
        waiting[edge[0]] = False
        while edge:
            i = edge.pop()
            new = np.flatnonzero(linked[i] & waiting)
            waiting[new] = False
            edge += new.tolist()
            rows += [(int(classes[i]), int(classes[j]), 0) for j in new]
    return rows
