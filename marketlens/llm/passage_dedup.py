"""Removal of long passages that occur more than once, by enhanced suffix arrays.

Sorting every suffix of a large collection is out of reach, but a repeated passage shows at a few
of its positions. In each text, those positions are anchors whose next ANCHOR bytes have the
smallest hash within any passage of the wanted length around them. Equal passages have equal
anchors at equal places, so suffixes that start at anchors are enough, and only anchors that
occur more than once matter.

These suffixes are dealt out by their first bytes and sorted. A scan with a stack then walks the tree of
common-prefix intervals, all occurrences of one continuation at a time. Where the text before them
differs, the repeat is maximal to the left too, and every occurrence of it is reported with its extent.

A passage that a good part of all texts share would bring all its suffixes to one task. Anchors with
that many occurrences take another way to the same spans: Spark counts the passages of the wanted length
around them, which adds up equal ones before they move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shingles import mix, powers, text_blocks
from marketlens.llm.storage import stored

ANCHOR = 64
_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0xD1342543DE82EF95)
_STEP_BACK = np.uint64(pow(0xD1342543DE82EF95, -1, 2**64))
_PLACE_BITS = np.uint64(28)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def passage_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers(_STEP, len(data)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(_STEP_BACK, len(data))[:len(sums) - width])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor positions of a text and the hashes of the ANCHOR bytes there.

    Every ``length`` neighbouring bytes hold the rightmost smallest one of their own.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = passage_hashes(data, ANCHOR)
    place = np.arange(len(hashes), dtype=np.uint64) & np.uint64((1 << 28) - 1)
    keys = (hashes >> _PLACE_BITS << _PLACE_BITS) | (np.uint64((1 << 28) - 1) - place)
    width = length - ANCHOR + 1
    least = _sliding(keys, width, np.minimum)
    around = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    at = np.flatnonzero(_sliding(around, width, np.maximum) == keys)
    return at, hashes[at]


def periodic_runs(at: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Anchors to keep, and runs of text that repeat themselves every few bytes.

    Where one anchor follows another of the same content after at most ANCHOR bytes, again and again, the
    text between is periodic. Every passage inside a long enough run occurs twice in it, so the
    run is a repeat as a whole. Only the anchors near its ends can lie in passages that leave it.
    """
    gaps = np.diff(at)
    step = np.where((hashes[1:] == hashes[:-1]) & (gaps <= ANCHOR), gaps, 0)
    keep, runs = np.ones(len(at), dtype=bool), []
    first = np.flatnonzero(np.concatenate(([True], step[1:] != step[:-1]))) if len(step) else step
    for i, j in zip(first.tolist(), [*first[1:].tolist(), len(step)]):
        stop = int(at[j]) + ANCHOR
        if step[i] and stop - at[i] >= length + step[i]:
            runs.append((int(at[i]), stop))
            keep[i:j] &= at[i:j] - at[i] < length
    return keep, runs


def _lcp(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Common prefix of each row with the one before it; 0 for the first."""
    found = np.zeros(len(rows), dtype=np.int64)
    for start in range(1, len(rows), 4096):
        stop = min(len(rows), start + 4096)
        differs = rows[start:stop] != rows[start - 1:stop - 1]
        first = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
        found[start:stop] = np.minimum(first, np.minimum(sizes[start:stop], sizes[start - 1:stop - 1]))
    return found


def _sorted(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of byte strings of up to ``width`` bytes, and common prefixes in that order."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    rows = np.frombuffer(b"".join(texts[i].ljust(width, b"\0") for i in order), dtype=np.uint8).reshape(len(texts), width)
    return np.array(order), _lcp(rows, np.array([len(texts[i]) for i in order]))


def prefix_intervals(lcp: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Nodes of the common-prefix interval tree: (first, last, depth), deepest first along each branch.

    Suffixes ``first`` to ``last`` in sorted order share exactly ``depth`` >= ``least`` bytes.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*lcp.tolist(), 0]):
        start = i - 1
        while stack and stack[-1][1] > depth:
            start, held = stack.pop()
            yield start, i - 1, held
        if depth >= least and (not stack or stack[-1][1] < depth):
            stack.append((start, depth))


class _RangeMinimum:
    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            half, last = 2 ** (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest value at places low + 1 .. high."""
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.levels[k][low[own] + 1], self.levels[k][high[own] + 1 - 2 ** k])
        return found


def repeat_extents(before: list[bytes], after: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats of at least ``length`` bytes reach to both sides of each suffix start.

    ``after`` holds the suffixes and ``before`` the reversed text in front of them. In each interval of the tree the
    occurrences are put in the order of what comes before them. Where neighbours in that order differ,
    the repeat ends on the left; each occurrence keeps its longest repeat. 0 and 0 if there is none.
    """
    order, lcp = _sorted(after, length)
    back, back_lcp = _sorted(before, length)
    rank = np.empty(len(back), dtype=np.int64)
    rank[back] = np.arange(len(back))
    shared = _RangeMinimum(back_lcp)
    left, right = np.zeros(len(after), np.int64), np.zeros(len(after), np.int64)

    def report(one: np.ndarray, two: np.ndarray, depth: np.ndarray | int, common: np.ndarray) -> None:
        long = common + depth >= length
        depth = np.broadcast_to(depth, common.shape)[long]
        for side in (one[long], two[long]):
            np.maximum.at(left, side, common[long])
            np.maximum.at(right, side, depth)

    pairs = []
    for first, last, depth in prefix_intervals(lcp, min(ANCHOR, length)):
        if last == first + 1:
            pairs.append((first, depth))
            continue
        members = order[first:last + 1]
        members = members[np.argsort(rank[members])]
        places = rank[members]
        report(members[:-1], members[1:], depth, shared.between(places[:-1], places[1:]))
    if pairs:
        first, depth = np.array(pairs).T
        one, two = order[first], order[first + 1]
        places = np.sort([rank[one], rank[two]], axis=0)
        report(one, two, depth, shared.between(*places))
    return left, right


def crowded_spans(around: DataFrame, length: int) -> DataFrame:
    """Repeats around anchors that occur too often for one task: key, start and stop.

    ``around`` has key, at, before (reversed) and after of each occurrence, as ``repeat_extents`` takes them.
    A passage counts as repeated if it holds the anchor at the same place for two occurrences.
    """
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, at, before, after in zip(*(batch.column(name).to_pylist() for name in ("key", "at", "before", "after"))):
                data = np.frombuffer(before[::-1] + after, dtype=np.uint8)
                if len(data) < length:
                    continue
                mark = passage_hashes(data[len(before):len(before) + ANCHOR], ANCHOR)
                starts = np.arange(len(data) - length + 1) - len(before)
                found = mix(passage_hashes(data, length) + starts.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(mark, len(found)).view(np.int64)), pa.array(found.view(np.int64)), pa.array([key] * len(found), pa.binary()),
                                                  pa.array(np.full(len(found), at)), pa.array(starts + at)], names=["mark", "passage", "key", "at", "start"])

    found = stored(around, "crowded").mapInArrow(passages, "mark long, passage long, key binary, at long, start long")
    place = F.xxhash64("key", "at")
    repeated = found.groupBy("mark", "passage").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one != other")
    repeated = stored(repeated.select("mark", "passage"), "crowded_passages")
    return (found.join(repeated, ["mark", "passage"], "left_semi").groupBy("key", "at")
            .agg(F.min("start").alias("start"), (F.max("start") + length).alias("stop")).drop("at"))


def repeated_spans(docs: DataFrame, length: int = 400, crowd: int = 100_000) -> DataFrame:
    """Where texts hold bytes of passages of ``length`` or more bytes that also start elsewhere.

    One row per distinct text with such bytes: key (MD5 of the text) and spans, a list of (start,
    stop) byte offsets that may overlap. A text that occurs twice repeats as a whole. Anchors with more than
    ``crowd`` occurrences, each about 750 bytes, are spread over many tasks; the spans do not depend on it.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where(F.octet_length("text") >= length)
    texts = texts.select(F.unhex(F.md5(F.col("text").cast("binary"))).alias("key"), "text")
    copied = texts.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("stop")).where("n > 1")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for row, data, offsets in text_blocks(batch.column("text")):
                owners, places, marks, periodic = [], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
                for i, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    if keys[row + i] not in seen:
                        seen.add(keys[row + i])
                        at, hashes = anchors(data[start:stop], length)
                        keep, runs = periodic_runs(at, hashes, length)
                        owners += [keys[row + i]] * int(keep.sum())
                        places.append(at[keep])
                        marks.append(hashes[keep])
                        periodic += [(keys[row + i], *run) for run in runs]
                yield pa.RecordBatch.from_arrays([pa.array(owners, pa.binary()), pa.array(np.concatenate(places)), pa.array(np.concatenate(marks).view(np.int64)),
                                                  pa.nulls(len(owners), pa.int64())], names=["key", "at", "mark", "stop"])
                if periodic:
                    own, begin, end = zip(*periodic)
                    yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), pa.array(begin, pa.int64()), pa.nulls(len(own), pa.int64()), pa.array(end, pa.int64())],
                                                     names=["key", "at", "mark", "stop"])

    found = stored(texts.mapInArrow(mark, "key binary, at long, mark long, stop long").distinct(), "passages")
    marked = found.where("mark is not null").select("key", "at", "mark")
    repeated = stored(marked.groupBy("mark").count().where("count > 1"), "repeated_anchors")

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for key, text, places in zip(batch.column("key").to_pylist(), batch.column("text"), batch.column("places")):
                if key in seen:
                    continue
                seen.add(key)
                data, places = text.as_buffer().to_pybytes(), places.as_py()
                before = [data[max(0, at - length + ANCHOR):at][::-1] for at in places]
                after = [data[at:at + length] for at in places]
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(places), pa.binary()), pa.array(places, pa.int64()), pa.array(before, pa.binary()),
                                                  pa.array(after, pa.binary())], names=["key", "at", "before", "after"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), schema=pa.schema([("key", pa.binary()), ("at", pa.int64()), ("before", pa.binary()), ("after", pa.binary())]))
        own = list(zip(rows.column("key").to_pylist(), rows.column("at").to_pylist()))
        once = list(dict(zip(own, range(len(own)))).values())
        if once:
            rows = rows.take(pa.array(once))
            left, right = repeat_extents(rows.column("before").to_pylist(), rows.column("after").to_pylist(), length)
            at, found = rows.column("at").to_numpy(), np.flatnonzero(right)
            yield pa.RecordBatch.from_arrays([rows.column("key").combine_chunks().take(pa.array(found)), pa.array((at - left)[found]), pa.array((at + right)[found])],
                                             names=["key", "start", "stop"])

    def surroundings(marks: DataFrame) -> DataFrame:
        wanted = marked.join(marks.select("mark"), "mark").groupBy("key").agg(F.collect_list("at").alias("places"))
        return texts.join(wanted.hint("shuffle_hash"), "key").mapInArrow(surround, "key binary, at long, before binary, after binary")

    around = surroundings(repeated.where(F.col("count") <= crowd)).repartition(F.substring("after", 1, ANCHOR))
    spans = around.mapInArrow(extend, "key binary, start long, stop long")
    crowded = repeated.where(F.col("count") > crowd)
    if not crowded.isEmpty():
        spans = spans.unionByName(crowded_spans(surroundings(crowded), length))
    whole = copied.select("key", F.lit(0).cast("long").alias("start"), F.col("stop").cast("long").alias("stop"))
    periodic = found.where("mark is null").select("key", F.col("at").alias("start"), "stop")
    return spans.unionByName(whole).unionByName(periodic).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def drop_repeated_passages(docs: DataFrame, length: int = 400, crowd: int = 100_000) -> DataFrame:
    """Remove every byte covered by a passage of ``length`` bytes that also starts anywhere else.

    Passages lie within one text but may repeat within it; all are judged on the input, so no copy
    stays. Keeps all columns and rows; adds or replaces kept (remaining bytes), n_bytes, n_removed and
    n_spans (maximal removed runs). A null text counts as empty. ``crowd`` is that of ``repeated_spans``.
    """
    @F.arrow_udf("struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, sizes, removed, runs = [], [], [], []
        for text, found in zip(texts, spans):
            data, parts, end, n = text.as_buffer().to_pybytes() if text.is_valid else b"", [], 0, 0
            for start, stop in sorted((span["start"], span["stop"]) for span in found.as_py() or ()):
                if start > end or not n:
                    parts.append(data[end:start])
                    n += 1
                end = max(end, stop)
            parts.append(data[end:])
            kept.append(b"".join(parts))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            runs.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(values, pa.int64()) for values in (sizes, removed, runs))],
                                          names=["kept", "n_bytes", "n_removed", "n_spans"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(text.cast("binary"))).alias("key"))
    rows = rows.join(repeated_spans(docs, length, crowd).hint("shuffle_hash"), "key", "left")
    names = ["kept", "n_bytes", "n_removed", "n_spans"]
    made = rows.select("row", cut(F.col("row.text").cast("string"), F.col("spans")).alias("made"))
    return made.select(*(F.col(f"row.`{name}`") for name in docs.columns if name not in names), *(F.col(f"made.{name}") for name in names))
