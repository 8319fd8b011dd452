"""Line removal against a plain count, and an index that forgets what is taken out."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from marketlens.llm.line_dedup import CuckooFilter, LineIndex, drop_repeated_lines

SPACE = " \t\n\v\f\r"


def brute_force(rows):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found)


def made_up(seed):
    rng = random.Random(seed)
    lines = [f"line {i} " + "é" * rng.randrange(8, 18) for i in range(30)] + ["short", "", "   "]
    return [(i, "\n".join(rng.choice([str, str.upper, lambda s: f" {s}\t"])(rng.choice(lines)) for _ in range(rng.randrange(1, 6)))) for i in range(60)]


def test_matches_a_plain_count(spark):
    rows = [*made_up(1), (70, None), (71, ""), (72, "x" * 20), (72, "x" * 20), (73, "X" * 20)]
    docs = spark.createDataFrame([(i, t, 5, "k") for i, t in rows], "doc_id long, text string, n_lines int, keys string")
    found = drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "n_lines", "keys", "n_dropped"]
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == brute_force(rows)
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_removed_documents_leave_no_trace(spark):
    rows = made_up(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drops = lambda index: sorted((r.doc_id, sorted(map(bytes, r.keys))) for r in index.repeated_lines(None).collect())
    half = docs.where("doc_id < 30")
    once, whole = LineIndex.build(half), LineIndex.build(docs)
    grown = once.add(docs.where("doc_id >= 30"))
    assert drops(grown) == drops(whole) != drops(once)
    assert drops(grown.remove(docs.where("doc_id >= 30"))) == drops(once)


def test_filter_holds_all_and_lets_go():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**63, 20000, dtype=np.uint64)
    held = CuckooFilter.sized(len(hashes))
    assert held.insert(hashes) and held.contains(hashes).all()
    held.delete(hashes[:10000])
    assert held.contains(hashes[10000:]).all() and held.contains(hashes[:10000]).mean() < 0.01
    held.delete(hashes[10000:])
    assert not held.marks.any()
