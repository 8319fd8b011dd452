"""The source mix meets its targets, worked out here step by step."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marketlens.llm.source_mix import mix_sources


def targets(size, weights=(1, 2, 3), most=3):
    """Share all words by weight; full sources leave the round until none is over its limit."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(size, key=lambda s: (s is None, (s or "").encode())))}
    target, free, left = {}, set(size), float(sum(size.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > most * size[s]}
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: most * size[s] for s in full}
        left -= sum(most * size[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("seed", range(3))
def test_every_source_meets_its_target(spark, seed):
    rng = random.Random(seed)
    rows = [(i, "w \t" * rng.choice([0, 1, 3, 3, 20, 200]), rng.choice(["a", "a", "a", "b", "é", "Z", None, "tiny"] if i > 40 else ["a", "tiny"])) for i in range(300)]
    rows += [(1000, None, "b"), (1001, "one", "empty"), (None, "null id", "b"), rows[50], rows[50]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = mix_sources(docs).collect()
    size, taken = Counter(), Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    for r in found:
        assert 0 <= r.taken <= 3 * r.size and r.source_size == size[r.source]
        taken[r.source] += r.taken
    want = targets(size)
    assert len(found) == len(rows) and all(abs(taken[s] - want[s]) <= 1 and abs(r.target - want[r.source]) < 1e-6 for s in size for r in found)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_empty_inputs(spark):
    kind = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], kind)).collect() == []
    assert [r.taken for r in mix_sources(spark.createDataFrame([(1, "", "a"), (2, None, None)], kind)).collect()] == [0, 0]
