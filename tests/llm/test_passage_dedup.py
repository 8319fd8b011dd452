"""Removal of repeated passages against a look at every window of every text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from marketlens.llm.passage_dedup import drop_repeated_passages, prefix_intervals


def brute_force(texts, length):
    """(bytes, removed, runs, kept) per text, window by window."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        found.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return found


def collection(seed):
    """Made-up texts that share passages around the limit, inside each other and within one text."""
    rng = random.Random(seed)
    make = lambda n: "".join(rng.choice("abcdefgé \n") for _ in range(n))
    passages = [make(rng.randrange(90, 240)) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [make(rng.randrange(0, 150))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            cut = rng.randrange(0, 40)
            parts += [passage[cut:len(passage) - rng.randrange(0, 40)], make(rng.randrange(0, 60))]
        texts.append("".join(parts))
    run = "For " * 90
    return texts + [texts[0], None, "", "x" * 99, "x" * 100, "x" * 101, "a" * 700, "ab" * 300, make(50) + run, run[:130] + make(40), make(9) + run[2:111], texts[5] + texts[5]]


@pytest.mark.parametrize("seed, crowd", [(0, 100_000), (1, 100_000), (2, 100_000), (0, 1), (1, 4), (2, 1)])
def test_matches_every_window(spark, seed, crowd):
    texts = collection(seed)
    docs = spark.createDataFrame([(i, text, "k") for i, text in enumerate(texts)], "doc_id long, text string, key string")
    found = drop_repeated_passages(docs, 100, crowd).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == brute_force(texts, 100)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_intervals_of_a_small_suffix_array():
    # Common prefixes of a$, ana$, anana$, banana$, na$, nana$ in sorted order.
    assert list(prefix_intervals(np.array([0, 1, 3, 0, 0, 2]), 1)) == [(1, 2, 3), (0, 2, 1), (4, 5, 2)]
