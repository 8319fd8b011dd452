"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from marketlens.llm import jaccard_join
from marketlens.llm.jaccard_join import similar_documents


def brute_force(rows, width, threshold):
    """{row number: (set size, links, component)} by comparing every pair."""
    sets = []
    for _, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and rows[i][0] is not None and rows[j][0] is not None and len(a & b) >= threshold * len(a | b):
                links[i] += 1
                links[j] += 1
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((rows[i][0] if rows[i][0] is not None else -1, len(sets[i]), links[i], least.get(top(i), -1)) for i in range(len(rows)))


def collection(seed):
    """Made-up word lists with copies, near copies, a quoted passage and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    rows = []
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 8, 12, 40, 150]))
        if base % 3 == 0:
            words[1:1] = passage
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((rng.randrange(10 ** 6), rng.choice([" ", "\n", "  "]).join(copy)))
    rows += [(7, None), (8, ""), (9, " \t "), (10, "one"), (11, "ONE"), (None, rows[0][1]), rows[3], (12, "É two"), (13, "é two")]
    return rows


@pytest.mark.parametrize(("width", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
@pytest.mark.parametrize("small_group", [2, 48])
def test_matches_all_pairs(spark, monkeypatch, width, threshold, small_group):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", small_group)
    rows = collection(width)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, class string")
    found = similar_documents(docs, width, threshold).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, r.n_links, -1 if r.component_id is None else r.component_id) for r in found)
    assert got == brute_force(rows, width, threshold)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5)])
def test_linked_sets_show_equal_fragments(threshold):
    rng = np.random.default_rng(3)
    for n in [*range(2, 80), 127, 128, 129, 400, 1000]:
        whole = np.unique(rng.integers(0, 2 ** 64, n, dtype=np.uint64))
        apart = jaccard_join.most_different(n, threshold)
        for less in range(apart + 1):
            # A set that lacks some shingles and has others instead, as many as a link allows.
            extra = max(k for k in range(apart + 1) if k == 0 or n - less >= threshold * (n + k)) if n - less >= threshold * n else None
            if extra is None or less + extra == 0:
                continue
            other = np.unique(np.concatenate((whole[rng.permutation(n)[less:]], rng.integers(0, 2 ** 64, extra, dtype=np.uint64))))
            shown = [np.concatenate(jaccard_join.shown_fragments(s, s % np.uint64(3) == 0, threshold)) for s in (whole, other)]
            assert len(np.intersect1d(*shown)) >= (jaccard_join.SHARED if min(n, len(other)) >= jaccard_join.FEW else 1)


def test_common_passages_do_not_tie_unlike_documents(spark, monkeypatch):
    compared = []
    links = jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", lambda docs, groups, *rest: compared.append(groups.count()) or links(docs, groups, *rest))
    rng = random.Random(1)
    passages = [" ".join(f"p{i}w{j}" for j in range(60)) for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(rng.sample(passages, 20))) for i in range(300)], "doc_id long, text string")
    assert {row["n_links"] for row in similar_documents(docs, 3, Fraction(9, 10)).collect()} == {0}
    assert compared[0] < 30
