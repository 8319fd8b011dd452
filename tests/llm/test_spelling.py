"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marketlens.llm import spelling
from marketlens.llm.spelling import spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(words):
    """The expected rows from a look at all pairs."""
    counts = {word: n for word, n in Counter(words).items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("tile", [1024, 3])
def test_variants_match_all_pairs(spark, monkeypatch, tile):
    # Made-up words over few letters, so that many are one edit apart; a small tile cuts shared halves into chunks.
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    rng = random.Random(tile)
    stems = ["".join(rng.choices("abé", k=rng.choice([6, 7, 8, 9, 12]))) for _ in range(25)]
    words = []
    for stem in stems:
        for n in (1200, 110, 9, 3, 2, 2):
            words += [stem] * n
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "a", "b", "é" + stem[at]]) + stem[at + 1:]
    rng.shuffle(words)
    docs = [(i, " 1\n".join(words[i::50]), 0) for i in range(50)] + [(51, None, 0), (52, "", 0)]
    found = spelling_variants(spark.createDataFrame(docs, "doc_id long, text string, n int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_variants(words), key=lambda r: r[0])


def test_letters_and_case(spark):
    text = "Straßen-STRAßEN straßen x2 ÀÉÎÕÜÝÞ ÀÉÎÕÜÝÞ àéîõüýþ àéîõüýþ Ωstraßen"
    found = spelling_variants(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sorted((r.word, r.n, r.n_near) for r in found) == [("straßen", 4, 0), ("ÀÉÎÕÜÝÞ", 2, 0), ("àéîõüýþ", 2, 0)]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None), (2, "1 2 short")], "doc_id long, text string")).count() == 0
