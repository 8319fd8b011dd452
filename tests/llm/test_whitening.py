"""Whitening against plain linear algebra on the distinct vectors."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from marketlens.llm.whitening import rounded_parts, whiten


def plain_whitening(rows, components):
    """Eigenvalue shares, deviations and whitened coordinates (up to sign) per row index."""
    distinct = np.unique(np.array(rows), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:components]
    offsets = n * np.array(rows) - sums
    return n, (offsets ** 2).sum(axis=1), offsets / n @ directions[:, order] / np.sqrt(variances[order]), variances[order] / variances.sum()


@pytest.mark.parametrize("length, components", [(6, 4), (3, 16)])
def test_whitening_matches_plain_algebra(spark, length, components):
    # Made-up vectors with uneven variances, far from 0; a third of the rows are one vector.
    rng = np.random.default_rng(length)
    vectors = (rng.normal(size=(120, length)) * np.arange(1, length + 1) * 20).astype(int) + 1_000_000
    vectors[60:100] = vectors[0]
    frame = spark.createDataFrame([(i % 110, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, parts array<long>, n string")
    found = whiten(frame, components).collect()
    n, deviations, whitened, explained = plain_whitening(vectors.tolist(), components)
    assert len(found) == 120 * min(length, components) and {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9
    got = defaultdict(list)
    for r in found:
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        got[r.vec_id, r.deviation].append((r.component, r.whitened))
    sign = {}
    for i, (deviation, row) in enumerate(zip(deviations.tolist(), whitened.tolist())):
        for component, value in got[i % 110, deviation]:
            want = row[component - 1]
            if abs(want) > 0.01:
                assert sign.setdefault(component, np.sign(want * value)) == np.sign(want * value)
            assert abs(value) == pytest.approx(abs(want), abs=1e-8)


def test_lengths_are_whitened_apart_and_flat_directions_have_no_value(spark):
    rows = [(1, [0, 5]), (2, [2, 5]), (3, [7]), (4, []), (None, [2, 5])]
    found = {(r.vec_id, r.component): (r.n, r.deviation, r.whitened and abs(round(r.whitened, 9)), r.explained)
             for r in whiten(spark.createDataFrame(rows, "vec_id long, parts array<long>")).collect()}
    assert found == {(1, 1): (2, 4, 1.0, 1.0), (1, 2): (2, 4, None, 0.0), (2, 1): (2, 4, 1.0, 1.0), (2, 2): (2, 4, None, 0.0),
                     (None, 1): (2, 4, 1.0, 1.0), (None, 2): (2, 4, None, 0.0), (3, 1): (1, 0, None, None)}


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")])]
    found = rounded_parts(spark.createDataFrame(rows, "vec_id int, embedding array<float>")).collect()
    assert [(r.vec_id, r.parts) for r in found] == [(1, [1_000_032, 999_999])]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert whiten(rounded_parts(empty)).count() == 0
