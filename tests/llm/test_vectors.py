"""Vector search and near copies among embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import embedding_dedup
from marketlens.llm.embedding_dedup import near_vectors
from marketlens.llm.vector_search import top_matches, whole_parts


def made_up(seed, n=300, length=8):
    """Made-up vectors: loose ones, clusters of near copies, exact copies and unusable ones."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, length))
    rows[50:120] = rows[0] + rng.normal(size=(70, length)) * 0.25
    rows[120:140] = rows[1]
    rows[140:150] = rows[2] * 3
    rows = rows.round(3).tolist()
    return [*enumerate(rows), (900, None), (901, [0.0] * length), (902, [float("nan")] + [1.0] * (length - 1)), (903, [None] + [1.0] * (length - 1)), (904, [])]


@pytest.mark.parametrize("seed", range(2))
def test_near_vectors_match_all_pairs(spark, seed):
    rows = made_up(seed)
    found = near_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n_links int"))
    units = np.array([v for _, v in rows[:300]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(300)
    while True:
        new = np.array([min(component[i], component[linked[i]].min(initial=300)) for i in range(300)])
        if (new == component).all():
            break
        component = new
    want = [(i, int(linked[i].sum()), int(component[i]), bool(component[i] == i)) for i in range(300)] + [(i, 0, i, True) for i in range(900, 905)]
    assert sorted(tuple(r) for r in found.collect()) == want


def test_vectors_link_within_their_length(spark):
    # Made-up vectors of three lengths; the longest one is alone.
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [2.0, 0.0, 0.1]), (6, [2.0, 0.0, 0.1]), (7, [1.0] + [0.0] * 8)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 2, 4, True), (5, 2, 4, False),
                                                         (6, 2, 4, False), (7, 0, 7, True)]


def test_top_matches_rank_ties_by_id(spark):
    rows = made_up(3)
    parts = whole_parts(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = top_matches(parts, parts.where("vec_id % 10 = 1 and vec_id < 300")).collect()
    whole = np.floor(256 * np.array([v for _, v in rows[:300]])).astype(int)
    want = []
    for query in range(1, 300, 10):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(tuple(r) for r in found) == want


def test_few_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    few = whole_parts(spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])], kind))
    assert sorted((r.query_id, r.rank, r.vec_id) for r in top_matches(few, few.where("vec_id = 1")).collect()) == [(1, 1, 2), (1, 2, 3)]
    none = spark.createDataFrame([], kind)
    assert top_matches(whole_parts(none), whole_parts(none)).collect() == [] and near_vectors(none).collect() == []


def test_top_matches_have_the_length_of_the_query(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 0.0]), (3, [9.0]), (4, [5.0]), (5, [9.0, 9.0, 9.0]), (6, [0.0, -1.0])]
    parts = whole_parts(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1)
    assert sorted(map(tuple, top_matches(parts, parts, 2).collect())) == [
        (1, 1, 2, 3), (1, 2, 6, -2), (2, 1, 1, 3), (2, 2, 6, 0), (3, 1, 4, 45), (4, 1, 3, 45), (6, 1, 2, 0), (6, 2, 1, -2)]


def test_blocks_are_not_copied_for_every_partner(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    joined, join = [], embedding_dedup._join_blocks
    monkeypatch.setattr(embedding_dedup, "_join_blocks", lambda *given: joined.append(join(*given)) or joined[-1])
    # As for blocks that are too large to be sent to every task.
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        test_near_vectors_match_all_pairs(spark, 5)
        plan = joined[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    # Grouping the pairs would write both blocks of each.
    assert "CartesianProduct" in plan and "FlatMapGroups" not in plan
