"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has an edge: (node, component).

    ``edges`` holds pairs of long ids ``a`` and ``b`` in any order; loops, repeats and nulls are
    allowed and an empty table gives an empty result. In turns, each node's larger neighbours
    and then its smaller ones are tied to the smallest id in its neighbourhood, until every tree
    is a star. The number of turns grows with the logarithm of the largest distance, and no
    node's neighbours are ever gathered in one place.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "components")
    state = _fingerprint(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)), "components")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    tied = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
    return tied.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return int(row[0]), int(row[1] or 0)


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` nodes reaches over the links (i, j), for one task's share."""
    first = np.arange(n)
    while True:
        before = first.copy()
        least = np.minimum(first[i], first[j])
        np.minimum.at(first, i, least)
        np.minimum.at(first, j, least)
        first = first[first]
        if (first == before).all():
            return first
