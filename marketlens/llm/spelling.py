"""Grouping of words that differ by one letter, so that rare misspellings find their usual form.

Two words are one edit apart exactly if their common beginning and common end together reach the longer
word's length less one. So they share its first or its last half, and only words that share such a
half are compared: as matrices of code points, block against block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TILE_WORDS, TASK_WORDS, CELLS = 1024, 16384, 1 << 22
NEAR = "word string, n_near long, form_n long, form string"


def words_of(docs: DataFrame) -> DataFrame:
    """Every run of letters in the texts, with A-Z in lower case: word, n occurrences."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))).alias("word"))
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    return counted.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word of at least ``least_length`` letters and ``least_count`` occurrences with its usual form.

    A word's ``form`` is the commonest word one edit (a letter more, less or replaced) away, of equally
    common ones the first in code-point order, if it is at least ``ratio`` times as common; else null.
    ``root`` follows the forms to the last one. ``n_near`` counts all words one edit away, and ``n`` and ``form_n``
    are the occurrences of word and form.

    Null and empty texts have no words; repeated rows count each time. No words give no rows.
    """
    words = stored(words_of(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    near = _near_words(words).withColumnRenamed("form_n", "near_n")
    usual = F.col("near_n") >= F.col("n") * ratio
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    return formed.join(_roots(formed, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _near_words(words: DataFrame) -> DataFrame:
    """Per word with near ones: how many, and the commonest of them with its count."""
    longest, first = F.col("longest"), F.ceil(F.col("longest") / 2).cast("int")
    sides = F.explode(F.array(F.lit(True), F.lit(False))).alias("at_start")
    halves = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest")).select("*", sides)
    half = F.when(F.col("at_start"), F.left("word", first)).otherwise(F.right("word", longest - first))
    halves = halves.withColumn("half", F.concat_ws(" ", longest, F.col("at_start").cast("int"), half))

    # A half that many words share is cut into chunks, and each pair of its chunks is a group of its own.
    groups = halves.groupBy("half").agg(F.count("*").alias("held"), F.max(F.length("word") == longest).alias("reached"))
    groups = groups.where("held > 1 and reached").select("half", F.ceil(F.col("held") / TILE_WORDS).cast("int").alias("chunks"))
    dealt = halves.join(groups, "half").withColumn("chunk", F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumn("pair", F.concat_ws(" ", "half", F.least("chunk", "partner"), F.greatest("chunk", "partner")))
    tasks = 1 + words.count() * 4 // TASK_WORDS
    found = (dealt.select("pair", "chunk", "partner", "word", "n", "longest", "at_start", F.pmod(F.xxhash64("pair"), F.lit(tasks)).alias("task"))
             .groupBy("task").applyInArrow(_compare, NEAR))
    best = F.min(F.struct(-F.col("form_n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max("form_n").alias("form_n"), best["form"].alias("form"))


def _compare(table: pa.Table) -> pa.Table:
    """Near words within each pair of chunks, the commonest first."""
    table = table.sort_by([("pair", "ascending"), ("n", "descending"), ("word", "ascending")])
    words, counts = table["word"].to_pylist(), table["n"].to_numpy()
    chunks, partners = table["chunk"].to_numpy(), table["partner"].to_numpy()
    pairs = table["pair"].combine_chunks().dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(np.diff(pairs, prepend=-1, append=-1))
    longest, at_start = table["longest"].to_numpy(), table["at_start"].to_numpy()
    near = [(np.zeros(0, np.int64),) * 3]
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        width = int(longest[begin])
        forward, backward = _code_points(words[begin:end], width), _code_points([word[::-1] for word in words[begin:end]], width)
        for chunk, partner in {(chunks[begin], partners[begin]), (partners[begin], chunks[begin])}:
            asked, others = np.flatnonzero(chunks[begin:end] == chunk), np.flatnonzero(chunks[begin:end] == partner)
            if not len(asked) or not len(others):
                continue
            step = max(1, CELLS // (len(others) * width))
            for rows in np.split(asked, range(step, len(asked), step)):
                shared = _shared(forward[rows], forward[others])
                hit = (shared + _shared(backward[rows], backward[others]) >= width - 1) & (rows[:, None] != others)
                hit &= (forward[rows, -1] != 0)[:, None] | (forward[others, -1] != 0)
                if not at_start[begin]:
                    hit &= shared < (width + 1) // 2  # the others also share the first half, where they are counted
                some = np.flatnonzero(hit.any(axis=1))
                near.append((begin + rows[some], hit[some].sum(axis=1), begin + others[hit[some].argmax(axis=1)]))
    asked, n_near, form = map(np.concatenate, zip(*near))
    return pa.table({"word": table["word"].take(pa.array(asked)), "n_near": n_near, "form_n": counts[form], "form": table["word"].take(pa.array(form))})


def _code_points(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, padded with 0 at the end."""
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _shared(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row of ``some`` with every row of ``others``."""
    return np.logical_and.accumulate(some[:, None] == others, axis=2).sum(axis=2)


def _roots(formed: DataFrame, ratio: int) -> DataFrame:
    """The last form that each word with a form leads to: word, root.

    Every pass follows twice as many steps. As each form is ``ratio`` times as common as its word, few are needed.
    """
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    most, steps = formed.agg(F.max("n")).first()[0] or 0, 0
    while ratio ** steps < most:
        steps += 1
    for _ in range(steps.bit_length()):
        following = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return links
