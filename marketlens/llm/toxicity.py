"""Toxicity scores that see through disguised spelling.

A disguised word is read as the output of a noisy channel: someone had a word in mind and
replaced letters by look-alikes, stretched them or put separators between them. The Viterbi
algorithm finds the likeliest original in the lattice of possible readings under a character
model counted over the whole collection. A separator may also end a word: the pieces between separators
are put together to the likeliest words, by how common these are in the whole collection. Scores come from the restored words and word beginnings
that mark toxic documents among all labelled ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shingles import text_blocks
from marketlens.llm.storage import stored

# Letters that a digit or sign can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
OUTSIDE = ".,;:?!\"'()[]{}<>%&*#~`-_/\\"
SWAP, STRETCH, SEPARATE = 1.0, 0.5, 0.2
SPACED = re.compile(r"(?<!\S)\w(?:[ .*_-]{1,2}\w){2,}(?!\w)")
STRETCHED = re.compile(r"(.)\1\1")
STEMS = (5, 4)
# Cost of each letter of a word never seen.
UNSEEN = log(10)
MEMO = 1 << 18
# Counts that a task holds before it passes them on.
HELD = 1 << 19
# Share of all words from which on a word has a cost of its own, which keeps their table small at any size.
RARE = 1e-7
# Labels that every task gets a copy of, about 50 MB; with more of them, the texts move to their labels.
FEW_LABELS = 1_000_000
# Share of labels taken to be wrong, so that a few quiet documents give no certainty.
LABEL_NOISE = 0.01

# Symbols of the character model: 0 ends a word, 1-26 are a-z, 27 is any byte of another letter.
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[128:] = 27
_SYMBOL[ord("A"):ord("Z") + 1] = _SYMBOL[ord("a"):ord("z") + 1] = np.arange(1, 27)


def _symbol(char: str) -> int:
    return int(_SYMBOL[ord(char)]) if char < "\x80" else 27


def character_costs(docs: DataFrame) -> np.ndarray:
    """-ln p(symbol | two before) as a 28 x 28 x 28 table, counted over every text of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28 ** 3, dtype=np.int64)
        for batch in batches:
            for _, data, _ in text_blocks(batch.column("text")):
                symbols = np.concatenate(([0, 0], _SYMBOL[data], [0]))
                total += np.bincount((symbols[:-2] * 28 + symbols[1:-1]) * 28 + symbols[2:], minlength=28 ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["at", "n"])

    counts = np.ones(28 ** 3)
    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "at long, n long")
    for row in rows.groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] += row["n"]
    counts = counts.reshape(28, 28, 28)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, costs: np.ndarray) -> list[str]:
    """Likeliest letters behind a disguised word (lower case), in pieces as its separators cut it.

    Viterbi decoding of the readings of each character.
    """
    runs: list[tuple[str, int]] = []
    for char in word:
        if runs and runs[-1][0] == char:
            runs[-1] = char, runs[-1][1] + 1
        else:
            runs.append((char, 1))
    # Each state holds its cost and the way there: the last letters and the way before them.
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for char, times in runs:
        if char.isalpha():
            readings = [(char, (times > 1) * STRETCH)] + [(char * 2, (times > 2) * STRETCH)] * (times > 1)
        elif char in LOOK_ALIKES:
            readings = [(letter * k, SWAP) for letter in LOOK_ALIKES[char] for k in range(1, min(times, 2) + 1)]
        else:
            readings = [("", SEPARATE)]
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (cost, way) in best.items():
            for letters, price in readings:
                x, y, total = a, b, cost + price
                for letter in letters:
                    z = _symbol(letter)
                    total += costs[x, y, z]
                    x, y = y, z
                if (x, y) not in step or total < step[x, y][0]:
                    step[x, y] = total, (letters or " ", way)
        best = step
    way = best[min(best, key=lambda state: best[state][0] + costs[state][0])][1]
    parts = []
    while way:
        letters, way = way
        parts.append(letters)
    return "".join(reversed(parts)).split()


def join_pieces(pieces: list[str], known: dict[str, float], longest: int) -> list[str]:
    """Likeliest words made up of neighbouring pieces, given the costs of ``known`` words ("": any other).

    No known word has more than ``longest`` letters. Other words may have any length: they go on piece by piece.
    """
    best, other = [(0.0, 0)], (float("inf"), 0)
    for end, piece in enumerate(pieces, start=1):
        begun = best[-1][0] + known[""]
        other = min((begun, end - 1), other, key=lambda way: way[0])
        other = other[0] + UNSEEN * len(piece), other[1]
        found, word = other, ""
        for start in range(end - 1, -1, -1):
            word = pieces[start] + word
            if len(word) > longest:
                break
            if word in known and best[start][0] + known[word] < found[0]:
                found = best[start][0] + known[word], start
        best.append(found)
    words, end = [], len(pieces)
    while end:
        start = best[end][1]
        words.append("".join(pieces[start:end]))
        end = start
    return words[::-1]


def word_costs(texts: DataFrame) -> dict[str, float]:
    """-ln p(word) of the plain words of ``texts``; "" has the cost of being none of them.

    Every text is counted. Words found once, or less often than RARE, have no cost of their own.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in chain(batches, [None]):
            for text in batch.column("text").to_pylist() if batch is not None else ():
                total.update((text or "").lower().split())
            if batch is not None and len(total) < HELD:
                continue
            words = Counter()
            for token, n in total.items():
                word = token.strip(OUTSIDE)
                if word.isalpha():
                    words[word] += n
            total.clear()
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["word", "n"])

    counts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts.where("n > 1"), "toxicity_words")
    total = 1 + (counts.agg(F.sum("n")).first()[0] or 0)
    rows = counts.where(F.col("n") >= total * RARE).collect()
    return {"": log(total)} | {row["word"]: log(total / row["n"]) for row in rows}


def plain_words(text: str, costs: np.ndarray, known: dict[str, float], memo: dict[str, list[str]], longest: int | None = None) -> set[str]:
    """Distinct words of a text in lower case, without outer punctuation and with disguises undone.

    What separators cut counts both as one word and as the words its pieces make up.
    """
    longest = max(map(len, known)) if longest is None else longest
    text = text.lower()
    tokens = set(text.split())
    tokens.update(SPACED.findall(text))
    found = set()
    for token in tokens:
        words = memo.get(token)
        if words is None:
            word = token.strip(OUTSIDE)
            if word and (not word.isalpha() or STRETCHED.search(word)) and any(c.isalpha() for c in word):
                pieces = restore(word, costs)
                words = ["".join(pieces), *(join_pieces(pieces, known, longest) if len(pieces) > 1 else ())]
            else:
                words = [word] if word else []
            if len(memo) >= MEMO:
                memo.clear()
            memo[token] = words
        found.update(words)
    return found


def _features(word: str) -> list[str]:
    """A word and its beginnings, which also find it inflected or within a compound."""
    return [word, *(f"{word[:n]}~" for n in STEMS if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Character and word costs, weight of each telling word or word beginning, and the log-odds of
    toxicity without any, which the weights add to."""

    costs: np.ndarray
    known: dict[str, float]
    weights: dict[str, float]
    base: float

    def evidence(self, words: set[str], memo: dict[str, str | None]) -> float:
        """Sum of the weights of the distinct marks found in a document."""
        marks = set()
        for word in words:
            if word not in memo:
                if len(memo) >= MEMO:
                    memo.clear()
                known = [f for f in _features(word) if f in self.weights]
                memo[word] = max(known, key=self.weights.get) if known else None
            marks.add(memo[word])
        marks.discard(None)
        return sum(self.weights[mark] for mark in marks)


def fit(docs: DataFrame, labels: DataFrame, least_surprise: float = 10.0, least_weight: float = 4.0) -> ToxicityModel:
    """Learn a model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    Characters and words are counted over all of ``docs``, the word weights over all labelled ones. Words count that are commoner in
    toxic documents by a factor of at least exp(``least_weight``) and a log-likelihood ratio of at
    least ``least_surprise``. Without labelled documents every score is one half.
    """
    costs, known = character_costs(docs), word_costs(docs)
    labels = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    labels = labels.hint("broadcast" if labels.count() <= FEW_LABELS else "shuffle_hash")
    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(labels, "doc_id")
    # Copies say nothing new: with each text counted once, the words of a much copied document mark nothing.
    picked = stored(picked.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, totals, longest = {}, (Counter(), Counter()), max(map(len, known))
        for batch in chain(batches, [None]):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()) if batch is not None else ():
                totals[toxic].update({f for word in plain_words(text or "", costs, known, memo, longest) for f in _features(word)} | {""})
            if batch is not None and sum(map(len, totals)) < HELD:
                continue
            names = list(totals[0] | totals[1])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([t[n] for n in names], pa.int64()) for t in totals)],
                                             names=["mark", "clean", "toxic"])
            for total in totals:
                total.clear()

    counts = picked.mapInArrow(count, "mark string, clean long, toxic long")
    counts = counts.groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).cache()
    total = counts.where("mark = ''").first()
    if not total:
        return ToxicityModel(costs, known, {}, 0.0)
    t, c, everything = F.col("toxic"), F.col("clean"), total["toxic"] + total["clean"]
    weight = F.log((t + 0.5) / (total["toxic"] + 1)) - F.log((c + 0.5) / (total["clean"] + 1))
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen * everything / ((t + c) * of))).otherwise(0.0)
    surprise = 2 * (part(t, max(1, total["toxic"])) + part(c, max(1, total["clean"])))
    marks = (counts.where("mark <> ''").withColumns({"weight": weight, "surprise": surprise})
             .where((F.col("weight") >= least_weight) & (F.col("surprise") >= least_surprise)).collect())
    counts.unpersist()
    model = ToxicityModel(costs, known, {row["mark"]: row["weight"] for row in marks}, 0.0)
    evidence = evidence_of(model)
    silent = picked.where(evidence("text") == 0).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    toxic, n = silent["toxic"] or 0, silent["n"]
    doubt = LABEL_NOISE * n + 0.5
    return replace(model, base=log((toxic + doubt) / (n - toxic + doubt)))


def evidence_of(model: ToxicityModel):
    """Column function: evidence for toxicity in a text, 0 where there is none."""
    plain, marked, longest = {}, {}, max(map(len, model.known))

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([model.evidence(plain_words(text or "", model.costs, model.known, plain, longest), marked) for text in texts.to_pylist()], pa.float64())
    return evidence


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on).

    Only the text is looked at. A null or empty text gets the score of a text without any telling
    word. Columns of these two names are replaced; all rows and other columns are kept.
    """
    return (docs.withColumn("score", evidence_of(model)(F.col("text").cast("string")))
            .withColumn("score", 1 / (1 + F.exp(-(F.col("score") + model.base))))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
