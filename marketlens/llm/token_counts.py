"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word. A dynamic programme over its
characters then carries two numbers per position: the best score so far and the number of pieces it
took. Ties go as in the tokenizer: the path whose last piece starts first stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MEMO = 1 << 18
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")


def ranked_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with unigram scores.

    The file lists its pieces from the most useful on. Where its scores are only whole numbers, the
    ranks of a merge vocabulary, piece number r is taken to have a probability in proportion to 1 / r.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    if all(score == int(score) for score in scores):
        scores = [-log(rank + 1) for rank in range(len(ids))]
    return list(zip(map(model.id_to_piece, ids), scores))


class PieceCounter:
    """Counts the pieces of the best segmentation of a text.

    White space becomes the mark that starts a word, also before the first one. A character outside the
    vocabulary counts as one piece per UTF-8 byte.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        scores = dict(pieces)
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.letters = {piece for piece in scores if len(piece) == 1}
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in scores)
        self.memo: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Number of pieces of ``text``; 0 if it is empty."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self._segment(text)
        total = 0
        for word in WORDS.findall(text):
            pieces = self.memo.get(word)
            if pieces is None:
                if len(self.memo) >= MEMO:
                    self.memo.clear()
                pieces = self.memo[word] = self._segment(word)
            total += pieces
        return total

    def _segment(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ending[end].append(match)
        best, pieces = [0.0], [0]
        for end, matches in enumerate(ending):
            top, count = None, 0
            for length, score in sorted(matches, reverse=True):
                total = best[end + 1 - length] + score
                if top is None or total > top:
                    top, count = total, pieces[end + 1 - length] + 1
            if word[end] not in self.letters and (top is None or best[end] + self.unknown > top):
                top, count = best[end] + self.unknown, pieces[end] + len(word[end].encode("utf-8", "replace"))
            best.append(top)
            pieces.append(count)
        return pieces[-1]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """Add ``n_tokens``, the number of vocabulary pieces of ``text``; a null or empty text has 0.

    All rows and other columns are kept; a column of that name is replaced. ``pieces`` is the
    tokenizer's vocabulary with scores, as from ``ranked_pieces``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)
    counters: list[PieceCounter] = []

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if not counters:
            counters.append(PieceCounter(vocabulary.value))
        return pa.array([counters[0].count(text or "") for text in texts.to_pylist()], pa.int64())

    return docs.withColumn("n_tokens", count(F.col("text").cast("string")))
