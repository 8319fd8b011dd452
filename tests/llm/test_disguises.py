"""Undoing of disguised spelling against a search over all readings of short made-up words."""

from __future__ import annotations

import random
from itertools import groupby, product
from math import log

import numpy as np

from marketlens.llm.toxicity import LOOK_ALIKES, SEPARATE, STRETCH, SWAP, UNSEEN, join_pieces, restore


def symbol(letter):
    return ord(letter) - 96 if letter.isascii() else 27


def reading_cost(letters, price, costs):
    """Cost of the letters of one reading, with the end of the word."""
    way = [0, 0, *map(symbol, letters), 0]
    return price + sum(costs[way[i - 2], way[i - 1], way[i]] for i in range(2, len(way)))


def all_readings(word):
    """Every (letters, price) that the characters of ``word`` can stand for."""
    choices = []
    for char, run in groupby(word):
        n = len(list(run))
        if char.isalpha():
            choices.append([(char, STRETCH if n > 1 else 0.0)] + [(char * 2, STRETCH if n > 2 else 0.0)] * (n > 1))
        elif char in LOOK_ALIKES:
            choices.append([(letter * k, SWAP) for letter in LOOK_ALIKES[char] for k in range(1, min(n, 2) + 1)])
        else:
            choices.append([("", SEPARATE)])
    for ways in product(*choices):
        yield "".join(letters for letters, _ in ways), sum(price for _, price in ways)


def test_restored_letters_are_the_cheapest_reading():
    rng = random.Random(4)
    costs = np.random.default_rng(4).exponential(2.0, size=(28, 28, 28))
    for _ in range(400):
        word = "".join(rng.choice("abé1|!340$.-") * rng.choice([1, 1, 1, 2, 3]) for _ in range(rng.randrange(1, 7)))
        got = "".join(restore(word, costs))
        best = min(reading_cost(letters, price, costs) for letters, price in all_readings(word))
        assert min(reading_cost(letters, price, costs) for letters, price in all_readings(word) if letters == got) <= best + 1e-9


def test_pieces_make_the_cheapest_words():
    rng = random.Random(5)
    known = {"": log(1000)} | {word: log(1000 / n) for word, n in (("a", 90), ("is", 50), ("st", 3), ("stupid", 9), ("id", 20), ("you", 70), ("up", 40))}

    def cost(words):
        return sum(known[word] if word in known else known[""] + UNSEEN * len(word) for word in words)

    for _ in range(300):
        pieces = list("".join(rng.choices(["a", "stupid", "you", "is", "x"], k=3)))[:11]
        ways = []
        for cuts in product((False, True), repeat=len(pieces) - 1):
            words = [pieces[0]]
            for cut, piece in zip(cuts, pieces[1:]):
                words = [*words, piece] if cut else [*words[:-1], words[-1] + piece]
            ways.append(cost(words))
        assert abs(cost(join_pieces(pieces, known, 6)) - min(ways)) < 1e-9
    # Long strings of single letters take a time in proportion to their length.
    assert "".join(join_pieces(list("stupid" * 20_000), known, 6)[:3]) == "stupid" * 3
