"""Packing: token pieces against the tokenizer itself, and gapless, nearly full sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from marketlens.llm.packing import byte_encoder, pack_documents, pack_lengths, token_ids

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def test_encoder_gives_the_tokenizers_ids():
    known, fast, rng = Tokenizer.from_file(TOKENIZER), byte_encoder(TOKENIZER), random.Random(3)
    # Made-up strings of awkward characters.
    texts = ["".join(rng.choices(" \n\t\r\x0b\x85\xa0　abAB12'.,!<|>éß漢字😀\x00", k=rng.randrange(14))) for _ in range(3000)]
    for text in [*texts, "I'll <|endoftext|> go", "a" * 3000]:
        assert fast.encode_to_numpy(text, allowed_special="all").tolist() == known.encode(text, add_special_tokens=False).ids


def test_long_white_space_has_the_tokenizers_ids():
    known = Tokenizer.from_file(TOKENIZER)
    for space in (" ", "\t", "\n", " \n\u3000"):
        text = "one" + (space * 1_000_000)[:1_000_000] + "two"
        assert token_ids(TOKENIZER, text).tolist() == known.encode(text, add_special_tokens=False).ids


def test_patterns_place_every_piece_once():
    rng = random.Random(1)
    for _ in range(50):
        counts = {size: rng.randrange(1, 40) for size in rng.sample(range(1, 101), rng.randrange(1, 30))}
        placed = defaultdict(int)
        for repeats, held in pack_lengths(counts, 100):
            assert repeats > 0 and sum(held) <= 100
            for size in held:
                placed[size] += repeats
        assert placed == counts


def test_two_smaller_pieces_replace_the_last_where_they_fit_better():
    # Greedy filling takes 60 and 30; 25 and 15 fill the room of 40 exactly.
    assert pack_lengths({60: 1, 30: 1, 25: 1, 15: 1}, 100)[0] == (1, [60, 25, 15])


def test_sequences_are_gapless_and_pieces_whole(spark):
    rng = random.Random(2)
    texts = [None, "", "", *(" ".join(rng.choices(["alpha", "beta", "x", "é\n"], k=rng.choice([1, 5, 40, 700]))) for _ in range(80))]
    docs = spark.createDataFrame([(i // 2 if i < 10 else i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    known, want, sequences = Tokenizer.from_file(TOKENIZER), [], defaultdict(list)
    for i, text in enumerate(texts):
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        first = (len(ids) - 1) % 64 + 1
        for piece, (a, b) in enumerate(zip([0, *range(first, len(ids), 64)], [*range(first, len(ids) + 1, 64)])):
            want.append((i // 2 if i < 10 else i, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
    found = pack_documents(docs, TOKENIZER, 64).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(want)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    # Lengths drawn by chance rarely fill every sequence to the last token.
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 64 + 1
    assert pack_documents(docs.limit(0), TOKENIZER, 64).collect() == []
