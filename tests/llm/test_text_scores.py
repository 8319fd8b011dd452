"""Token counts against the tokenizer library, and toxicity on held-out and disguised texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from marketlens.llm import toxicity
from marketlens.llm.queries import toxicity_scores
from marketlens.llm.token_counts import PieceCounter, count_tokens, ranked_pieces
from marketlens.llm.toxicity import fit, score_toxicity


@pytest.mark.parametrize("by_word", [True, False])
def test_counts_match_the_unigram_tokenizer(by_word):
    rng = random.Random(1)
    pieces = {p: -float(rng.randrange(1, 6)) for p in {"".join(rng.choices("ab▁c", k=rng.randrange(1, 5))) for _ in range(60)} | set("abc▁")}
    if by_word:
        pieces = {p: s for p, s in pieces.items() if "▁" not in p.lstrip("▁")}
    known = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
    counter = PieceCounter(pieces.items())
    for _ in range(2000):
        text = "".join(rng.choices("aabbc ", k=rng.randrange(1, 20)))
        assert counter.by_word == by_word and counter.count(text) == len(known.encode("▁" + text.replace(" ", "▁")).ids), text


def test_token_column_of_odd_texts(spark):
    pieces = ranked_pieces(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "the"), (4, "the the"), (5, "\U0001F9FF")], "n_tokens int, text string")
    assert [r.n_tokens for r in count_tokens(docs, pieces).collect()] == [0, 0, 1, 2, 5]


def test_disguised_words_count_like_plain_ones(spark):
    rng = random.Random(4)
    usual = ["weather", "garden", "river", "letter", "morning", "window", "travel", "simple", "market", "yellow"]
    # Made-up labelled texts: "villain" marks the toxic ones.
    rows = [(i, " ".join(rng.choices(usual, k=12) + ["villain"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(docs.drop("toxic"), docs.drop("text"))
    asked = ["the VILLAIN.", "a v1llain here", "v i l l a i n", "villlllain!", "v.i.l.l.a.i.n", "river garden", "", None, "1234 5678", "y e s n o",
             # Made-up disguises: longer than most words, after a one-letter word, and late in a spaced phrase.
             "v" + "i" * 80 + "llain", "a v i l l a i n", "g a r d e n r i v e r v i l l a i n w i n d o w m a r k e t y e l l o w l e t t e r"]
    found = score_toxicity(spark.createDataFrame([(i, t, "x") for i, t in enumerate(asked)], "doc_id long, text string, score string"), model).orderBy("doc_id").collect()
    assert [r.predicted for r in found] == [1] * 5 + [0] * 5 + [1] * 3 and all(0 <= r.score <= 1 for r in found)
    blank = fit(docs.drop("toxic").limit(0), docs.drop("text").limit(0))
    assert [r.score for r in score_toxicity(docs.limit(1).select("text"), blank).collect()] == [0.5]


def test_held_out_labels_are_predicted(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    toxic, scores, said = (np.array([r[c] for r in rows]) for c in ("toxic", "score", "predicted"))
    above = (scores[toxic == 1][:, None] > scores[toxic == 0]).mean() + (scores[toxic == 1][:, None] == scores[toxic == 0]).mean() / 2
    assert above > 0.93 and said[toxic == 0].mean() < 0.01 and said[toxic == 1].mean() > 0.85


def test_every_labelled_document_counts(spark):
    # Made-up texts of one word each, with a made-up mark in the toxic ones.
    docs = spark.range(30_000).selectExpr("id as doc_id", "id % 300 = 0 as bad", "translate(id, '0123456789', 'abcdefghij') as word")
    docs = docs.selectExpr("doc_id", "int(bad) as toxic", "if(bad, concat(word, ' villain'), word) as text")
    model = fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert model.weights["villain"] == pytest.approx(np.log(100.5 / 101) - np.log(0.5 / 29_901))


def test_words_of_documents_without_labels_have_costs(spark):
    # Made-up texts, of which only the first has a label.
    docs = spark.createDataFrame([(1, "river garden"), (2, "river, meadow"), (3, "Meadow meadow"), (4, None)], "doc_id long, text string")
    model = fit(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert model.known == pytest.approx({"": np.log(6), "river": np.log(6 / 2), "meadow": np.log(6 / 3)})


def test_many_labels_give_the_same_model_as_few(spark, monkeypatch):
    # Made-up labelled texts: "villain" marks the toxic ones.
    docs = spark.range(200).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic", "concat('text ', id, if(id % 4 = 0, ' villain', '')) as text")
    few = fit(docs.drop("toxic"), docs.drop("text"))
    monkeypatch.setattr(toxicity, "FEW_LABELS", 10)
    many = fit(docs.drop("toxic"), docs.drop("text"))
    assert "villain" in few.weights and (few.known, few.weights, few.base) == (many.known, many.weights, many.base)
