"""The corpus pipeline on a small made-up collection: what goes, what stays and in which form."""

from __future__ import annotations

import random
from zlib import crc32

import corpus_pipeline


def test_stages_keep_clean_documents_and_the_table_shape(spark, scratch):
    rng = random.Random(7)
    words = [f"word{i}" for i in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    notice = "this made-up notice stands below every page"
    rows = [(i, text(60) + (" villain" if i % 5 == 0 else "") + ("\n" + notice if i % 7 == 1 else ""), "en", f"s{i % 3}", 1) for i in range(150)]
    rows += [(200, rows[2][1], "en", "s0", 1), (201, rows[2][1] + " more", "en", "s0", 1), (202, None, None, None, None), (203, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        rows = docs.collect()
        ids[name] = {r.doc_id for r in rows}
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if name == "repeated lines":
            assert [r.doc_id for r in rows if notice in (r.text or "")] == [148]
    clean = {i for i in range(150) if i % 5}
    assert ids["toxicity"] == clean | {200, 201, 202, 203}
    assert ids["near copies"] == clean | {202, 203}
    assert ids["packing"] == ids["source mix"] <= clean | {202, 203}


def test_stages_keep_columns_named_like_their_own(spark, scratch):
    names = ["row", "key", "size", "copies", "copy", "n", "first", "component_id", "predicted", "score", "n_lines", "text_"]
    rows = [(i, f"made up text number {i} with a few words of its own {i * i}", f"s{i % 2}", *[f"{name}{i}" for name in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    spark.createDataFrame([(i, 0) for i in range(12)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "source", *names]
    found = {tuple(r) for r in docs.collect()}
    assert found and found <= set(rows)


def test_empty_documents_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_toxicity_is_learned_from_every_label(spark, scratch):
    # Made-up texts. The mark "villain" stands only in one third of the documents, picked by their ids.
    rows = [(i, f"plain text number {i}" + " villain" * (crc32(str(i).encode()) % 3 == 1)) for i in range(300)]
    marked = {i for i, text in rows if "villain" in text}
    spark.createDataFrame([(i, int(i in marked)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - marked
