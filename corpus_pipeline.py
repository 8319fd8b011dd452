"""From raw documents to packed training sequences.

``STAGES`` are applied in turn to the documents table. Every stage but the last returns the columns of
documents, so stages can be run, checked and resumed one by one; ``run`` does all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.jaccard_join import similar_documents
from marketlens.llm.line_dedup import drop_repeated_lines
from marketlens.llm.packing import pack_documents
from marketlens.llm.source_mix import mix_sources, word_count
from marketlens.llm.storage import stored
from marketlens.llm.toxicity import fit, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic, as learned from all labels."""
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    marked = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return marked.where("predicted = 0").select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that three or more share; the largest doc_id keeps them."""
    # The counts that the operator adds must not replace columns of the same name.
    own = {name: f"own {name}" for name in ("n_lines", "n_dropped") if name in docs.columns}
    kept = drop_repeated_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    kept = kept.withColumnsRenamed({held: name for name, held in own.items()}).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group that shares four fifths of its five-word shingles."""
    groups = stored(similar_documents(docs), "pipeline").where("doc_id is not null").groupBy("doc_id")
    groups = groups.agg(F.count("*").alias("n"), F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
    # Both lists are stored first, so that Spark knows how short they are and moves the texts only for long ones.
    marked = stored(groups.where("not first or n > 1").select("doc_id"), "pipeline")
    several = stored(groups.where("first and n > 1").select("doc_id"), "pipeline")
    once = docs.join(marked, "doc_id", "left_anti")
    # Rows that repeat a doc_id are few; of those with one text, one stays.
    repeated = docs.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their targets of words."""
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies"))
    copies = copies.select(F.struct("doc_id", "source", "size").alias("key"), "copies").hint("shuffle_hash")
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", "source", word_count(F.col("text")).alias("size")).alias("key"))
    return rows.join(copies, "key").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_common_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; each result is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
