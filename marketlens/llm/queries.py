"""Ready-made runs of the operators over a folder of tables: functions of (spark, root)."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.archives import read_archives, write_archives
from marketlens.llm.embedding_dedup import near_vectors
from marketlens.llm.jaccard_join import similar_documents
from marketlens.llm.line_dedup import drop_repeated_lines
from marketlens.llm.packing import pack_documents
from marketlens.llm.passage_dedup import drop_repeated_passages
from marketlens.llm.secret_scan import find_secrets
from marketlens.llm.source_mix import mix_sources
from marketlens.llm.storage import stored
from marketlens.llm.token_counts import count_tokens, ranked_pieces
from marketlens.llm.toxicity import fit, score_toxicity
from marketlens.llm.vector_search import top_matches, whole_parts
from marketlens.llm.whitening import rounded_parts, whiten
from marketlens.session import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(_table(spark, root, "documents"), width=3, threshold=Fraction(9, 10))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Documents as token pieces in sequences of 2048; the tokenizer's folder is in TOKENIZER_DIR."""
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return pack_documents(_table(spark, root, "documents"), tokenizer)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a training mix takes of each document, with sources weighing 1, 2 and 3 in turn."""
    return mix_sources(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that three or more documents share, as counts and a digest."""
    kept = drop_repeated_lines(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def held_out() -> Column:
    """Whether a doc_id belongs to the third whose labels are kept for testing."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels of two thirds of the ids; the rest is held out."""
    docs = _table(spark, root, "documents")
    model = fit(docs, _table(spark, root, "labels").where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Web pages as read back from WARC archives written for this run."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(_table(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document; the vocabulary's folder is in TOKENIZER_DIR."""
    pieces = ranked_pieces(vocabulary or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return count_tokens(_table(spark, root, "documents"), pieces).select("doc_id", "n_tokens")


def top_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every vec_id divisible by 50."""
    parts = stored(whole_parts(_table(spark, root, "embeddings")), "search")
    return top_matches(parts, parts.where(F.col("vec_id") % 50 == 0))


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 400 bytes that occur elsewhere too: counts, a digest and the remaining text.

    A cut may fall inside a letter of several bytes; what is left of it reads as the replacement character in the text.
    """
    kept = drop_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return near_vectors(_table(spark, root, "embeddings"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened principal components of every embedding."""
    return whiten(rounded_parts(_table(spark, root, "embeddings")))


def secret_spans(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where each document holds passwords, keys and random strings; the vocabulary's folder is in TOKENIZER_DIR."""
    found = find_secrets(_table(spark, root, "documents"), vocabulary or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    by_form = F.filter("secrets", lambda span: span["kind"] != "random")
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(joined(by_form).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
