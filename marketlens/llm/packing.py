"""Packing of tokenised documents into as few training sequences as possible.

Which documents go together depends only on their lengths, and there are no more lengths than
tokens in a sequence. So the packing is worked out on the number of pieces per length, at any
collection size, as patterns that are each repeated as often as their lengths last. The pieces
then find their places by their length and their number within it, in parallel.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.tables import rank_in_groups

# Where byte-level BPE splits a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_SPACE = re.compile(r"\s{65536}")


@lru_cache(maxsize=2)
def byte_encoder(path: str):
    """A fast encoder with the vocabulary of a byte-level BPE file of the tokenizers library.

    The file writes each byte as a printable character: itself where it is one, else the next free
    one from code point 256 on. Its merges must be in the order of the ids that they make.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        kept = json.load(file)
    vocabulary, merges = kept["model"]["vocab"], kept["model"]["merges"]
    made = [vocabulary["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in merges]
    if made != sorted(made) or (kept["pre_tokenizer"] or {}).get("type") != "ByteLevel" or kept["pre_tokenizer"].get("add_prefix_space"):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in kept["added_tokens"]}
    ranks = {bytes(of[char] for char in token): rank for token, rank in vocabulary.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> np.ndarray:
    """Ids of ``text`` under the vocabulary file ``path``.

    The fast encoder fails on very long white space, so texts with such a run go through the tokenizers library.
    """
    if LONG_SPACE.search(text):
        return np.array(_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype="<u4")
    return byte_encoder(path).encode_to_numpy(text, allowed_special="all").astype("<u4")


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode texts, end each with ``end_id`` and cut those over ``length`` tokens.

    Only the first piece of a cut text is shorter than ``length``. Returns doc_id, piece (from 0), start,
    length and ids_crc32 per piece. A null text counts as empty, so each row gives a piece.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = token_ids(tokenizer, text or "").tobytes() + end
                total = len(ids) // 4
                bounds = [0, *range((total - 1) % length + 1, total + 1, length)]
                rows += [(doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for piece, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Best-two-fit packing of ``counts`` pieces per length: (repeats, lengths of one sequence).

    A sequence is filled greedily with the longest pieces that fit. Then its shortest piece gives way to
    two others if they fill the room better. The result is used again while its pieces last.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns = []
    while left.any():
        held, room = [], capacity
        free = left.copy()
        while True:
            fits = np.flatnonzero(free[:room + 1])
            if not len(fits):
                break
            longest = int(fits[-1])
            times = min(int(free[longest]), room // longest)
            held += [longest] * times
            free[longest] -= times
            room -= longest * times
        if room and len(held):
            gap = room + held[-1]
            fits = np.flatnonzero(free[:gap + 1])
            partner = np.searchsorted(fits, gap - fits, side="right") - 1
            same = partner == np.arange(len(fits))
            partner = np.where(same & (free[fits] < 2), partner - 1, partner)
            total = np.where(partner >= 0, fits + fits[np.maximum(partner, 0)], 0)
            if len(fits) and total.max() > held[-1]:
                best = int(np.argmax(total))
                held[-1:] = sorted((int(fits[best]), int(fits[partner[best]])), reverse=True)
        lengths, times = np.unique(held, return_counts=True)
        repeats = int((left[lengths] // times).min())
        left[lengths] -= repeats * times
        patterns.append((repeats, held))
    return patterns


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every executor can read.
    Adds to the columns of ``token_pieces`` the sequence_id (from 0, without gaps) and the offset of
    the piece in it; pieces fill a sequence from 0 without gaps.
    """
    pieces = stored(token_pieces(docs, tokenizer, length, end_id), "packing")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for repeats, held in pack_lengths(counts, length):
        offset = 0
        for size in held:
            slots.append((size, used[size], sequence, offset))
            used[size] += repeats
            offset += size
        sequence += repeats
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 4)
    lengths = np.searchsorted(table[:, 0], np.arange(length + 2))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        sizes, ranks = sizes.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False) - 1
        at = np.zeros(len(sizes), dtype=np.int64)
        for size in np.unique(sizes):
            low, high = lengths[size], lengths[size + 1]
            own = sizes == size
            at[own] = low + np.searchsorted(table[low:high, 1], ranks[own], side="right") - 1
        return pa.StructArray.from_arrays([pa.array(table[at, 2] + ranks - table[at, 1]), pa.array(table[at, 3])],
                                          names=["sequence_id", "offset"])

    numbered = rank_in_groups(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank")
    return (numbered.withColumn("place", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
