"""Secrets in texts: credentials by their form, and random strings by how badly a tokenizer packs them.

A byte-pair vocabulary holds what people write often, so words, names and paths take several characters a
token. A random key has no such pieces and takes hardly more than one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Credentials by form: kind, pattern, the group that must be long enough and its least length.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = tuple(form[0] for form in FORMS) + ("random",)
SPANS = "array<struct<kind:string,start:int,end:int>>"

STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# MD5, SHA-1 and SHA-2 digests, and UUIDs.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Words and numbers, joined or alone, as in names, dates, paths and part numbers.
NAME = re.compile(r"(?:(?:[A-Z]+|[A-Z]?[a-z]+|[0-9]+T)?[0-9]*[+/_-])*(?:[A-Z]+|[A-Z]?[a-z]+|[0-9]+T)?[0-9]*=*")
# The pattern that splits a text before the vocabulary's merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED_AT_ONCE = 1000


class SecretFinder:
    """Finds the spans of secrets in a text, with a vocabulary given as a file of ranks.

    A string of at least 20 letters, digits and ``+/_-`` is random if it takes fewer than
    ``characters_per_token``, and is no digest, UUID or name and not part of a credential.
    """

    def __init__(self, vocabulary: bytes, characters_per_token: float):
        import tiktoken
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.limit = characters_per_token

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, by start and then in the order of ``KINDS``."""
        found = [(kind, match.start(), match.end()) for kind, pattern, group, least in FORMS
                 for match in pattern.finditer(text) if match.end(group) - match.start(group) >= least]
        found += [("random", start, end) for start, end in self._random(text, found)]
        return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))

    def _random(self, text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
        known = sorted((start, end) for _, start, end in known)
        at, reached = 0, 0
        for match in STRING.finditer(text):
            start, end = match.span()
            while at < len(known) and known[at][0] < end:
                reached = max(reached, known[at][1])
                at += 1
            string = match.group()
            if start >= reached and not any(form.fullmatch(string) for form in (DIGEST, UUID, NAME)) and self._is_random(string):
                yield start, end

    def _is_random(self, string: str) -> bool:
        parts = [string[i:i + ENCODED_AT_ONCE] for i in range(0, len(string), ENCODED_AT_ONCE)]
        return len(string) < self.limit * sum(len(self.encoding.encode_ordinary(part)) for part in parts)


def find_secrets(docs: DataFrame, vocabulary: str, characters_per_token: float = 1.9) -> DataFrame:
    """Add ``secrets``, the (kind, start, end) of every secret in the whole text, in code points.

    ``vocabulary`` is the path of a tiktoken rank file. Kinds are ``assign`` (a value given to a password, token or
    key), ``access`` (a cloud access key), ``hex`` (a long hexadecimal string) and ``random``. Spans of different
    credentials may overlap; random strings overlap none. Null and empty texts have none.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    finders: list[SecretFinder] = []

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        if not finders:
            finders.append(SecretFinder(ranks.value, characters_per_token))
        spans = [[dict(zip(("kind", "start", "end"), span)) for span in finders[0].spans(text or "")] for text in texts.to_pylist()]
        return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn("secrets", find(F.col("text").cast("string")))
