"""Secret scan: forms against plainly filtered patterns, random strings against made-up keys and names.

All passwords and keys here are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import pytest

from marketlens.llm.queries import secret_spans
from marketlens.llm.secret_scan import SecretFinder, find_secrets


@pytest.fixture(scope="module")
def vocabulary():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def finder(vocabulary):
    with open(vocabulary, "rb") as file:
        return SecretFinder(file.read(), 1.9)


def plain_forms(text):
    """Spans of the three credential forms, by matching all lengths and dropping short ones."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [("assign", *m.span()) for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda span: (span[1], ("assign", "access", "hex").index(span[0])))


def test_forms_match_plain_patterns(finder):
    rng = random.Random(5)
    parts = ["password", "SECRET", "toKen", "api_key", "apikey", ":", "=", " ", '"', "'", "AKIA", "ABCDEFGH", "0123456789ab", "cdef", "é", "\n", "K", "ſecret", "xyz.", "𝒳"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        assert [span for span in finder.spans(text) if span[0] != "random"] == plain_forms(text)


def test_a_short_value_hides_what_it_covers(finder):
    assert finder.spans("secret:token:abcdefgh") == []
    assert finder.spans("secret: token=abcdefgh") == [("assign", 0, 22)]


def test_random_strings_are_told_from_names(finder):
    rng = random.Random(7)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(24, 60))) for _ in range(500)]
    assert sum(finder.spans(f"see {key} here") == [("random", 4, 4 + len(key))] for key in keys) >= 495
    names = ["getCustomerOrderByIdentifier", "max_connection_pool_size", "2024-01-15T10-22-31", "internationalisation", "MAX_RETRY_COUNT_DEFAULT",
             "com/company/project/utils/StringHelper2", "550e8400-E29B-41d4-a716-446655440000", "ISBN-978-3-16-148410-0", "SKU-2000001-XL-BLUE",
             "Donaudampfschifffahrtsgesellschaft", "=" * 30, "_" * 30, "12345678901234567890", hashlib.sha256(b"x").hexdigest().upper()]
    assert [finder.spans(name) for name in names] == [[]] * len(names)


def test_documents_without_text_and_clashing_columns(spark, vocabulary):
    key = "q7RkZ0vYt3LmXw9PbN5cHd2S"
    long = "word " * 200_000 + key + " " * 1_000_000 + "x" * 100_000
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (3, f"password={key}", "x")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string"), vocabulary).collect()
    assert [[tuple(span) for span in r.secrets] for r in found] == [[], [], [("random", 1_000_000, 1_000_024)], [("assign", 0, 33)]]
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_report_columns(spark, tmp_path):
    text = "token = 0123456789abcdef01234567 q7RkZ0vYt3LmXw9PbN5cHd2S"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    forms = "assign:0:32,hex:8:32"
    assert sorted(map(tuple, secret_spans(spark, str(tmp_path)).collect())) == [
        (1, 1, 0, 1, hashlib.sha256(forms.encode()).hexdigest(), forms + ",random:33:57"), (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")]
