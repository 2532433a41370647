"""Whole results of the corpus jobs on the odd tables against plain versions without Spark."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from contrail.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd_folder):
    return [(row.doc_id, row.text or "") for row in spark.read.parquet(f"{odd_folder}/documents.parquet").collect()]


def simhash(text: str) -> str:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    bits = Counter()
    for shingle in shingles:
        code = xxhash.xxh64_intdigest(shingle.encode(), 42)
        bits.update(i for i in range(64) if code >> i & 1)
    return f"{sum(1 << i for i, n in bits.items() if 2 * n > len(shingles)):016x}"


def test_fingerprints_and_groups(spark, odd_folder, texts):
    found = jobs.find_near_duplicates(spark, odd_folder).collect()
    codes = [(doc_id, simhash(text)) for doc_id, text in texts]
    assert sorted((row.doc_id, row.fingerprint) for row in found) == sorted(codes)
    numbers = sorted({int(code, 16) for _, code in codes})
    group = {number: number for number in numbers}

    def root(number: int) -> int:
        while group[number] != number:
            number = group[number]
        return number

    for i, a in enumerate(numbers):
        for b in numbers[i + 1 :]:
            if (a ^ b).bit_count() <= 2:
                group[root(a)] = root(b)
    smallest = {}
    for doc_id, code in sorted(codes):
        smallest.setdefault(root(int(code, 16)), doc_id)
    assert all(row.component_id == smallest[root(int(row.fingerprint, 16))] for row in found)


def rule_counts(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts(spark, odd_folder, texts):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = jobs.check_quality_rules(spark, odd_folder).select("doc_id", *columns).collect()
    assert sorted(map(tuple, found)) == sorted((doc_id, *rule_counts(text)) for doc_id, text in texts)


SECRETS = [
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def secret_digest(text: str) -> str:
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, least) in enumerate(SECRETS)
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    return hashlib.sha256(",".join(span for *_, span in sorted(spans)).encode()).hexdigest()


def test_secret_digests_and_a_kept_ledger(spark, odd_folder, texts, tmp_path):
    want = sorted((doc_id, secret_digest(text)) for doc_id, text in texts)
    ledger = str(tmp_path / "ledger")
    for _ in range(2):
        found = jobs.find_document_secrets(spark, odd_folder, ledger).collect()
        assert sorted((row.doc_id, row.base_sha256) for row in found) == want
        stored = spark.read.parquet(ledger)
        assert stored.count() == len({text for _, text in texts})  # the second call scans nothing
    # As after two runs at the same time: contents that the ledger holds twice count once.
    copies = stored.collect()
    spark.createDataFrame(copies, stored.schema).write.mode("append").parquet(ledger)
    again = jobs.find_document_secrets(spark, odd_folder, ledger)
    assert again.count() == len(texts) and again.filter(F.col("base_sha256").isNull()).isEmpty()
