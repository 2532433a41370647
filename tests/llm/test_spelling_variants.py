"""Grouping of spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from contrail.llm import spelling


def edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    counts = Counter()
    for text in texts:
        counts.update("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: count for word, count in counts.items() if len(word) >= 5 and count >= 3}
    near = {word: [other for other in n if edit_apart(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        if best and n[best] >= 2 * n[word]:
            form[word] = best
    for word in n:
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, n[word], len(near[word]), n[form[word]] if word in form else None


def made_up_texts():
    """Words over few letters, so that many are near, in texts with odd ones among them."""
    choose = random.Random(3)
    words = ["".join(choose.choice("abéÉ") for _ in range(choose.randint(4, 8))) for _ in range(400)]
    texts = [" ".join(choose.choice(words[: choose.choice([5, 40, 400])]) for _ in range(200)) for _ in range(60)]
    chain = [word for n, word in enumerate(["xxxxx", "xxxxxy", "xxxxyy", "xxxyyy", "xxyyyy"]) for _ in range(3 << n)]
    return [*texts, *texts[:3], None, "", "12 !!", "ABCDE abcde AbCdE", " ".join(chain), " ".join(["z" * 300, "z" * 299, "z" * 301] * 3)]


@pytest.mark.parametrize("blocks", [spelling.BLOCKS, 7])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "BLOCKS", blocks)  # 7: the vocabulary takes several passes
    texts = made_up_texts()
    table = spark.createDataFrame([(text, "own") for text in texts], "text string, word string").repartition(4)
    found = [tuple(row) for row in spelling.spelling_variants(table).collect()]
    assert sorted(found, key=repr) == sorted(brute_force(texts), key=repr)


def test_no_words_give_no_rows(spark):
    table = spark.createDataFrame([(None,), ("a b c",)], "text string")
    assert spelling.spelling_variants(table).count() == spelling.spelling_variants(table.filter("false")).count() == 0
