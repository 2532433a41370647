"""Byte-pair encoding and decoding against the tokenizer library, with its settings unchanged."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.byte_pairs import BytePairDecoder, BytePairEncoder, byte_tokenizer_json, decode_ids, encode_and_decode, encode_text


@pytest.fixture(scope="module")
def codec():
    return BytePairEncoder(byte_tokenizer_json()), BytePairDecoder(byte_tokenizer_json())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(byte_tokenizer_json())


def assert_same(codec, tokenizer, text):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    encoder, decoder = codec
    found = encoder.encode(text)
    assert found.tolist() == ids, text
    assert decoder.decode(found) == tokenizer.decode(ids, skip_special_tokens=False) == text


# Made up for the test: text next to every kind of border that cuts it into pieces.
PARTS = [
    "<|endoftext|>", "<|endof", " ", "  ", "\n", "\r\n", "\x85", "\x1c", "　", "'s", "'S", "'re", "aaaaaaaaaaa", "=====", "1234", "½", "é",
    "é", "\U0001d4b3", "中文", "🙂", "Ᲊ", "\U00010940", "\U000e0041", "\x00", "�", "The", "ing", "_-", "--", "x" * 70,
]


def test_joined_borders(codec, tokenizer):
    choose = random.Random(1)
    for _ in range(3000):
        assert_same(codec, tokenizer, "".join(choose.choice(PARTS) for _ in range(choose.randint(0, 12))))


@settings(max_examples=500, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"])))
def test_any_text(codec, tokenizer, text):
    assert_same(codec, tokenizer, text)


@settings(max_examples=500, deadline=None)
@given(st.text("abestinro", min_size=1, max_size=60))
def test_any_word(codec, tokenizer, word):
    assert_same(codec, tokenizer, word)


def test_long_piece_takes_linear_time(codec, tokenizer):
    assert_same(codec, tokenizer, "ab" * 100_000 + "the" * 50_000)


def test_ids_that_are_no_text(codec, tokenizer):
    encoder, decoder = codec
    ids = encoder.encode("中🙂")[1:]  # starts inside a character
    assert decoder.decode(ids) == tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    assert decoder.decode(ids[:0]) == "" and decoder.decode(ids * 0 + 10**6) == ""


def test_columns_are_encoded_and_decoded_in_place(spark, tokenizer):
    texts = [None, "", "Some text, ünïcode and <|endoftext|>", "long " * 30_000] * 2
    rows = [(i % 4, text, "own") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    definition = byte_tokenizer_json()
    found = table.withColumn("tokens", encode_text(F.col("text"), definition)).withColumn("back", decode_ids(F.col("tokens"), definition))
    found = found.withColumn("both", encode_and_decode(F.col("text"), definition))
    assert found.count() == 8 and found.filter("false").count() == 0
    for row in found.collect():
        assert row.tokens == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "") and row.ids == "own"
        assert tuple(row.both) == (row.tokens, row.back)
