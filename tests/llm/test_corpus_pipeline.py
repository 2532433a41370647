"""The corpus pipeline stage by stage, on small tables with odd rows and clashing column names."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ["score", "label", "removed_words", "_id", "_spans", "kept", "taken", "copies", "copy", "others", "size", "id"]
PASSAGE = " ".join(f"shared{i}" for i in range(60))


def good_text(i: int) -> str:
    random = np.random.default_rng(i)
    return " ".join("".join(random.choice(["the", "ing", "sh", "ou", "er"], 2)) for _ in range(60))


# Made up for the test: good and bad texts, copies, a shared passage, NULL and empty texts, a repeated row.
TEXTS = [(i, good_text(i) if i % 2 else "$$ 99 !! " * (20 + i)) for i in range(60)]
TEXTS += [(101, good_text(1)), (103, f"{good_text(103)}\n{PASSAGE}"), (105, f"{PASSAGE}\n{good_text(105)}")]
TEXTS += [(107, None), (109, ""), (111, good_text(111)), (111, good_text(111))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", None if i % 5 == 0 else f"s{i % 3}", None if text is None else len(text)) for i, text in TEXTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.lit("own") for c in CLASHES})


def test_stages_keep_all_columns_and_accept_empty_tables(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.filter("false"), folder).count() == 0, name
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        assert result.select(*CLASHES).distinct().collect() == [("own",) * len(CLASHES)], name


def test_bad_documents_go_and_good_ones_stay(spark, docs, folder):
    kept = {r.doc_id for r in corpus_pipeline.keep_good_documents(spark, docs, folder).collect()}
    assert {i for i in range(60) if i % 2} | {101, 103, 105, 111} <= kept
    assert not kept & {i for i in range(60) if i % 2 == 0}


def test_later_copy_of_a_passage_goes(spark, docs, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, folder).collect()}
    assert rows[103].text == f"{good_text(103)}\n{PASSAGE}" and rows[107].text is None
    assert rows[105].text == good_text(105) and rows[105].n_chars == len(good_text(105))
    assert rows[101].text == ""


def test_one_of_each_group_of_copies_stays(spark, docs, folder):
    kept = [r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, folder).collect()]
    assert 1 in kept and 101 not in kept and 107 in kept and 109 not in kept and 103 in kept
    assert kept.count(111) == 1 and len(kept) == len(set(kept))


def test_different_texts_under_one_id_stay(spark, folder):
    texts = [good_text(201), good_text(202), good_text(202)]
    table = spark.createDataFrame([(1, text) for text in texts], "doc_id long, text string")
    kept = [r.text for r in corpus_pipeline.keep_one_of_near_copies(spark, table, folder).collect()]
    assert sorted(kept) == sorted(set(texts))


def test_mix_cuts_the_document_in_which_a_share_ends(spark, folder):
    # Made up for the test: source "a" is one text, of which a third of all words are due.
    texts = [(1, "a", " " + "one\t two\n" * 300)] + [(i, "b", "three " * 60) for i in range(2, 7)]
    table = spark.createDataFrame([(*row, len(row[2])) for row in texts], "doc_id long, source string, text string, n_chars long")
    rows = corpus_pipeline.mix_sources(spark, table, folder).collect()
    words = [len(r.text.split()) for r in rows if r.source == "a"]
    assert words == [300] and sum(len(r.text.split()) for r in rows if r.source == "b") == 600
    part = next(r for r in rows if r.source == "a")
    assert texts[0][2].strip().startswith(part.text) and part.n_chars == len(part.text)


def test_all_stages_end_in_whole_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    # A document can be there several times, and once more cut by the mix.
    whole = pieces.groupby(["doc_id", "doc_tokens"])["length"].sum().reset_index()
    assert len(whole) and (whole["length"] % whole["doc_tokens"] == 0).all()
