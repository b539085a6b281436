"""Language identification on made-up languages and on held-out documents."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tests.conftest import data_root
from textyard.llm.language import document_languages, held_out, identify, learn


def _text(rng, syllables, n=40):
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))


def test_learned_languages_and_texts_without_letters(spark, make_docs):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ech"], "cc": ["и", "та", "го"]}
    rows = [(i, _text(rng, sounds[lang]), lang, "s") for i, lang in enumerate(["aa"] * 200 + ["bb"] * 30 + ["cc"] * 20)]
    odd = [(900, None, "aa", "s"), (901, "", "bb", "s"), (902, "12 ½² %&", None, "s"), (903, _text(rng, sounds["bb"], 40_000), None, "s")]
    docs = make_docs(rows + odd + rows[:3])
    found = identify(docs, learn(docs, sample_rows=90))
    assert found.columns == [*docs.columns, "lang_pred", "score"]
    got = found.collect()
    assert len(got) == docs.count()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 900)
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id >= 900} == {900: "und", 901: "und", 902: "und", 903: "bb"}
    assert all(0 <= r.score <= 1 for r in got)


def test_rows_without_an_id_are_learned_from_like_others(spark, make_docs):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ech"]}
    nameless = [(None, _text(rng, sounds[lang]), lang, "s") for lang in ["aa", "bb"] * 60]
    copies = [(None, _text(rng, sounds["aa"]), "aa", "s")] * 100 + [(7, "", "bb", "s")] * 100
    named = [(i, _text(rng, sounds[lang]), lang, "s") for i, lang in enumerate(["aa", "bb"] * 60)]
    for rows in (nameless, nameless + copies + named):
        model = learn(make_docs(rows), sample_rows=40)
        assert model.languages == ("aa", "bb")
        assert all(r.lang_pred == r.lang for r in identify(make_docs(named), model).collect())


def test_without_labels_nothing_is_told(spark, make_docs):
    docs = make_docs([(1, "some words", None, "s")])
    assert [r.lang_pred for r in identify(docs, learn(docs)).collect()] == ["und"]
    assert identify(docs.limit(0), learn(docs.limit(0))).count() == 0


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "documents.parquet")).where(held_out()).select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
