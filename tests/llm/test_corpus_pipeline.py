"""The stages of corpus preparation, one after another and on odd rows, with documents made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars int, "
    "lang_pred string, score string, n_dropped string, row string, copy string"
)
SHARED = "This very notice stands at the end of a good many documents."
WORDS = {"en": "the river house winter and market with morning letter", "de": "der fluss haus und mit dem markt früh brief"}


def _text(seed: int, lang: str = "en", n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice("aeiou") * rng.randrange(4) for _ in range(n))


@pytest.fixture()
def tables(spark, scratch_dir):
    """A folder with documents and a benchmark; what becomes of each document is told by its id."""
    passage = _text(999, n=40)
    texts = {i: _text(i, "en" if i % 2 else "de") for i in range(1, 11)}
    texts |= {i: f"{_text(i)}\n{SHARED}" for i in range(20, 26)}
    texts |= {30: None, 31: "", 32: "12 34 !", 33: f"{SHARED}\n \n"}
    texts |= {40: texts[1], 41: texts[1].upper(), 50: f"{_text(50)} {passage} {_text(51)}", 60: _text(60, n=60_000)}
    rows = [
        (i, t, "en" if i % 2 or i > 10 else "de", None if i == 2 else "s", len(t or ""), "mine", "x", "y", "z", "c")
        for i, t in texts.items()
    ]
    rows += [rows[2], (None, _text(70), None, "s", 0, *["mine"] * 5)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    benchmark = spark.createDataFrame([(1, passage), (2, None), (None, "x")], "item_id long, text string")
    benchmark.write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    return scratch_dir


def test_every_stage_drops_what_it_is_for_and_keeps_the_rest(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    ids = {r.doc_id for r in docs.collect()}
    gone = {
        "language_id": {30, 31, 32},
        # The largest id holding the shared line keeps it, so 33 stays and 20 to 25 lose it.
        "line_dedup": set(),
        "near_dedup": {40, 41},
        "decontamination": {50},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        ids -= gone[name]
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept = docs.collect()
        assert {r.doc_id for r in kept} == ids, name
        assert {r.lang_pred for r in kept} == {"mine"}
        if name == "line_dedup":
            assert {r.doc_id for r in kept if SHARED in r.text} == {33}
            assert all(r.n_chars == len(r.text) for r in kept)
    assert [r.doc_id for r in kept].count(3) == 1


def test_whole_run_and_stages_on_odd_and_empty_tables(spark, tables):
    mixed = corpus_pipeline.run(spark, tables)
    taken = {r.doc_id for r in mixed.collect()}
    assert taken and not taken & {30, 31, 32, 40, 41, 50}
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert {30, 32} <= {r.doc_id for r in stage(spark, docs.where("doc_id IN (30, 32, 1)"), tables).collect()}
