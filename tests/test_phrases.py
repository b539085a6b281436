"""The stored word index, against a search in the text."""

from __future__ import annotations

import os
import random

import pytest

from tests.conftest import rows
from textyard.plans.phrases import find_phrase, look_up, store_index, word_positions


def test_phrases_are_found_across_lines_and_chunks(spark, scratch_dir):
    rng = random.Random(4)
    text = {f: [" ".join(rng.choices(["A", "b,", "c", "﻿d", "- "], k=rng.randint(0, 9))) for _ in range(60)] for f in (1, 2, 3)}
    lines = [(f, 10 * i, line, i // 7) for f, of in text.items() for i, line in enumerate(of)]
    table = os.path.join(scratch_dir, "index")
    store_index(word_positions(spark.createDataFrame(lines, "file_id long, byte_offset long, line string, chunk long")), table)

    words = {f: [(w, 10 * i) for i, line in enumerate(of) for w in line.translate({0xFEFF: None, 44: None, 45: None}).lower().split()]
             for f, of in text.items()}
    for phrase in ("a", "A b", "b c, d", "d d a c"):
        wanted = phrase.lower().replace(",", "").split()
        found = [
            (f, of[i][1], i + 1) for f, of in words.items() for i in range(len(of))
            if [w for w, _ in of[i : i + len(wanted)]] == wanted
        ]
        assert rows(find_phrase(spark, table, phrase)) == sorted(found) and found
    assert find_phrase(spark, table, "a nowhere").count() == 0
    with pytest.raises(ValueError):
        find_phrase(spark, table, " - ")


def test_a_word_is_looked_up_in_its_bucket_only(spark, scratch_dir, capsys):
    table = os.path.join(scratch_dir, "index")
    lines = spark.createDataFrame([(1, 0, "one two three", 0)], "file_id long, byte_offset long, line string, chunk long")
    store_index(word_positions(lines), table)
    look_up(spark, table, "two").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,two)" in plan


def test_an_index_without_words_can_be_searched(spark, scratch_dir):
    table = os.path.join(scratch_dir, "index")
    lines = spark.createDataFrame([(1, 0, " - ", 0)], "file_id long, byte_offset long, line string, chunk long")
    store_index(word_positions(lines), table)
    assert find_phrase(spark, table, "one two").count() == 0


def test_no_word_is_sent_anywhere_before_it_is_stored(spark, capsys):
    lines = spark.createDataFrame([(1, 0, "b a b", 0), (1, 6, " ", 0), (1, 8, "a", 0)], "file_id long, byte_offset long, line string, chunk long")
    found = word_positions(lines)
    assert rows(found) == [("a", 1, 0, [2]), ("a", 1, 8, [4]), ("b", 1, 0, [1, 3])]
    found.explain()
    assert "hashpartitioning(word" not in capsys.readouterr().out
