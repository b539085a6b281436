"""Tie rules of the rankings and extremes, on one and on many partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df, rows
from textyard.operators import counts, ranking
from textyard.operators.words import words

# One input that separates the four tie rules.
TIE_LINES = ["pear fig ox", "kiwi fig ax", "pear fig ox", "Lime", "by"]


@pytest.fixture(params=[1, 7], ids=["one-partition", "many-partitions"])
def tie_lines(spark, request):
    return lines_df(spark, TIE_LINES).repartition(request.param)


def test_top_distinct_counts_whitespace(tie_lines):
    wc = counts.word_count(tie_lines, lowercase=False)
    got = [tuple(r) for r in ranking.top_distinct_counts(wc, 3).collect()]
    assert got == [("fig", 3), ("pear", 2), ("kiwi", 1)]


def test_top_distinct_counts_letters(tie_lines):
    wc = counts.word_count(tie_lines, tokenizer="alpha_raw")
    got = [tuple(r) for r in ranking.top_distinct_counts(wc, 10).collect()]
    assert got == [("fig", 3), ("pear", 2), ("lime", 1)]


def test_true_top_k(tie_lines):
    wc = counts.word_count(tie_lines, tokenizer="whitespace")
    top = ranking.top_k(wc, 3, [F.desc("n"), F.asc("word")]).orderBy("rank")
    assert [(r.word, r.n) for r in top.collect()] == [("fig", 3), ("ox", 2), ("pear", 2)]


def test_longest_occurrences_keep_duplicates(tie_lines):
    w = words(tie_lines, "alnum").withColumn("length", F.length("word"))
    got = rows(ranking.extreme(w, "length", "max").select("word"))
    assert got == [("Lime",), ("kiwi",), ("pear",), ("pear",)]


def test_longest_distinct(tie_lines):
    w = words(tie_lines, "no_punct").select("word", F.length("word").cast("int").alias("length"))
    assert rows(ranking.extreme(w, "length", "max", distinct=True)) == [("Lime", 4), ("kiwi", 4), ("pear", 4)]


def test_shortest_distinct(tie_lines):
    w = words(tie_lines, "delimited").select("word", F.length("word").cast("int").alias("length"))
    assert rows(ranking.extreme(w, "length", "min", distinct=True)) == [("ax", 2), ("by", 2), ("ox", 2)]


def test_longest_lines(tie_lines):
    lines = tie_lines.select("line", F.length("line").cast("int").alias("length"))
    assert rows(ranking.extreme(lines, "length", "max", distinct=True)) == [("kiwi fig ax", 11), ("pear fig ox", 11)]


def test_line_with_most_words_takes_smallest_text(tie_lines):
    lines = tie_lines.select("line", counts.line_token_count("line").alias("n_words"))
    got = [tuple(r) for r in ranking.first_by(lines.where("n_words > 0"), [F.desc("n_words"), F.asc("line")]).collect()]
    assert got == [("kiwi fig ax", 3)]


def test_most_common_lengths_keep_ties(tie_lines):
    hist = counts.word_length_histogram(tie_lines, lowercase=False)
    assert rows(ranking.extreme(hist, "n", "max")) == [(2, 4), (4, 4)]


def test_alnum_histogram_and_letter_lines(tie_lines):
    assert rows(counts.word_length_histogram(tie_lines, tokenizer="alnum", lowercase=False)) == [(2, 4), (3, 3), (4, 4)]
    assert rows(counts.line_letter_histogram(tie_lines)) == [(2, 1), (4, 1), (9, 3)]


def test_extreme_by_group_null_safe(spark):
    df = spark.createDataFrame(
        [(None, "aa"), (None, "b"), (1, "ccc"), (1, "ddd"), (1, "e")], "g int, line string"
    ).withColumn("length", F.length("line"))
    got = rows(ranking.extreme(df, "length", "max", by=["g"], distinct=True).select("g", "line"))
    assert got == [(None, "aa"), (1, "ccc"), (1, "ddd")]


def test_top_k_by_group(spark):
    df = spark.createDataFrame(
        [(1, "a", 5), (1, "b", 5), (1, "c", 1), (2, "z", 1)], "g int, word string, n long"
    )
    top = ranking.top_k(df, 2, [F.desc("n"), F.asc("word")], by=["g"])
    assert rows(top.select("g", "rank", "word")) == [(1, 1, "a"), (1, 2, "b"), (2, 1, "z")]


def test_text_order_of_numeric_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (10,)], "k int")
    assert [r.k for r in ranking.sort_by_key(df, "k").collect()] == [1, 2, 10]
    assert [r.k for r in ranking.sort_by_key(df, "k", as_text=True).collect()] == [1, 10, 2]


def test_byte_order_of_words(spark):
    # UTF-8 byte order: upper case before lower case, ASCII before accented letters.
    df = spark.createDataFrame([("é",), ("z",), ("Z",), ("a",)], "w string")
    assert [r.w for r in ranking.sort_by_key(df, "w").collect()] == ["Z", "a", "z", "é"]


@pytest.mark.parametrize(
    "op", [ranking.longest_word_occurrences, ranking.longest_words, ranking.shortest_words,
           ranking.longest_lines, ranking.most_common_word_length, ranking.line_with_most_words,
           ranking.top_words],
    ids=lambda f: f.__name__,
)
def test_grouped_ranking_equals_each_group_alone(spark, op):
    lines = TIE_LINES + ["an extraordinarily long word", "x y", "", "Tie tie TIE"]
    df = lines_df(spark, lines).withColumn("g", F.length("line") % 3)
    grouped = rows(op(df, by=["g"]))
    alone = []
    for g in sorted({len(x) % 3 for x in lines}):
        alone += [(g, *r) for r in rows(op(df.where(F.col("g") == g)))]
    assert grouped == sorted(alone)


def test_top_words_defaults(spark):
    df = lines_df(spark, TIE_LINES)
    assert [tuple(r) for r in ranking.top_words(df).collect()] == [("fig", 3), ("pear", 2), ("kiwi", 1)]
    got = ranking.line_with_most_words(df).collect()
    assert [tuple(r) for r in got] == [("kiwi fig ax", 3)]
