"""Counting and mean operators: fixed cases, empty input and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df, rows
from textyard.functions.tokens import token_count
from textyard.operators import counts, means, ranking
from textyard.operators.words import words

PROSE = [
    "The quick brown fox. It jumps!",
    "  over the lazy dog? Yes, the dog.",
    "",
    "Über café déjà vu — naïve façade",
    "\tTabs\tand  spaces ",
    "ΟΔΟΣ İstanbul 3.14 x2 don't",
]


def test_initials_and_vowels(spark):
    df = lines_df(spark, ["apple Banana cherry bean avocado", "Orange 7up (x"])
    assert rows(counts.initial_counts(df)) == [("(", 1), ("7", 1), ("a", 2), ("b", 2), ("c", 1), ("o", 1)]
    assert rows(counts.vowel_consonant_counts(df)) == [("consonant", 5), ("vowel", 3)]


def test_letters_lowered_one_at_a_time(spark):
    df = lines_df(spark, ["İ ΟΔΟΣ"])
    assert rows(counts.letter_frequency(df)) == [("i", 1), ("δ", 1), ("ο", 2), ("σ", 1)]


def test_characters_count_code_points(spark):
    df = lines_df(spark, ["a\U0001F600 a\t"])
    assert rows(counts.character_frequency(df)) == [("\t", 1), ("a", 2), ("\U0001F600", 1)]
    lines = df.select("line", F.length("line").alias("length"))
    assert lines.first().length == 5


def test_words_starting_and_ending(spark):
    df = lines_df(spark, ["Data data. area Alpha ápice alpha", "banana"])
    assert rows(counts.words_starting_with(df)) == [("alpha", 2), ("area", 1)]
    assert rows(counts.words_ending_with(df)) == [("alpha", 2), ("area", 1), ("banana", 1), ("data", 1)]


def test_word_count_keeps_punctuation_and_empty_token(spark):
    df = lines_df(spark, ["data data.", "", " Data"])
    assert rows(counts.word_count(df)) == [("", 2), ("data", 2), ("data.", 1)]


def test_distinct_words_include_empty_token(spark):
    df = lines_df(spark, ["Don't stop", "123", "don"])
    assert counts.distinct_word_count(df).first()[0] == 4


def test_mean_partials_merge_by_weight(spark):
    # Batch one holds lengths 1, 2, 3; batch two holds 10: the mean is 4, not (2 + 10) / 2.
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (1, "a", 3), (2, "a", 10)], "batch int, initial string, len int")
    partials = df.groupBy("batch", "initial").agg(F.sum("len").alias("total"), F.count("*").alias("n"))
    assert rows(means.merge_means(partials, ["initial"])) == [("a", 4.0)]


def test_partials_sum_to_corpus(spark):
    df = lines_df(spark, PROSE * 3).withColumn("file_id", (F.monotonically_increasing_id() % 3).cast("long"))
    partials = means.word_length_partials(df, keys=["file_id"])
    merged = rows(means.merge_means(partials, ["initial"]))
    direct = rows(means.average_word_length_by_initial(df))
    assert [m[0] for m in merged] == [d[0] for d in direct]
    for m, d in zip(merged, direct):
        assert m[1] == pytest.approx(d[1])


def test_average_word_length_per_line_equals_exploded(spark):
    df = lines_df(spark, PROSE)
    direct = words(df, "whitespace").agg(F.avg(F.length("word"))).first()[0]
    assert means.average_word_length(df).first()[0] == pytest.approx(direct)


def test_histograms_sum_to_token_count(spark):
    df = lines_df(spark, PROSE)
    total = df.agg(F.sum(token_count("line", "delimited"))).first()[0]
    for op in (counts.initial_counts, counts.vowel_consonant_counts, counts.word_length_histogram):
        assert op(df).agg(F.sum("n")).first()[0] == total


def test_grouped_result_equals_each_group_alone(spark):
    df = lines_df(spark, PROSE * 2).withColumn("g", F.length("line") % 2)
    grouped = rows(counts.word_count(df, by=["g"]))
    alone = []
    for g in (0, 1):
        alone += [(g, *r) for r in rows(counts.word_count(df.where(F.col("g") == g)))]
    assert grouped == sorted(alone)


def test_results_do_not_depend_on_partitions(spark):
    one = lines_df(spark, PROSE * 5).coalesce(1)
    many = one.repartition(9)
    for op in (counts.word_count, counts.character_frequency, counts.letter_frequency, counts.distinct_word_count):
        assert rows(op(one)) == rows(op(many))


def test_empty_input(spark):
    empty = lines_df(spark, [])
    assert counts.line_count(empty).first()[0] == 0
    assert counts.sentence_count(empty).first()[0] == 0
    assert counts.whitespace_count(empty).first()[0] == 0
    assert counts.distinct_word_count(empty).first()[0] == 0
    assert means.average_word_length(empty).first()[0] is None
    assert means.average_salary(means.parse_salaries(empty)).first()[0] is None
    for op in (counts.word_count, counts.character_frequency, counts.letter_frequency, counts.word_length_histogram):
        assert op(empty).count() == 0
    w = words(empty, "delimited").withColumn("length", F.length("word"))
    assert ranking.extreme(w, "length", "max").count() == 0


def test_only_empty_lines_have_empty_longest_line(spark):
    df = lines_df(spark, ["", ""]).select("line", F.length("line").cast("int").alias("length"))
    assert rows(ranking.extreme(df, "length", "max", distinct=True)) == [("", 0)]


def test_generic_mean_partials(spark):
    df = spark.createDataFrame(
        [("x", 1, 1.0), ("x", 1, 2.0), ("x", 2, 6.0), ("y", 1, None)], "k string, batch int, v double"
    )
    partials = means.mean_partials(df, ["k", "batch"], "v")
    assert rows(means.merge_means(partials, ["k"], out="mean")) == [("x", 3.0), ("y", None)]


def test_utc_hours_and_days_ignore_session_zone(spark):
    import datetime as dt

    from textyard.functions.text import utc_date, utc_hour

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(1767225600_500000,)], "us long").select(F.timestamp_micros("us").alias("t"))
        got = df.select(F.unix_micros(utc_hour("t")).alias("h"), utc_date("t").alias("d")).first()
        assert got.h == 1767225600_000000 and got.d == dt.date(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
