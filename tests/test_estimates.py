"""Sketch-based estimates against exact answers on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from textyard.operators import counts
from textyard.operators.words import words
from textyard.plans import corpus, documents, estimates, files, records


def _odd_dir():
    root = data_root().rstrip("/")
    inside = os.path.join(root, "odd")
    return inside if os.path.isdir(inside) else os.path.join(os.path.dirname(root), "odd")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    path = os.path.join(data_root(), "sf0.01") if request.param == "sf0.01" else _odd_dir()
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


def _within(estimate, exact, rel):
    return abs(estimate - exact) <= rel * exact


def test_distinct_words(spark, sf):
    exact = corpus.distinct_word_count(spark, sf).first()[0]
    assert _within(estimates.approx_distinct_words(spark, sf).first()[0], exact, 0.05)


def test_distinct_words_by_file(spark, sf):
    exact = counts.distinct_word_count(corpus.text_lines(spark, sf), by=["file_id"])
    est = files.approx_distinct_words_by_file(spark, sf)
    pairs = exact.join(est.withColumnRenamed("n_distinct", "est"), "file_id", "full").collect()
    assert pairs and all(_within(r.est, r.n_distinct, 0.05) for r in pairs)


def test_distinct_words_by_lang(spark, sf):
    lines = documents._lines_by(spark, sf, "lang")
    exact = counts.distinct_word_count(lines, by=["lang"])
    est = documents.approx_distinct_words_by_lang(spark, sf)
    pairs = exact.join(est.withColumnRenamed("n_distinct", "est"), exact.lang.eqNullSafe(est.lang), "full").collect()
    assert pairs and all(_within(r.est, r.n_distinct, 0.05) for r in pairs)


def test_top_words_bounds(spark, sf):
    wc = corpus.word_count(spark, sf)
    total = wc.agg(F.sum("n")).first()[0]
    truth = {r.word: r.n for r in wc.collect()}
    c10 = sorted(truth.values(), reverse=True)[9]
    got = {r.word: r.n for r in estimates.approx_top_words(spark, sf).collect()}
    assert len(got) <= 10
    for word, n in got.items():
        assert abs(n - truth[word]) <= 0.001 * total
        assert truth[word] >= c10 - 0.002 * total
    for word, n in truth.items():
        if n > c10 + 0.002 * total:
            assert word in got


def _rank_ok(values, q, v, tol):
    n = values.count()
    lo = values.where(F.col("v") < v).count()
    hi = values.where(F.col("v") <= v).count()
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_length_quantiles(spark, sf):
    lens = words(corpus.text_lines(spark, sf), "whitespace").select(F.length("word").alias("v")).cache()
    for r in estimates.approx_word_length_quantiles(spark, sf).collect():
        assert _rank_ok(lens, r.q, r.length, 0.005)
    line_lens = corpus.text_lines(spark, sf).select(F.length("line").alias("v")).cache()
    got = estimates.approx_line_length_quantiles(spark, sf).collect()
    assert [r.q for r in got] == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        assert _rank_ok(line_lens, r.q, r.length, 0.005)


def test_salary_quantiles(spark, sf):
    recs = records.salary_records(spark, sf, keep_null=False)
    vals = recs.where("valid AND NOT isnan(salary) AND abs(salary) != double('inf')").select(F.col("salary").alias("v"))
    got = records.approx_salary_quantiles(spark, sf).collect()
    assert [r.q for r in got] == [0.25, 0.5, 0.75, 0.9]
    for r in got:
        assert _rank_ok(vals, r.q, r.salary, 0.01)


def test_distinct_of_nothing_is_zero(spark):
    from textyard.operators import approx

    empty = spark.createDataFrame([], "word string")
    assert approx.approx_distinct(empty, "word").first()[0] == 0
    few = spark.createDataFrame([("a",), ("b",), ("a",), ("",)], "word string")
    assert approx.approx_distinct(few, "word").first()[0] == 3
