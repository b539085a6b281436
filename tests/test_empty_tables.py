"""Whole-job edge cases: empty tables (counts 0, means NULL, rankings and quantiles empty) and row order."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import data_root
from textyard.plans import corpus, estimates, records, vocabulary


@pytest.fixture(scope="module")
def empty_dir(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(data_root(), "sf0.001")
    for table in ("text_lines", "salary_lines"):
        schema = spark.read.parquet(os.path.join(src, f"{table}.parquet")).schema
        spark.createDataFrame([], schema).write.parquet(os.path.join(out, f"{table}.parquet"))
    return out


@pytest.mark.parametrize(
    "job,expected",
    [
        (corpus.line_count, [(0,)]),
        (corpus.sentence_count, [(0,)]),
        (corpus.whitespace_count, [(0,)]),
        (corpus.distinct_word_count, [(0,)]),
        (corpus.average_word_length, [(None,)]),
        (records.average_salary, [(None,)]),
        (estimates.approx_distinct_words, [(0,)]),
        (corpus.word_count, []),
        (corpus.longest_lines, []),
        (corpus.line_with_most_words, []),
        (corpus.most_common_word_length, []),
        (corpus.top_words_whitespace, []),
        (estimates.approx_line_length_quantiles, []),
        (records.approx_salary_quantiles, []),
        (vocabulary.misspelled_words, []),
        (vocabulary.word_bursts, []),
        (vocabulary.word_pair_association, []),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_empty_tables(spark, empty_dir, job, expected):
    assert [tuple(r) for r in job(spark, empty_dir).collect()] == expected


def test_text_order_histogram_rows_are_ordered(spark):
    rows = corpus.length_histogram_text_order(spark, os.path.join(data_root(), "sf0.001")).collect()
    keys = [r.length_key for r in rows]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8")) and "10" in keys and keys.index("10") < keys.index("2")
