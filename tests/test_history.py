"""File histories, verified counts, run audits and stored monthly means on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from tests.conftest import rows
from textyard.cli import main
from textyard.plans import arrivals, history, runs

T0 = dt.datetime(2026, 3, 30)


def _t(days=0, seconds=0):
    return T0 + dt.timedelta(days=days, seconds=seconds)


def _d(days=0):
    return _t(days).date()


FILES = [
    (1, "/a", "text", 8, _t()),
    (2, "/a", "text", 6, _t(2)),
    (3, "/a", "text", 99, _t(3)),  # broke off
    (4, "/b", "text", None, _t(3, 5)),
    (5, "/none", "text", 0, _t(3, 6)),
    (6, "/pay", "records", 1, _t(9)),
]
LINES = [
    (1, 0, "x", _t()),
    (1, 2, "x", _t()),
    (1, 4, "y z", _t(5)),  # after its version was replaced
    (2, 0, "y z", _t(2)),
    (2, 4, "x", _t(2)),
    (2, 4, "x", _t(2)),  # delivered twice
    (3, 0, "x", _t(3)),
    (3, 2, "x!", _t(4)),
    (4, 0, None, _t(3, 5)),
    (4, 9, "Long x", _t(4)),
]
RUNS = [(1, "wordcount", "FAILED", 3), (2, "wordcount", None, 1), (3, "other", "SUCCEEDED", 1)]
COUNTS = [
    (1, "part-r-00000", "a\t1"),
    (1, "part-r-00000", "a\t1"),
    (1, "part-r-00002", "a\t-2"),
    (1, "part-r-00002", "b\t3"),
    (1, "part-r-00003", "no count"),
    (3, "part-r-00000", "a\t1"),
]
TABLES = {
    "input_files": ("file_id long, path string, kind string, size_bytes long, uploaded_at timestamp", FILES),
    "text_lines": ("file_id long, byte_offset long, line string, loaded_at timestamp", LINES),
    "job_runs": ("run_id long, job_name string, status string, reducers int", RUNS),
    "count_lines": ("run_id long, part string, line string", COUNTS),
}


@pytest.fixture()
def data(spark, scratch_dir):
    for name, (schema, values) in TABLES.items():
        spark.createDataFrame(values, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def test_version_changes_count_repeated_lines(spark, data):
    assert rows(history.file_version_changes(spark, data)) == [("/a", 2, 1, 2, 0, 1), ("/a", 3, 2, 1, 1, 1)]


def test_daily_size_falls_when_a_version_is_replaced(spark, data):
    assert rows(history.corpus_size_history(spark, data)) == [
        (_d(0), 1, 2, 2),
        (_d(1), 1, 2, 2),
        (_d(2), 1, 2, 3),
        (_d(3), 3, 2, 1),
        (_d(4), 3, 4, 4),
        (_d(5), 3, 4, 4),
    ]


def test_audit_of_runs(spark, data):
    assert rows(runs.word_count_run_audit(spark, data)) == [(1, "FAILED", 1, 2, 1, 1, 1), (2, None, 1, 0, 0, 0, 0)]


def test_relevance_ignores_punctuation_and_counts_files_with_words(spark, data):
    assert rows(arrivals.word_relevance_by_file(spark, data)) == [
        (3, "x", 2, 2, 0.0),
        (4, "long", 1, 1, pytest.approx(math.log(2) / 2)),
        (4, "x", 1, 2, 0.0),
    ]


def test_relevance_of_odd_lines(spark, scratch_dir):
    # Made up: one file under two paths, two texts and no text under one key, and files without a word.
    files = [(1, "/a", "text", 9, _t()), (1, "/b", "text", 9, _t()), (2, "/c", "text", 9, _t()), (3, "/d", "text", 9, _t())]
    lines = [(1, 0, "x y", _t()), (1, 0, "x z", _t()), (1, 0, None, _t()), (2, 0, "?! ", _t()), (3, 0, "x", _t()), (9, 0, "x", _t())]
    for name, values in (("input_files", files), ("text_lines", lines)):
        spark.createDataFrame(values, TABLES[name][0]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    rare = pytest.approx(math.log(2) / 4)
    assert rows(arrivals.word_relevance_by_file(spark, scratch_dir)) == [
        (1, "x", 2, 2, 0.0), (1, "y", 1, 1, rare), (1, "z", 1, 1, rare), (3, "x", 1, 2, 0.0)
    ]


def test_broken_versions_are_held_back(spark, data, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    command = ["run", "publish_verified_word_counts", "--data", data, "--out", out]
    main(command)
    counts = {r.value for r in spark.read.text(os.path.join(out, "counts")).collect()}
    assert counts == {"x\t2", "y\t1", "z\t1", "long\t1"}
    assert rows(spark.read.parquet(os.path.join(out, "quarantine"))) == [("/a", 3, 99, 5)]
    assert rows(arrivals.publish_verified_word_counts(spark, data).where("word = 'x'")) == [("x", 2, 2)]
    with pytest.raises(Exception, match="(?i)exist"):
        main(command)


def test_new_months_are_added_without_the_text_of_earlier_ones(spark, data, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    schema = TABLES["text_lines"][0]
    april = dt.date(2026, 4, 1)
    history.store_word_lengths(spark, spark.createDataFrame(LINES, schema), store)
    first = rows(history.stored_word_lengths(spark, store))
    assert (april, "l", 4, 1) in first and (dt.date(2026, 3, 1), "x", 2, 2) in first
    # March is gone from the input, and April has one more line.
    later = [x for x in LINES if x[3].date() >= april] + [(7, 0, "lo", _t(20)), (7, 3, "lo", _t(40))]
    history.store_word_lengths(spark, spark.createDataFrame(later, schema), store)
    second = rows(history.stored_word_lengths(spark, store))
    assert [r for r in second if r[0] < april] == [r for r in first if r[0] < april]
    assert [r for r in second if r[1] == "l"] == [(april, "l", 6, 2), (dt.date(2026, 5, 1), "l", 2, 1)]


def test_means_to_date_weigh_every_word_alike(spark, data):
    trend = {(r.month.month, r.initial): (r.n, r.avg_length, r.avg_length_to_date) for r in history.word_length_trend(spark, data).collect()}
    assert trend[3, "x"] == (2, 1.0, 1.0)
    assert trend[4, "x"] == (4, 1.25, pytest.approx(7 / 6))
