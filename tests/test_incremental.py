"""The daily word-count merge: resume after a stop, no double counting.

Lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from textyard.plans.incremental import merge_pending_days, merged_days

SCHEMA = "file_id long, byte_offset long, line string, loaded_at timestamp"
D = dt.datetime(2026, 2, 1, 10, 0, 0)


def _day(n, hour=0):
    return D + dt.timedelta(days=n, hours=hour)


LINES = [
    (1, 0, "a b", _day(0)),
    (1, 4, "B c", _day(0, 3)),
    (1, 4, "B c", _day(0, 3)),          # copy on the same day
    (2, 0, "c", _day(1)),
    (2, 2, None, _day(1)),
    (1, 0, "a b", _day(2)),             # the first line delivered again two days later
    (3, 0, "", _day(3)),
    (3, 1, " d", _day(3, 5)),
]


def _expected():
    return [("", 2, _day(3, 5)), ("a", 1, _day(0)), ("b", 2, _day(0, 3)), ("c", 2, _day(1)), ("d", 1, _day(3, 5))]


def test_merge_all_days(spark, scratch_dir):
    lines = spark.createDataFrame(LINES, SCHEMA)
    got = merge_pending_days(spark, lines, os.path.join(scratch_dir, "store"), days_per_commit=1)
    assert rows(got) == _expected()
    assert merged_days(spark, os.path.join(scratch_dir, "store")).count() == 4


def test_resume_after_stop(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    lines = spark.createDataFrame(LINES, SCHEMA)
    merge_pending_days(spark, lines.where(F.col("loaded_at") < _day(2)), store, days_per_commit=1)
    assert merged_days(spark, store).count() == 2
    got = merge_pending_days(spark, lines, store, days_per_commit=1)
    assert rows(got) == _expected()
    again = merge_pending_days(spark, lines, store, days_per_commit=1)
    assert rows(again) == _expected()


def test_commit_size_does_not_change_result(spark, scratch_dir):
    lines = spark.createDataFrame(LINES, SCHEMA)
    got = merge_pending_days(spark, lines, os.path.join(scratch_dir, "store"), days_per_commit=3)
    assert rows(got) == _expected()


def test_lines_that_arrive_later_on_a_merged_day(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    lines = spark.createDataFrame(LINES, SCHEMA)
    merge_pending_days(spark, lines.where(F.col("loaded_at") < _day(3, 5)), store)
    assert rows(merge_pending_days(spark, lines, store)) == _expected()
    before = merged_days(spark, store).count()
    assert rows(merge_pending_days(spark, lines, store)) == _expected()
    assert merged_days(spark, store).count() == before  # nothing new, no commit


def test_what_a_stopped_commit_left_is_ignored(spark, scratch_dir, monkeypatch):
    store = os.path.join(scratch_dir, "store")
    lines = spark.createDataFrame(LINES, SCHEMA)
    merge_pending_days(spark, lines.where(F.col("loaded_at") < _day(1)), store)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the log was written")

    with monkeypatch.context() as patch:
        # The log rows are the only local rows that a commit turns into a table.
        patch.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(RuntimeError):
            merge_pending_days(spark, lines, store)
    assert rows(merge_pending_days(spark, lines, store, days_per_commit=1)) == _expected()
