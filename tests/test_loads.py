"""Loads that stop early, on small made-up uploads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import rows
from textyard.operators import loads

T0 = dt.datetime(2026, 3, 30)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
FILES = "file_id long, path string, size_bytes long, uploaded_at timestamp"
LINES = "file_id long, byte_offset long, n_bytes long, loaded_at timestamp"


def test_lines_that_arrive_together_are_compared_with_pauses_as_one(spark, monkeypatch):
    # 200 lines of ten bytes on each of five days. The third cannot be decoded, and one of the first day comes on the last.
    lines = [(1, 10 * i, None if i == 2 else 9, T0 + i // 200 * DAY) for i in range(1000)]
    lines[50] = (1, 500, 9, T0 + 4 * DAY)
    seen, landmarks = [], loads._landmarks
    monkeypatch.setattr(loads, "_landmarks", lambda *args: seen.append(landmarks(*args)) or seen[-1])
    files = spark.createDataFrame([(1, "/a", 10_000, T0)], FILES)
    stalls = loads.stalled_loads(spark.createDataFrame(lines, LINES), files, F.lit(T0 + 9 * DAY))
    assert rows(stalls) == [(1, "/a", T0 + HOUR, 199, 8010)]
    assert seen[0].agg(F.sum("n_lines")).first()[0] == 1000 and seen[0].count() < 20


def test_a_line_that_cannot_be_decoded_ends_where_the_next_one_begins(spark):
    # The open line covers the whole rest of file 1, until one arrives behind it; in file 2 that one lies 64 MB further on.
    far = 64 << 20
    lines = [(1, 0, None, T0), (1, 30, 9, T0 + DAY), (1, 20, None, T0 + 2 * DAY)]
    lines += [(2, 0, 9, T0), (2, 10, None, T0), (2, far, 9, T0 + DAY)]
    files = spark.createDataFrame([(1, "/a", 50, T0), (2, "/b", far + 20, T0), (3, "/c", None, T0), (4, "/d", 5, T0)], FILES)
    stalls = loads.stalled_loads(spark.createDataFrame(lines, LINES), files, F.lit(T0 + 9 * DAY))
    assert rows(stalls) == [
        (1, "/a", T0 + DAY + HOUR, 2, 10), (2, "/b", T0 + DAY + HOUR, 3, 10), (4, "/d", T0 + HOUR, 0, 5)
    ]


def test_lines_count_for_each_path_of_their_file(spark):
    files = spark.createDataFrame([(1, "/a", 40, T0), (1, "/b", 40, T0)], FILES)
    lines = spark.createDataFrame([(1, 0, 9, T0), (1, 10, 4, T0)], LINES)
    stalls = loads.stalled_loads(lines, files, F.lit(T0 + DAY))
    assert rows(stalls.drop("path")) == [(1, T0 + HOUR, 4, 10)]
