"""The stored current corpus follows new versions and growing files. Files and lines are made up."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import rows
from textyard.plans.arrivals import current_corpus_lines
from textyard.plans.current import read_current_corpus, refresh_current_corpus

T0 = dt.datetime(2026, 3, 1)


def _tables(spark, folder, files, lines):
    schema = "file_id long, path string, kind string, uploaded_at timestamp"
    spark.createDataFrame(files, schema).write.parquet(os.path.join(folder, "input_files.parquet"))
    schema = "file_id long, byte_offset long, line string"
    spark.createDataFrame(lines, schema).write.parquet(os.path.join(folder, "text_lines.parquet"))
    return folder


def test_newer_versions_replace_older_ones(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    files = [(i, f"/{i}.txt", "text", T0) for i in range(6)]
    lines = [(i, 0, f"old {i}") for i in range(6)] + [(1, 0, "old 1")]
    first = _tables(spark, os.path.join(scratch_dir, "1"), files, lines)
    refresh_current_corpus(spark, first, table, buckets=64)
    assert rows(read_current_corpus(spark, table)) == rows(current_corpus_lines(spark, first))
    assert refresh_current_corpus(spark, first, table, buckets=64) == []
    # File 0 has a new version, file 2 grows, and the new version of file 3 is empty.
    files += [(10, "/0.txt", "text", T0 + dt.timedelta(1)), (13, "/3.txt", "text", T0 + dt.timedelta(1))]
    second = _tables(spark, os.path.join(scratch_dir, "2"), files, [*lines, (10, 0, None), (2, 6, "more")])
    assert 1 <= len(refresh_current_corpus(spark, second, table, buckets=64)) <= 3
    got = rows(read_current_corpus(spark, table))
    assert got == rows(current_corpus_lines(spark, second))
    assert [r[:3] for r in got if r[0] in ("/0.txt", "/2.txt", "/3.txt")] == [("/0.txt", 10, 0), ("/2.txt", 2, 0), ("/2.txt", 2, 6)]
