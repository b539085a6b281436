"""Line sources and ``key<TAB>value`` sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import rows
from textyard.sources import document_lines, read_counts, read_lines, write_kv


def test_read_lines_splits_all_terminators(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.txt")
    with open(path, "wb") as fh:
        fh.write(b"a\r\nb\rc\n\nd\n")
    assert [r.line for r in read_lines(spark, path).collect()] == ["a", "b", "c", "", "d"]


def test_document_lines(spark):
    docs = spark.createDataFrame(
        [(1, "a\r\nb\rc\n\nd\n"), (2, None), (3, ""), (4, "\n"), (5, "x\r\n"), (6, "no end")],
        "doc_id long, text string",
    )
    got = rows(document_lines(docs))
    assert got == [
        (1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, ""), (1, 5, "d"),
        (4, 1, ""), (5, 1, "x"), (6, 1, "no end"),
    ]


def test_kv_round_trip_keeps_odd_keys(spark, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    # Keys that a CSV reader would alter: empty, a leading quote, a tab inside.
    df = spark.createDataFrame([("", 3), ('"q', 2), ("a\tb", 1), ("plain", 10)], "word string, n long")
    write_kv(df, out, "word", "n")
    accepted, rejected = read_counts(spark, out)
    assert rows(accepted) == rows(df)
    assert rejected.count() == 0


def test_kv_refuses_existing_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "exists")
    os.makedirs(out)
    df = spark.createDataFrame([("a", 1)], "word string, n long")
    with pytest.raises(AnalysisException):
        write_kv(df, out, "word", "n")
    assert os.listdir(out) == []


def test_single_file_in_text_order(spark, scratch_dir):
    out = os.path.join(scratch_dir, "hist")
    df = spark.createDataFrame([(2, 5), (10, 1), (1, 7), (11, 2)], "length int, n long")
    write_kv(df, out, "length", "n", single_file=True, order_by=[F.col("length").cast("string")])
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["1\t7", "10\t1", "11\t2", "2\t5"]


def test_scalar_with_label(spark, scratch_dir):
    out = os.path.join(scratch_dir, "lines")
    write_kv(spark.createDataFrame([(42,)], "n_lines long"), out, F.lit("Total Lines"), "n_lines")
    assert [r.line for r in read_lines(spark, out).collect()] == ["Total Lines\t42"]


def test_to_lines_keeps_other_columns(spark):
    from textyard.sources import to_lines

    df = spark.createDataFrame([(1, "en", "a\nb"), (2, None, "c\r\n")], "doc_id long, lang string, text string")
    assert rows(to_lines(df)) == [(1, "en", 1, "a"), (1, "en", 2, "b"), (2, None, 1, "c")]


def test_checkpoint_root_comes_from_the_session(spark):
    from textyard.sources.tables import checkpoint_root, state_location

    root = checkpoint_root(spark)
    assert root
    a = state_location(spark, "job", "/data/x")
    assert a.startswith(root) and a == state_location(spark, "job", "/data/x") != state_location(spark, "job", "/data/y")


def test_read_lines_skips_leading_bom_and_hidden_files(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.txt"), "wb") as fh:
        fh.write(b"\xef\xbb\xbfhello\n\xef\xbb\xbfworld\n")
    for hidden in ("_meta.txt", ".part.crc"):
        with open(os.path.join(scratch_dir, hidden), "wb") as fh:
            fh.write(b"not a line of the input\n")
    got = [r.line for r in read_lines(spark, scratch_dir).collect()]
    # Only the byte-order mark that opens the file is dropped; one inside it is content.
    assert got == ["hello", "\ufeffworld"]
