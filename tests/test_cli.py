"""The job runner writes ``key<TAB>value`` output and refuses an existing folder."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from textyard.cli import JOBS
from textyard.sources.files import read_counts, read_lines


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.001")


def test_word_count_output(spark, sf, scratch_dir):
    out = os.path.join(scratch_dir, "wc")
    JOBS["word_count"].write(spark, sf, out, None)
    accepted, rejected = read_counts(spark, out)
    assert rejected.count() == 0
    assert accepted.count() == JOBS["word_count"].plan(spark, sf).count()


def test_existing_folder_fails_without_writing(spark, sf, scratch_dir):
    out = os.path.join(scratch_dir, "taken")
    os.makedirs(out)
    with pytest.raises(Exception):
        JOBS["line_count"].write(spark, sf, out, None)
    assert os.listdir(out) == []


def test_labelled_scalar(spark, sf, scratch_dir):
    out = os.path.join(scratch_dir, "lines")
    JOBS["line_count"].write(spark, sf, out, "Lines")
    (line,) = [r.line for r in read_lines(spark, out).collect()]
    assert line.startswith("Lines\t") and int(line.split("\t")[1]) > 0


def test_text_ordered_histogram_is_one_file(spark, sf, scratch_dir):
    out = os.path.join(scratch_dir, "hist")
    JOBS["length_histogram_text_order"].write(spark, sf, out, None)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        keys = [ln.split("\t")[0] for ln in fh.read().splitlines()]
    assert keys == sorted(keys) and "10" in keys


def test_validation_writes_clean_and_quarantine_tables(spark, sf, scratch_dir):
    out = os.path.join(scratch_dir, "salaries")
    JOBS["salary_record_validation"].write(spark, sf, out, None)
    clean = spark.read.parquet(os.path.join(out, "records"))
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    job = JOBS["salary_record_validation"]
    total = job.outputs["records"](job.plan(spark, sf)).count()
    assert clean.count() == total and bad.count() > 0


def test_main_lists_and_runs(spark, sf, scratch_dir, capsys):
    from textyard.cli import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "word_count" in listed and "streaming_word_count" in listed
    out = os.path.join(scratch_dir, "sentences")
    assert main(["run", "sentence_count", "--data", sf, "--out", out]) == 0
    (line,) = [r.line for r in read_lines(spark, out).collect()]
    assert line.startswith("Total Sentences\t")


def test_text_folder_is_counted_then_ranked(spark, scratch_dir):
    from textyard.cli import main

    text, counted, ranked, lines = (os.path.join(scratch_dir, x) for x in ("text", "counts", "top", "lines"))
    os.makedirs(text)
    for name, body in {"a.txt": "b a\nB\r\na b", "b.txt": "c\n\n", "_skipped": "d d d d"}.items():
        with open(os.path.join(text, name), "w", encoding="utf-8", newline="") as file:
            file.write(body)
    assert main(["run", "word_count", "--text", text, "--out", counted]) == 0
    assert main(["top", "--counts", counted, "--out", ranked]) == 0
    assert [r.line for r in read_lines(spark, ranked).collect()] == ["b\t3", "a\t2", "\t1", "c\t1"]
    assert main(["run", "line_count", "--text", os.path.join(text, "a.txt"), "--out", lines, "--label", "n"]) == 0
    assert [r.line for r in read_lines(spark, lines).collect()] == ["n\t3"]


def test_saved_partials_are_merged(spark, sf, scratch_dir):
    from textyard.cli import main
    from textyard.plans import corpus

    saved, out = (os.path.join(scratch_dir, x) for x in ("saved", "means"))
    assert main(["run", "word_length_partials", "--data", sf, "--out", saved]) == 0
    assert main(["merge", "--partials", os.path.join(saved, "partials"), "--out", out]) == 0
    assert read_lines(spark, out).count() == corpus.merge_mean_partials(spark, sf).count()
