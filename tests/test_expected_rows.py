"""Jobs that join tables, on small made-up tables with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import rows
from textyard.plans import arrivals, files, records, runs

T0 = dt.datetime(2026, 3, 1)


def _t(days=0, seconds=0):
    return T0 + dt.timedelta(days=days, seconds=seconds)


TABLES = {
    "input_files": (
        "file_id long, path string, kind string, size_bytes long, uploaded_at timestamp",
        [
            (1, "/in/a.txt", "text", 8, _t()),
            (2, "/in/a.txt", "text", 4, _t()),  # uploaded at the same time: the greater id is current
            (3, "/in/b.txt", "text", 9, _t()),
            (4, "/in/empty.txt", "text", 0, _t()),
            (5, "/pay/p.csv", "records", 10, _t()),
            (6, "/pay/q.csv", "records", 10, _t(1)),
        ],
    ),
    "text_lines": (
        "file_id long, byte_offset long, line string, loaded_at timestamp",
        [
            (1, 0, "old old", _t()),
            (2, 0, "b a", _t(0, 5)),
            (2, 0, "b a", _t(0, 5)),  # delivered twice
            (3, 0, "a", _t(1, 0)),
            (3, 2, "late b", _t(1, 1)),
            (3, 9, None, _t(3)),
        ],
    ),
    "salary_lines": (
        "file_id long, byte_offset long, line string, loaded_at timestamp",
        [
            (5, 0, "ann,10", _t()),
            (5, 7, " ann ,20", _t()),
            (5, 7, " ann ,20", _t()),
            (5, 16, "name,salary", _t()),
            (6, 0, "ann,15,", _t(1)),
            (6, 8, "bob,1e2", _t(1)),
            (6, 16, None, _t(1)),
        ],
    ),
    "job_runs": (
        "run_id long, job_name string, input_path string, output_path string, status string, submitted_at timestamp",
        [
            (1, "wordcount", "/in", "/out/x", "SUCCEEDED", _t(0, 1)),
            (2, "wordcount", "/in", "/out/x", "SUCCEEDED", _t(1, 0)),
            (3, "wordcount", "/in", "/out/x", "FAILED", _t(2)),  # newer, but failed
            (4, "wordcount", "/in/b.txt", "/out/y", "SUCCEEDED", _t(0, 9)),
            (5, "avgsalary", "/pay", "/out/z", "SUCCEEDED", _t(5)),
            (6, "wordcount", "/i", "/out/w", "SUCCEEDED", _t(-9)),
        ],
    ),
    "count_lines": (
        "run_id long, part string, line string, written_at timestamp",
        [
            (1, "p0", "a\t1", _t()), (1, "p0", "gone\t2", _t()),
            (2, "p0", "a\t4", _t()), (2, "p0", "a\t4", _t()), (2, "p1", "b\t2", _t()), (2, "p1", "cut", _t()),
            (3, "p0", "a\t99", _t()),
            (4, "p0", "b\t3", _t()),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, data) in TABLES.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


EXPECTED = {
    arrivals.current_corpus_lines: [
        ("/in/a.txt", 2, 0, "b a"), ("/in/b.txt", 3, 0, "a"), ("/in/b.txt", 3, 2, "late b"), ("/in/b.txt", 3, 9, None),
    ],
    arrivals.current_corpus_word_count: [("a", 2), ("b", 2), ("late", 1)],
    arrivals.late_line_report: [(3, "/in/b.txt", 2, 259_200)],
    arrivals.load_reconciliation: [
        (1, "/in/a.txt", 8, 1, 8, True), (2, "/in/a.txt", 4, 1, 4, True), (3, "/in/b.txt", 9, 3, None, None),
        (4, "/in/empty.txt", 0, 0, 0, True),
    ],
    arrivals.hourly_line_arrivals: [(_t(), 2, 4), (_t(1), 2, 3), (_t(3), 1, 0)],
    runs.current_run_counts: [("/out/x", 2, "a", 4), ("/out/x", 2, "b", 2), ("/out/y", 4, "b", 3)],
    runs.current_run_rejects: [("/out/x", 2, "p1", "cut")],
    runs.merged_word_totals: [("a", 4, 1), ("b", 5, 2)],
    runs.stale_outputs: [("/out/x", 2, 2, 1, _t(3)), ("/out/y", 4, 3, 1, _t(3))],
    records.average_salary_by_file: [(5, "/pay/p.csv", 15.0, 2, 1), (6, "/pay/q.csv", 57.5, 2, 1)],
    records.current_salaries: [("ann", 15.0, 20.0, 3), ("bob", 100.0, None, 1)],
    files.word_count_by_file: [(1, "old", 2), (2, "a", 1), (2, "b", 1), (3, "a", 1), (3, "b", 1), (3, "late", 1)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda f: f.__name__)
def test_expected_rows(spark, folder, job):
    assert rows(job(spark, folder)) == EXPECTED[job]
