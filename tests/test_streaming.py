"""Streaming jobs: restarts from the checkpoint, re-deliveries and late rows.

Rows are made up for the tests and written as Parquet files into a landing
folder, one file per arrival, to stand for deliveries over time.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, lines_df, rows
from tests.test_jobs_match_sql import assert_same_as_sql
from textyard.operators import counts
from textyard.sources.tables import state_location
from textyard.streaming import jobs, queries
from textyard.streaming.io import appended_rows, arrivals, fold_batches, landing_stream, latest_rows, table_stream

LINE_SCHEMA = "file_id long, byte_offset long, line string, loaded_at timestamp"
T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _arrive(spark, landing, name, data, schema=LINE_SCHEMA):
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(landing, name))


def _stream(spark, landing, schema=LINE_SCHEMA):
    return landing_stream(spark, os.path.join(landing, "*"), spark.createDataFrame([], schema).schema)


def test_word_count_survives_restart_and_redelivery(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ck = jobs.paths(scratch_dir, "counts", "checkpoint")
    first = [
        (1, 0, "the cat", T0),
        (1, 8, "The dog", T0 + dt.timedelta(hours=1)),
        (1, 8, "The dog", T0 + dt.timedelta(hours=1)),  # delivered twice
        (1, 16, None, T0 + dt.timedelta(hours=2)),
    ]
    _arrive(spark, landing, "a", first)
    jobs.word_count_stream(_stream(spark, landing), out, ck)
    assert rows(latest_rows(spark, out, ["word"])) == [("cat", 1), ("dog", 1), ("the", 2)]

    second = [
        (1, 8, "The dog", T0 + dt.timedelta(hours=1)),  # the same row again, in a later file
        (2, 0, " cat  cat", T0 + dt.timedelta(hours=5)),
    ]
    _arrive(spark, landing, "b", second)
    jobs.word_count_stream(_stream(spark, landing), out, ck)  # restart from the checkpoint
    jobs.word_count_stream(_stream(spark, landing), out, ck)  # nothing new: no change
    assert rows(latest_rows(spark, out, ["word"])) == [("", 1), ("cat", 3), ("dog", 1), ("the", 2)]


def test_folded_batches_are_not_read_again(spark, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    for batch, (word, n) in enumerate([("a", 1), ("b", 1), ("a", 2), ("c", 1)]):
        spark.createDataFrame([(word, n)], "word string, n long").write.parquet(f"{out}/batch_id={batch}")
        fold_batches(spark, out, ["word"], every=3)
    assert rows(latest_rows(spark, out, ["word"])) == [("a", 2), ("b", 1), ("c", 1)]
    # A row slipped into a folded batch would show if that batch were still read.
    spark.createDataFrame([("unread", 1)], "word string, n long").write.mode("append").parquet(f"{out}/batch_id=0")
    spark.createDataFrame([("b", 5)], "word string, n long").write.parquet(f"{out}/batch_id=4")
    assert rows(latest_rows(spark, out, ["word"])) == [("a", 2), ("b", 5), ("c", 1)]


def test_line_count_stream(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ck = jobs.paths(scratch_dir, "counts", "checkpoint")
    _arrive(spark, landing, "a", [(1, 0, "x", T0), (1, 2, None, T0), (2, 0, "y", T0)])
    jobs.line_count_stream(_stream(spark, landing), out, ck)
    _arrive(spark, landing, "b", [(1, 0, "x", T0), (1, 4, "z", T0 + dt.timedelta(hours=3))])
    jobs.line_count_stream(_stream(spark, landing), out, ck)
    got = rows(latest_rows(spark, out, ["file_id"]))
    assert got == [(1, 3, T0 + dt.timedelta(hours=3)), (2, 1, T0)]


def test_salary_stream_quarantines_invalid_lines(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    partials, quarantine, ck = jobs.paths(scratch_dir, "partials", "quarantine", "checkpoint")
    _arrive(spark, landing, "a", [(7, 0, "a,10", T0), (7, 5, "name,salary", T0), (7, 17, "b,20", T0)])
    jobs.salary_stream(_stream(spark, landing), partials, quarantine, ck)
    _arrive(spark, landing, "b", [(7, 0, "a,10", T0), (8, 0, "c,-4", T0), (8, 5, None, T0)])
    jobs.salary_stream(_stream(spark, landing), partials, quarantine, ck)
    parts = appended_rows(spark, partials)
    merged = parts.groupBy("file_id").agg((F.sum("total") / F.sum("n")).alias("avg"), F.sum("n").alias("n"))
    assert rows(merged) == [(7, 15.0, 2), (8, -4.0, 1)]
    assert rows(appended_rows(spark, quarantine)) == [(7, 5, "name,salary"), (8, 5, None)]


def test_count_file_stream(spark, scratch_dir):
    schema = "run_id long, part string, line string, written_at timestamp"
    landing = os.path.join(scratch_dir, "landing")
    accepted, rejected, ck = jobs.paths(scratch_dir, "accepted", "rejected", "checkpoint")
    data = [(1, "part-r-00000", "a\t3", T0), (1, "part-r-00000", "a\t3", T0), (1, "part-r-00000", "b\t-2", T0),
            (1, "part-r-00001", "broken", T0)]
    _arrive(spark, landing, "a", data, schema)
    jobs.count_file_stream(_stream(spark, landing, schema), accepted, rejected, ck)
    assert rows(appended_rows(spark, accepted)) == [(1, "part-r-00000", "a", 3), (1, "part-r-00000", "b", -2)]
    assert rows(appended_rows(spark, rejected)) == [(1, "part-r-00001", "broken")]


def test_window_drops_lines_behind_watermark(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ck = jobs.paths(scratch_dir, "windows", "checkpoint")
    files = spark.createDataFrame(
        [(1, T0), (2, T0 + dt.timedelta(days=2))], "file_id long, uploaded_at timestamp"
    )
    # File 1 uploaded at T0, file 2 two days later; a line of file 1 that arrives
    # after file 2 has been seen is behind the one-day watermark and is dropped.
    _arrive(spark, landing, "a", [(1, 0, "x", T0), (1, 2, "y", T0 + dt.timedelta(minutes=5))])
    jobs.windowed_line_count_stream(_stream(spark, landing), files, out, ck)
    _arrive(spark, landing, "b", [(2, 0, "z", T0 + dt.timedelta(days=2, minutes=1))])
    jobs.windowed_line_count_stream(_stream(spark, landing), files, out, ck)
    _arrive(spark, landing, "c", [(1, 4, "late", T0 + dt.timedelta(days=3))])
    jobs.windowed_line_count_stream(_stream(spark, landing), files, out, ck)
    got = rows(latest_rows(spark, out, ["window_start", "window_end"]))
    assert [(r[0], r[2]) for r in got] == [(T0, 2), (T0 + dt.timedelta(days=2), 1)]


def test_stream_result_equals_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ck = jobs.paths(scratch_dir, "counts", "checkpoint")
    text = ["alpha beta", "Beta gamma.", "", "  lead", "ΟΔΟΣ İ"]
    data = [(1, i * 10, t, T0 + dt.timedelta(minutes=i)) for i, t in enumerate(text)]
    for i, row in enumerate(data):
        _arrive(spark, landing, f"f{i}", [row])
    jobs.word_count_stream(_stream(spark, landing), out, ck)
    assert rows(latest_rows(spark, out, ["word"])) == rows(counts.word_count(lines_df(spark, text)))


def test_sinks_see_the_partitions_of_the_session(spark, scratch_dir):
    landing, key, seen = os.path.join(scratch_dir, "landing"), "spark.sql.shuffle.partitions", []
    _arrive(spark, landing, "a", [(1, 0, "a", T0)])

    def sink(batch, batch_id):
        assert batch.count() == 1
        seen.append((batch.sparkSession.conf.get(key), spark.conf.get(key)))

    lines = jobs.first_deliveries(_stream(spark, landing))
    jobs.run_available(lines, os.path.join(scratch_dir, "checkpoint"), sink, "append", state_partitions=3)
    assert seen and set(seen) == {("3", spark.conf.get(key))}


def test_late_line_alerts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ck = jobs.paths(scratch_dir, "alerts", "checkpoint")
    files = spark.createDataFrame([(1, "/a.txt", T0), (2, "/b.txt", T0)], "file_id long, path string, uploaded_at timestamp")
    _arrive(spark, landing, "a", [(1, 0, "on time", T0 + dt.timedelta(hours=2)), (2, 0, "late", T0 + dt.timedelta(days=2))])
    jobs.late_line_alert_stream(_stream(spark, landing), files, out, ck)
    _arrive(spark, landing, "b", [(2, 0, "late", T0 + dt.timedelta(days=2)),  # the same line again
                                  (1, 9, "just late", T0 + dt.timedelta(days=2, seconds=1))])
    jobs.late_line_alert_stream(_stream(spark, landing), files, out, ck)
    got = rows(appended_rows(spark, out).select("file_id", "byte_offset", "path", "delay_seconds"))
    assert got == [(1, 9, "/a.txt", 172801), (2, 0, "/b.txt", 172800)]


def test_registered_stream_resumes_with_same_result(spark):
    sf = os.path.join(data_root(), "sf0.001")
    first = rows(queries.streaming_line_count(spark, sf))
    again = rows(queries.streaming_line_count(spark, sf))
    assert first and first == again


TABLES = {
    "streaming_word_count": "text_lines",
    "streaming_line_count": "text_lines",
    "streaming_salary_average": "salary_lines",
    "streaming_count_file_ingest": "count_lines",
    "streaming_late_line_alerts": "text_lines",
}


@pytest.mark.parametrize("name", TABLES)
def test_any_file_order_and_a_restart_give_the_same_result(spark, scratch_dir, monkeypatch, name):
    source, table = os.path.join(data_root(), "sf0.001"), TABLES[name]
    time = "written_at" if table == "count_lines" else "loaded_at"
    target = os.path.join(scratch_dir, f"{table}.parquet")
    spark.read.parquet(os.path.join(source, "input_files.parquet")).write.parquet(
        os.path.join(scratch_dir, "input_files.parquet")
    )
    rows_in = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    # The newest deliveries come first, one file per micro-batch.
    parts = rows_in.repartitionByRange(4, F.desc(time))
    monkeypatch.setattr(queries, "table_stream", lambda *args: table_stream(*args, max_files_per_trigger=1))
    parts.where(F.spark_partition_id() < 2).write.parquet(target)
    getattr(queries, name)(spark, scratch_dir)
    parts.where(F.spark_partition_id() >= 2).write.mode("append").parquet(target)
    got = getattr(queries, name)(spark, scratch_dir)
    assert_same_as_sql(got, getattr(queries, f"{name.upper()}_SQL"), scratch_dir)


def test_windowed_query_drops_lines_that_were_late_when_they_arrived(spark, scratch_dir):
    day = dt.timedelta(days=1)
    files = [(1, T0), (2, T0 + 30 * day), (3, T0 + 60 * day)]
    spark.createDataFrame(files, "file_id long, uploaded_at timestamp").write.parquet(
        os.path.join(scratch_dir, "input_files.parquet")
    )
    lines = [
        (1, 0, "kept", T0),
        (1, 5, "kept", T0 + day),
        (1, 5, "kept", T0 + day),  # delivered twice
        (2, 0, "kept", T0 + 30 * day),
        (3, 0, "kept", T0 + 60 * day),
        (1, 9, "late: file 2 was seen a month before", T0 + 61 * day),
    ]
    spark.createDataFrame(lines, LINE_SCHEMA).repartition(3).write.parquet(os.path.join(scratch_dir, "text_lines.parquet"))
    want = [(T0, 2), (T0 + 30 * day, 1), (T0 + 60 * day, 1)]
    for _ in range(2):  # a second run finds nothing new
        got = queries.windowed_line_count_watermark(spark, scratch_dir)
        assert rows(got.select("window_start", "n_lines")) == want


def test_windowed_query_goes_on_after_a_stop_between_landing_and_reading(spark, scratch_dir):
    day = dt.timedelta(days=1)
    spark.createDataFrame([(1, T0), (2, T0 + 30 * day)], "file_id long, uploaded_at timestamp").write.parquet(
        os.path.join(scratch_dir, "input_files.parquet")
    )
    table = os.path.join(scratch_dir, "text_lines.parquet")
    spark.createDataFrame([(1, 0, "a", T0), (2, 0, "b", T0 + 30 * day)], LINE_SCHEMA).write.parquet(table)
    landing = os.path.join(state_location(spark, "windowed_line_count", scratch_dir), "landing")
    lines = spark.read.parquet(table).select("file_id", "byte_offset", "loaded_at")
    assert len(list(arrivals(lines, "loaded_at", landing, queries.DAYS_PER_ARRIVAL))) == 2
    # Another line of the newest time is delivered after that.
    spark.createDataFrame([(2, 5, "c", T0 + 30 * day)], LINE_SCHEMA).write.mode("append").parquet(table)
    for _ in range(2):
        got = queries.windowed_line_count_watermark(spark, scratch_dir)
        assert rows(got.select("window_start", "n_lines")) == [(T0, 1), (T0 + 30 * day, 2)]


def test_stalled_loads_are_told_once_as_lines_arrive(spark, scratch_dir):
    draw = random.Random(3)
    minute = dt.timedelta(minutes=1)
    files, lines = [], []
    for file_id in range(60):
        uploaded = T0 + draw.randrange(600) * minute
        offset, loaded = 0, uploaded
        for _ in range(draw.randrange(12)):
            text = None if draw.random() < 0.3 else "é" * draw.randrange(9)
            loaded += draw.choice([0, 1, 20, 59, 60, 61, 200]) * minute
            late = draw.choice([0, 0, 0, 300]) * minute
            if draw.random() < 0.9:
                lines.append((file_id, offset, text, loaded + late))
            offset += draw.randrange(1, 9) if text is None else len(text.encode()) + 1
        size = draw.choice([offset, offset, offset + 5, None])
        files.append((file_id, f"/f{file_id % 50}", "text" if file_id % 2 else "records", size, uploaded))
    lines += draw.sample(lines, 20)  # delivered twice
    lines.sort(key=lambda line: line[3])
    schema = "file_id long, path string, kind string, size_bytes long, uploaded_at timestamp"
    spark.createDataFrame(files, schema).write.parquet(os.path.join(scratch_dir, "input_files.parquet"))
    told = []
    for part in (lines[:100], lines[100:110], lines[110:250], lines[250:], []):
        for name, odd in (("text_lines", 1), ("salary_lines", 0)):
            arrived = spark.createDataFrame([line for line in part if line[0] % 2 == odd], LINE_SCHEMA)
            arrived.write.mode("append").parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        alerts = queries.stalled_load_alerts(spark, scratch_dir)
        assert_same_as_sql(alerts, queries.STALLED_LOAD_ALERTS_SQL, scratch_dir)
        told.append(alerts.count())
    assert 0 < told[0] < told[2] <= told[3] == told[4]
