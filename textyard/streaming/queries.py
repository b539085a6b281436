"""Streaming jobs over the input tables, run until caught up.

Each function streams its table from ``data_dir``, processes everything
available in micro-batches, and returns the published result. Progress is
kept in a checkpoint under the cluster's checkpoint folder, keyed by job and
input, so calling a job again resumes where the last run stopped and only
processes rows that arrived since.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.plans.corpus import WORD_COUNT_SQL
from textyard.plans.records import SALARY_RECORDS_CTE
from textyard.plans.runs import READ_COUNT_FILES_SQL
from textyard.sources.lines import LINE_KEY
from textyard.sources.tables import read_table, state_location
from textyard.streaming import jobs
from textyard.streaming.io import appended_rows, arrivals, fold_batches, landing_stream, latest_rows, table_stream

DAYS_PER_ARRIVAL = 28
# Stalls are told by delivery times, however many days a micro-batch holds.
DAYS_PER_LOAD = 365


def _root(spark: SparkSession, job: str, data_dir: str) -> str:
    return state_location(spark, job, data_dir)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies kept current as text lines arrive."""
    out, ck = jobs.paths(_root(spark, "streaming_word_count", data_dir), "counts", "checkpoint")
    jobs.word_count_stream(table_stream(spark, data_dir, "text_lines"), out, ck)
    fold_batches(spark, out, ["word"], jobs.WORD_COUNT_SCHEMA)
    return latest_rows(spark, out, ["word"], jobs.WORD_COUNT_SCHEMA)


def streaming_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines and latest delivery per file, kept current as lines arrive."""
    out, ck = jobs.paths(_root(spark, "streaming_line_count", data_dir), "counts", "checkpoint")
    jobs.line_count_stream(table_stream(spark, data_dir, "text_lines"), out, ck)
    fold_batches(spark, out, ["file_id"], jobs.LINE_COUNT_SCHEMA)
    return latest_rows(spark, out, ["file_id"], jobs.LINE_COUNT_SCHEMA)


def streaming_salary_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean of valid salaries per records file; invalid lines quarantined."""
    partials, quarantine, ck = jobs.paths(
        _root(spark, "streaming_salary_average", data_dir), "partials", "quarantine", "checkpoint"
    )
    jobs.salary_stream(table_stream(spark, data_dir, "salary_lines"), partials, quarantine, ck)
    parts = appended_rows(spark, partials, jobs.SALARY_PARTIAL_SCHEMA)
    merged = parts.groupBy("file_id").agg(F.sum("total").alias("total"), F.sum("n").cast("long").alias("n_valid"))
    return merged.where("n_valid > 0").select("file_id", (F.col("total") / F.col("n_valid")).alias("avg_salary"), "n_valid")


def streaming_count_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the word-count result lines ingested so far."""
    accepted, rejected, ck = jobs.paths(
        _root(spark, "streaming_count_file_ingest", data_dir), "accepted", "rejected", "checkpoint"
    )
    jobs.count_file_stream(table_stream(spark, data_dir, "count_lines"), accepted, rejected, ck)
    return appended_rows(spark, accepted, jobs.COUNT_ROW_SCHEMA)


def windowed_line_count_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly line counts by upload time, lines behind a one-day watermark dropped.

    A table holds the deliveries of a long time, in no order. So its lines are
    handed to the stream by delivery time, ``DAYS_PER_ARRIVAL`` days a
    micro-batch, and a line is late if it was late then.
    """
    landing, out, ck = jobs.paths(
        _root(spark, "windowed_line_count", data_dir), "landing", "windows", "checkpoint"
    )
    files = read_table(spark, data_dir, "input_files", ["file_id", "uploaded_at"])
    lines = read_table(spark, data_dir, "text_lines", [*LINE_KEY, "loaded_at"])
    for _ in arrivals(lines, "loaded_at", landing, DAYS_PER_ARRIVAL):
        stream = landing_stream(spark, os.path.join(landing, "*"), lines.schema)
        jobs.windowed_line_count_stream(stream, files, out, ck)
    fold_batches(spark, out, ["window_start", "window_end"], jobs.WINDOW_COUNT_SCHEMA)
    return latest_rows(spark, out, ["window_start", "window_end"], jobs.WINDOW_COUNT_SCHEMA)


def streaming_late_line_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for lines first delivered more than a day after their file was uploaded."""
    out, ck = jobs.paths(_root(spark, "streaming_late_line_alerts", data_dir), "alerts", "checkpoint")
    files = read_table(spark, data_dir, "input_files", ["file_id", "path", "uploaded_at"])
    jobs.late_line_alert_stream(table_stream(spark, data_dir, "text_lines"), files, out, ck)
    return appended_rows(spark, out, jobs.LATE_LINE_SCHEMA)


def stalled_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for every uploaded file whose load stops for an hour before all its bytes have arrived.

    Lines of text and of records files are handed to the stream by delivery time.
    """
    root = _root(spark, "stalled_load_alerts", data_dir)
    landing, alerts, ck = jobs.paths(root, "landing", "alerts", "checkpoint")
    n_bytes = F.octet_length("line").cast("long").alias("n_bytes")
    text, records = (
        read_table(spark, data_dir, name).select(*LINE_KEY, n_bytes, "loaded_at") for name in ("text_lines", "salary_lines")
    )
    files = read_table(spark, data_dir, "input_files", ["file_id", "path", "size_bytes", "uploaded_at"]).distinct()
    for _ in arrivals(text.unionByName(records), "loaded_at", landing, DAYS_PER_LOAD):
        folders = os.path.join(landing, "*")
        stream = landing_stream(spark, folders, jobs.LOADED_LINE_SCHEMA)
        landed = spark.read.schema(jobs.LOADED_LINE_SCHEMA).parquet(folders)
        jobs.stalled_load_stream(stream, landed, files, root, ck)
    return appended_rows(spark, alerts, jobs.STALLED_LOAD_SCHEMA)


# The final state of each stream equals a batch computation over the whole table.
STREAMING_WORD_COUNT_SQL = WORD_COUNT_SQL

STREAMING_LINE_COUNT_SQL = """SELECT file_id, count(DISTINCT byte_offset) AS n_lines, max(loaded_at) AS last_loaded_at
FROM text_lines GROUP BY file_id"""

STREAMING_SALARY_AVERAGE_SQL = f"""WITH {SALARY_RECORDS_CTE}
SELECT file_id, avg(salary)::DOUBLE AS avg_salary, count(*) AS n_valid FROM records WHERE valid GROUP BY file_id"""

STREAMING_COUNT_FILE_INGEST_SQL = READ_COUNT_FILES_SQL

STREAMING_LATE_LINE_ALERTS_SQL = """WITH first AS (
  SELECT file_id, byte_offset, min(loaded_at) AS loaded_at FROM text_lines GROUP BY file_id, byte_offset
)
SELECT f.file_id, f.byte_offset, i.path, f.loaded_at,
       CAST(floor((epoch_us(f.loaded_at) - epoch_us(i.uploaded_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM first f JOIN input_files i ON f.file_id = i.file_id
WHERE epoch_us(f.loaded_at) - epoch_us(i.uploaded_at) > 86400000000"""

STALLED_LOAD_ALERTS_SQL = """WITH delivered AS (
  SELECT file_id, byte_offset, line, loaded_at FROM text_lines
  UNION ALL SELECT file_id, byte_offset, line, loaded_at FROM salary_lines
), l AS (
  SELECT file_id, byte_offset, any_value(strlen(line)) AS n_bytes, min(loaded_at) AS loaded_at FROM delivered GROUP BY 1, 2
), f AS (SELECT DISTINCT file_id, path, size_bytes, uploaded_at FROM input_files WHERE size_bytes IS NOT NULL),
m AS (
  SELECT file_id, uploaded_at AS moment FROM f
  UNION SELECT l.file_id, loaded_at FROM l JOIN f ON l.file_id = f.file_id WHERE loaded_at > uploaded_at
), p AS (
  SELECT * FROM m WHERE moment + INTERVAL 1 HOUR <= (SELECT max(loaded_at) FROM delivered) AND NOT EXISTS (
    SELECT 1 FROM l WHERE l.file_id = m.file_id AND loaded_at > moment AND loaded_at <= moment + INTERVAL 1 HOUR)
), c AS (
  SELECT p.file_id, moment, byte_offset, n_bytes,
         lead(byte_offset) OVER (PARTITION BY p.file_id, moment ORDER BY byte_offset) AS following
  FROM p LEFT JOIN l ON l.file_id = p.file_id AND loaded_at <= moment
), s AS (
  SELECT c.file_id, path, moment, count(byte_offset) AS n_lines, size_bytes - coalesce(
    sum(coalesce(n_bytes + 1, coalesce(following, size_bytes) - byte_offset)), 0) AS missing_bytes
  FROM c JOIN f ON c.file_id = f.file_id GROUP BY c.file_id, path, moment, size_bytes
)
SELECT file_id, path, moment + INTERVAL 1 HOUR AS alert_at, n_lines, missing_bytes::BIGINT AS missing_bytes
FROM s WHERE missing_bytes > 0 QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY moment) = 1"""
