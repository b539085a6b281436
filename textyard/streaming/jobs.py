"""Streaming versions of the counting and ingest jobs.

Each job takes a streaming DataFrame of delivered rows (in arrival order),
de-duplicates re-delivered rows, and keeps its result current in micro-batches.

De-duplication remembers the key of every row seen, so results do not depend on
the order in which files are read or on how late a copy comes. That state grows
by one key per row; it is kept in RocksDB, on the executors' disks.

Results are published through change-log tables (see ``textyard.streaming.io``):
aggregations run in update mode and each micro-batch writes the rows it
changed; the current result is the latest row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from textyard.functions.records import count_line_fields, salary_fields
from textyard.operators import counts
from textyard.operators.loads import stalled_loads
from textyard.streaming.io import BATCH_COL, batch_writer, run_available
from textyard.sources.lines import LINE_KEY
from textyard.sources.tables import read_or_empty

WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])
LINE_COUNT_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("n_lines", LongType()), StructField("last_loaded_at", TimestampType())]
)
SALARY_PARTIAL_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("total", DoubleType()), StructField("n", LongType())]
)
WINDOW_COUNT_SCHEMA = StructType(
    [StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
     StructField("n_lines", LongType())]
)
COUNT_ROW_SCHEMA = StructType(
    [StructField("run_id", LongType()), StructField("part", StringType()), StructField("word", StringType()),
     StructField("n", LongType())]
)


def first_deliveries(stream: DataFrame, keys=LINE_KEY) -> DataFrame:
    """Drop re-delivered rows: each key passes once, whatever the order and time of its copies."""
    return stream.dropDuplicates(list(keys))


# Parts over which the lines of one file are spread when a stream is joined with file metadata.
FILE_PARTS = 16


def with_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Streamed lines with the columns of their file in the static table ``files``.

    A file can hold a large share of all lines, and a stream's joins are not
    split while they run. So lines are joined by file and part, and the short
    rows of ``files`` are repeated for each part.
    """
    part = F.pmod(F.xxhash64("byte_offset"), F.lit(FILE_PARTS)).cast("int").alias("part")
    parts = files.select("*", F.explode(F.sequence(F.lit(0), F.lit(FILE_PARTS - 1))).alias("part"))
    return lines.select("*", part).join(parts, ["file_id", "part"]).drop("part")


def word_count_stream(lines: DataFrame, out: str, checkpoint: str):
    """Keep lower-cased raw whitespace token counts current; publish changed words per batch."""
    fresh = first_deliveries(lines).where(F.col("line").isNotNull())
    running = counts.word_count(fresh)
    return run_available(running, checkpoint, batch_writer({out: lambda b: b}))


def line_count_stream(lines: DataFrame, out: str, checkpoint: str):
    """Keep per-file distinct line counts and latest delivery time current."""
    fresh = first_deliveries(lines)
    running = fresh.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("loaded_at").alias("last_loaded_at")
    )
    return run_available(running, checkpoint, batch_writer({out: lambda b: b}))


def salary_stream(records: DataFrame, partials: str, quarantine: str, checkpoint: str):
    """Validate record lines as they arrive.

    Each micro-batch writes per-file ``(total, n)`` partials of its valid
    salaries and its invalid lines (with their position) to a quarantine
    table. Merging the partials gives the running mean of every file.
    """
    fresh = first_deliveries(records).select(
        *LINE_KEY, "line", salary_fields("line").alias("f")
    )

    def valid_partials(b: DataFrame) -> DataFrame:
        return (
            b.where("f.valid")
            .groupBy("file_id")
            .agg(F.sum("f.salary").alias("total"), F.count(F.lit(1)).alias("n"))
        )

    def invalid_lines(b: DataFrame) -> DataFrame:
        return b.where("NOT f.valid").select(*LINE_KEY, "line")

    sink = batch_writer({partials: valid_partials, quarantine: invalid_lines})
    return run_available(fresh, checkpoint, sink, output_mode="append")


def count_file_stream(count_lines: DataFrame, accepted: str, rejected: str, checkpoint: str):
    """Parse word-count result lines as they are written; append accepted rows and quarantine the rest."""
    keys = ["run_id", "part", "line"]
    fresh = first_deliveries(count_lines, keys=keys).select(
        *keys, count_line_fields("line").alias("f")
    )

    def ok(b: DataFrame) -> DataFrame:
        return b.where("f.valid").select("run_id", "part", "f.word", "f.n")

    def bad(b: DataFrame) -> DataFrame:
        return b.where("NOT f.valid").select(*keys)

    return run_available(fresh, checkpoint, batch_writer({accepted: ok, rejected: bad}), output_mode="append")


def windowed_line_count_stream(
    lines: DataFrame,
    files: DataFrame,
    out: str,
    checkpoint: str,
    window: str = "1 hour",
    watermark: str = "1 day",
):
    """Hourly line counts by file upload time, dropping lines behind a one-day watermark.

    Lines are joined with their file's upload time (a stream-static join with
    the upload metadata). The event time is that upload time: once the stream
    has seen uploads more than ``watermark`` newer, a line of an older upload
    hour arrives too late, is dropped, and that hour's state is released.
    Counts are published in update mode.
    """
    uploads = files.select("file_id", "uploaded_at")
    timed = with_file(lines.select(*LINE_KEY), uploads)
    running = (
        timed.withWatermark("uploaded_at", watermark)
        .dropDuplicatesWithinWatermark(LINE_KEY)
        .groupBy(F.window("uploaded_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_lines")
    )
    return run_available(running, checkpoint, batch_writer({out: lambda b: b}))


LATE_LINE_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("byte_offset", LongType()), StructField("path", StringType()),
     StructField("loaded_at", TimestampType()), StructField("delay_seconds", LongType())]
)


def late_line_alert_stream(
    lines: DataFrame, files: DataFrame, out: str, checkpoint: str, late_after_seconds: int = 86_400
):
    """Append an alert for every line first delivered more than ``late_after_seconds`` after its file's upload.

    Re-delivered lines are dropped first, then each line is joined with its
    file's upload time and path (a stream-static join with the upload
    metadata); the job keeps no other state.
    """
    uploads = files.select("file_id", "path", "uploaded_at")
    fresh = first_deliveries(lines).select(*LINE_KEY, "loaded_at")
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("uploaded_at")
    alerts = (
        with_file(fresh, uploads)
        .where(delay_micros > F.lit(late_after_seconds * 1_000_000))
        .select(*LINE_KEY, "path", "loaded_at", F.floor(delay_micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"))
    )
    return run_available(alerts, checkpoint, batch_writer({out: lambda b: b}), output_mode="append")


STALLED_LOAD_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("path", StringType()), StructField("alert_at", TimestampType()),
     StructField("n_lines", LongType()), StructField("missing_bytes", LongType())]
)
LOADED_LINE_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("byte_offset", LongType()), StructField("n_bytes", LongType()),
     StructField("loaded_at", TimestampType())]
)
_CLOCK = "micros long"


def stalled_load_stream(lines: DataFrame, landed: DataFrame, files: DataFrame, root: str, checkpoint: str):
    """Append one alert for every file whose load stops before all its bytes have arrived.

    ``landed`` reads what the stream ``lines`` has been given so far, copies of
    lines included; its newest delivery is the time up to which stalls are told.
    Under ``root``, every micro-batch writes its new lines, its alerts and that
    time. It only reads what earlier batches wrote, so a batch that runs again
    writes the same.
    """
    spark = landed.sparkSession
    kept, alerts, clocks = paths(root, "lines", "alerts", "clocks")

    def write(batch: DataFrame, batch_id: int) -> None:
        def earlier(path: str, schema: StructType | str) -> DataFrame:
            return read_or_empty(spark, path, schema).where(F.col(BATCH_COL) < batch_id)

        def put(rows: DataFrame, path: str) -> None:
            rows.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COL}={batch_id}"))

        put(batch, kept)
        so_far = read_or_empty(spark, kept, _with_batch(LOADED_LINE_SCHEMA)).where(F.col(BATCH_COL) <= batch_id)
        before = earlier(clocks, f"{_CLOCK}, {BATCH_COL} int").agg(F.max("micros")).first()[0]
        since = None if before is None else F.timestamp_micros(F.lit(before))
        newer = landed if since is None else landed.where(F.col("loaded_at") > since)
        newest = newer.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        clock = before if newest is None else newest
        until = F.timestamp_micros(F.lit(clock))
        told = earlier(alerts, _with_batch(STALLED_LOAD_SCHEMA)).select("file_id")
        put(stalled_loads(so_far.drop(BATCH_COL), files, until, since).join(told, "file_id", "left_anti"), alerts)
        put(spark.createDataFrame([(clock,)], _CLOCK).coalesce(1), clocks)

    return run_available(first_deliveries(lines), checkpoint, write, output_mode="append")


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BATCH_COL, IntegerType())])


def paths(root: str, *names: str) -> list[str]:
    """Output folders of one job under ``root``."""
    return [os.path.join(root, n) for n in names]
