"""Stream sources and exactly-once sinks for the streaming jobs.

Sources are Parquet landing folders read with Structured Streaming's file
source; files are picked up as they appear and the checkpoint records which
files each micro-batch took.

Sinks are written from ``foreachBatch``: every micro-batch writes its rows
to ``<table>/batch_id=<n>`` in overwrite mode. A batch that is re-run after a
failure (same id, same input, as recorded in the checkpoint) replaces its own
earlier attempt, so a table never holds a batch twice and restarts neither
lose nor double rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from textyard.sources.tables import read_or_empty

BATCH_COL = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (those matching ``file_pattern``), oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(folder)


def arrivals(table: DataFrame, time: str, landing: str, days: int) -> Iterator[str]:
    """Write the rows of ``table`` into new folders under ``landing`` in the order of ``time``.

    Yields after each folder of up to ``days`` days, so that the caller can
    process it as one arrival. A later call goes on after the newest row that
    has landed. It first yields ``landing`` as it is, as the run before may have
    stopped between landing a folder and processing it.
    """
    spark = table.sparkSession
    at = F.unix_micros(time)
    there = read_or_empty(spark, os.path.join(landing, "*"), table.schema)
    landed = there.agg(F.max(at)).first()[0]
    waiting = table
    if landed is not None:
        yield landing
        newest = F.timestamp_micros(F.lit(landed))
        # Rows of the newest time may be delivered after others of that time have landed.
        waiting = table.where(F.col(time) == newest).exceptAll(there.where(F.col(time) == newest))
        waiting = waiting.unionByName(table.where(F.col(time) > newest))
    first, last = waiting.agg(F.min(at), F.max(at)).first()
    width = days * 86_400_000_000
    while first is not None and first <= last:
        end = first - first % width + width
        period = (F.col(time) >= F.timestamp_micros(F.lit(first))) & (F.col(time) < F.timestamp_micros(F.lit(end)))
        folder = os.path.join(landing, f"{first}-{uuid.uuid4().hex}")
        waiting.where(period).write.parquet(folder)
        yield folder
        first = end


# Files taken per micro-batch when a table folder holds many part files.
MAX_FILES_PER_TRIGGER = 1000


def table_stream(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream table ``table`` of ``data_dir``: a ``<table>.parquet`` file, or a folder of part files.

    The path is given as a glob so that a single file and a folder are both
    accepted by the file source.
    """
    path = os.path.join(data_dir, f"{table}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(path + "*")


def batch_writer(tables: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each derived DataFrame to ``<path>/batch_id=<n>``.

    ``tables`` maps an output folder to a function of the micro-batch. The
    micro-batch is cached while several outputs are derived from it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        many = len(tables) > 1
        if many:
            batch = batch.persist()
        try:
            for path, derive in tables.items():
                derive(batch).write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COL}={batch_id}"))
        finally:
            if many:
                batch.unpersist()

    return write


def run_available(
    df: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    The checkpoint makes the run resumable: a later call with the same
    checkpoint continues with the input that arrived since.

    A new query keeps its state in ``state_partitions`` partitions (default:
    the cluster's default parallelism) for the life of its checkpoint; the
    session's shuffle and state store settings are changed only while the query
    starts and are restored afterwards. A resumed query keeps the count recorded in its
    checkpoint.
    """
    conf = df.sparkSession.conf
    parts = state_partitions or df.sparkSession.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(int(parts)), STATE_STORE: ROCKSDB}
    before = {key: conf.get(key) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        query = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        # The query has its own copy. What a sink computes on the side keeps the session's partitions, which follow the data.
        for key, value in before.items():
            conf.set(key, value)
    query.awaitTermination()
    return query


def _read_batches(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    if schema is None:
        return spark.read.parquet(path)
    # Before the first micro-batch has written, the table is empty.
    return read_or_empty(spark, path, StructType(list(schema.fields)).add(BATCH_COL, IntegerType()))


def appended_rows(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All rows of an append-style batch table, without the batch column."""
    return _read_batches(spark, path, schema).drop(BATCH_COL)


# Micro-batches after which a change log is folded into a base table.
BATCHES_PER_BASE = 50
_BASES = "batch_id int, folder string"


def _change_log(spark: SparkSession, path: str, schema: StructType | None) -> tuple[DataFrame, int]:
    """The newest base with the batches written since, and the last batch in that base (-1 without one)."""
    batches = _read_batches(spark, path, schema)
    bases = read_or_empty(spark, f"{path}-bases", _BASES)
    newest = bases.agg(F.max(F.struct(BATCH_COL, "folder")).alias("b")).select("b.*").first()
    if newest.folder is None:
        return batches, -1
    base = spark.read.schema(batches.schema).parquet(newest.folder)
    return base.unionByName(batches.where(F.col(BATCH_COL) > newest.batch_id)), newest.batch_id


def latest_rows(spark: SparkSession, path: str, key: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Current state of a change-log table: per ``key``, the row from the latest batch."""
    return _latest(_change_log(spark, path, schema)[0], key).drop(BATCH_COL)


def _latest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in key and c != BATCH_COL]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_row")
    return rows.groupBy(*key).agg(latest, F.max(BATCH_COL).alias(BATCH_COL)).select(
        *key, *[F.col(f"_row.{c}").alias(c) for c in values], BATCH_COL
    )


def fold_batches(
    spark: SparkSession, path: str, key: Sequence[str], schema: StructType | None = None, every: int = BATCHES_PER_BASE
) -> None:
    """Write the current state of a change log as its base, if ``every`` batches came since the last one.

    Call it between runs of the stream, when all batches are complete. Readers
    then skip the folded batches. A base counts once it is listed, which is
    done last.
    """
    rows, folded = _change_log(spark, path, schema)
    newest = rows.agg(F.max(BATCH_COL)).first()[0]
    if newest is None or newest - folded < every:
        return
    folder = f"{path}-base-{uuid.uuid4().hex}"
    _latest(rows, key).write.parquet(folder)
    spark.createDataFrame([(newest, folder)], _BASES).coalesce(1).write.mode("append").parquet(f"{path}-bases")
