"""The current corpus as a stored table, brought up to date file by file.

``<table>/lines`` holds lines by hash bucket of their path and by refresh;
``<table>/log`` says which refresh of a bucket counts and is written last. A
refresh writes only buckets in which a path has a newer version or more lines.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.operators.versions import current_text_files
from textyard.sources.lines import LINE_KEY, join_files
from textyard.sources.tables import read_or_empty, read_table

BUCKETS = 256
_LOG = "bucket int, version string, refresh int"
_LINES = "path string, file_id long, byte_offset long, line string, n_lines long, version string, bucket int"


def _stored(spark: SparkSession, table: str) -> DataFrame:
    log = read_or_empty(spark, os.path.join(table, "log"), _LOG)
    valid = log.groupBy("bucket").agg(F.max_by("version", "refresh").alias("version"))
    # One short row per bucket.
    return read_or_empty(spark, os.path.join(table, "lines"), _LINES).join(F.broadcast(valid), ["bucket", "version"], "left_semi")


def read_current_corpus(spark: SparkSession, table: str) -> DataFrame:
    """``(path, file_id, byte_offset, line)`` of the stored table."""
    return _stored(spark, table).where("n_lines IS NULL").select("path", *LINE_KEY, "line")


def refresh_current_corpus(spark: SparkSession, data_dir: str, table: str, buckets: int = BUCKETS) -> list[int]:
    """Replace what changed in the stored table; returns the buckets written.

    ``buckets`` must stay the same for the life of a table. Every current file
    has one more row with its number of lines, by which changes are noticed.
    """
    lines = read_table(spark, data_dir, "text_lines", [*LINE_KEY, "line"])
    bucket = F.pmod(F.xxhash64("path"), F.lit(buckets)).cast("int")
    files = current_text_files(read_table(spark, data_dir, "input_files")).withColumn("bucket", bucket)
    sizes = lines.select(*LINE_KEY).distinct().groupBy("file_id").agg(F.count("*").alias("n_lines"))
    now = files.join(sizes, "file_id", "left").withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("long"))
    known = _stored(spark, table).where("n_lines IS NOT NULL").select("path", "file_id", "n_lines")
    changed = now.join(known, ["path", "file_id", "n_lines"], "left_anti").select("bucket").distinct()
    written = sorted(r.bucket for r in changed.collect())
    if not written:
        return []
    columns = ["path", *LINE_KEY, "line", "n_lines", "bucket"]
    none = {c: F.lit(None).cast(t) for c, t in (("byte_offset", "long"), ("line", "string"), ("n_lines", "long"))}
    text = join_files(lines, files.where(F.col("bucket").isin(written))).distinct().withColumn("n_lines", none["n_lines"])
    heads = now.where(F.col("bucket").isin(written)).withColumns({c: none[c] for c in ("byte_offset", "line")})
    version = uuid.uuid4().hex
    both = text.select(*columns).unionByName(heads.select(*columns)).withColumn("version", F.lit(version))
    both.write.mode("append").partitionBy("version", "bucket").parquet(os.path.join(table, "lines"))
    last = read_or_empty(spark, os.path.join(table, "log"), _LOG).agg(F.max("refresh")).first()[0] or 0
    entries = spark.createDataFrame([(b, version, last + 1) for b in written], _LOG)
    entries.coalesce(1).write.mode("append").parquet(os.path.join(table, "log"))
    return written
