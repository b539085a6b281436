"""Loads of uploaded files that stop before all bytes have arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textyard.sources.lines import join_files

#: A load that brings no line for so long has stopped.
PATIENCE = dt.timedelta(hours=1)
_MICROS = PATIENCE // dt.timedelta(microseconds=1)


def _pauses(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(file_id, moment, has_null)``: moments after which a file got no line for ``PATIENCE``.

    Two lines of the same hour are never that far apart. So the lines of a file
    are first reduced to the first and last moment of each hour.
    """
    loaded = lines.join(files.select("file_id", "uploaded_at"), "file_id").select(
        "file_id", F.greatest("loaded_at", "uploaded_at").alias("moment"), F.col("n_bytes").isNull().alias("has_null")
    )
    moments = loaded.unionByName(files.select("file_id", F.col("uploaded_at").alias("moment"), F.lit(False).alias("has_null")))
    period = F.floor(F.unix_micros("moment") / _MICROS).alias("period")
    periods = moments.groupBy("file_id", period).agg(
        F.min("moment").alias("first"), F.max("moment").alias("moment"), F.max("has_null").alias("has_null")
    )
    following = F.lead("first").over(Window.partitionBy("file_id").orderBy("period"))
    return (
        periods.withColumn("following", following)
        .withColumn("has_null", F.max("has_null").over(Window.partitionBy("file_id")))
        .where(F.col("following").isNull() | (F.col("following") > F.col("moment") + F.lit(PATIENCE)))
        .select("file_id", "moment", "has_null")
    )


def _landmarks(lines: DataFrame, pauses: DataFrame) -> DataFrame:
    """Lines loaded by some pause, summed up as far as every pause finds them loaded together.

    ``order`` is the first pause that finds a line loaded. Neighbouring lines
    that share it are all there or all missing at any pause. So only two kinds
    keep their ``byte_offset``: the first of such lines, and an ``open`` one,
    which could not be decoded and ends at a line that another pause finds first.
    """
    there = join_files(lines, pauses).where("loaded_at <= moment AND (earlier IS NULL OR loaded_at > earlier)")
    place = Window.partitionBy("file_id", "chunk").orderBy("byte_offset")
    to_next = F.when(F.lead("order").over(place) == F.col("order"), F.lead("byte_offset").over(place) - F.col("byte_offset"))
    # A file that is listed with two sizes has each line twice.
    joined = (F.lag("order").over(place) == F.col("order")) & (F.lag("size_bytes").over(place) == F.col("size_bytes"))
    return (
        there.withColumn("covers", F.coalesce(F.col("n_bytes") + 1, to_next))
        .withColumn("joined", F.coalesce(joined, F.lit(False)))
        .withColumn("open", F.col("covers").isNull())
        .withColumn("byte_offset", F.when(F.col("open") | ~F.col("joined"), F.col("byte_offset")))
        .groupBy("file_id", "size_bytes", "chunk", "order", "last", "byte_offset", "open")
        .agg(F.count("*").alias("n_lines"), F.sum("covers").alias("covers"))
    )


def _covered(lines: DataFrame, pauses: DataFrame) -> DataFrame:
    """``(file_id, order, n_lines, covered)``: lines loaded by each pause, and the bytes that they cover.

    A line covers its bytes and its line feed. One that could not be decoded
    covers all up to the next line, which may lie in a later chunk of the file.
    """
    there = _landmarks(lines, pauses).withColumn("order", F.explode(F.sequence("order", "last")))
    following = F.lead("byte_offset").over(Window.partitionBy("file_id", "order", "chunk").orderBy("byte_offset", "open"))
    covers = F.coalesce("covers", following - F.col("byte_offset"))
    chunks = there.withColumn("covers", covers).groupBy("file_id", "order", "size_bytes", "chunk").agg(
        F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum("covers"), F.lit(0)).alias("covers"),
        F.min("byte_offset").alias("first"),
        F.max(F.when(F.col("covers").isNull(), F.col("byte_offset"))).alias("open"),
    )
    next_chunk = F.lead("first").over(Window.partitionBy("file_id", "order").orderBy("chunk"))
    rest = F.greatest(F.coalesce(next_chunk, "size_bytes") - F.col("open"), F.lit(0))
    return (
        chunks.withColumn("covers", F.col("covers") + F.when(F.col("open").isNull(), 0).otherwise(rest))
        .groupBy("file_id", "order")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("covers").alias("covered"))
    )


def stalled_loads(lines: DataFrame, files: DataFrame, until: Column, since: Column | None = None) -> DataFrame:
    """``(file_id, path, alert_at, n_lines, missing_bytes)``: the first stall of each file that has one.

    ``lines(file_id, byte_offset, n_bytes, loaded_at)`` holds each line once,
    with NULL ``n_bytes`` if it could not be decoded; ``files(file_id, path,
    size_bytes, uploaded_at)`` the uploads. A file stalls if ``PATIENCE`` passes
    without a line while bytes are missing. Files of unknown size never stall.

    Only stalls noticed after ``since`` and by ``until`` are told. With
    ``since``, only files with lines or an upload near that time or later are
    looked at.
    """
    files = files.where("size_bytes IS NOT NULL")
    if since is not None:
        recent = since - F.lit(PATIENCE)
        active = lines.where(F.col("loaded_at") > recent).select("file_id").union(
            files.where(F.col("uploaded_at") > recent).select("file_id")
        )
        files = files.join(active.distinct(), "file_id", "left_semi")
    alert_at = F.col("moment") + F.lit(PATIENCE)
    ended = _pauses(lines, files).where(alert_at <= until)
    if since is not None:
        ended = ended.where(alert_at > since)
    # Bytes covered only ever grow, unless a line arrives late behind one that could not be decoded.
    in_file = Window.partitionBy("file_id")
    order = F.row_number().over(in_file.orderBy("moment"))
    pauses = ended.withColumn("order", order).where("order = 1 OR has_null").select(
        "file_id",
        "moment",
        "order",
        F.lag("moment").over(in_file.orderBy("moment")).alias("earlier"),
        F.max("order").over(in_file).alias("last"),
    )
    # A few rows per file, which are needed twice.
    pauses = pauses.join(files.select("file_id", "path", "size_bytes"), "file_id").checkpoint()
    covered = _covered(lines, pauses.drop("path"))
    none = F.lit(0).cast("long")
    stalls = pauses.join(covered, ["file_id", "order"], "left").select(
        "file_id",
        "path",
        alert_at.alias("alert_at"),
        F.coalesce("n_lines", none).alias("n_lines"),
        (F.col("size_bytes") - F.coalesce("covered", none)).alias("missing_bytes"),
    )
    first = F.min_by(F.struct("path", "alert_at", "n_lines", "missing_bytes"), "alert_at").alias("first")
    return stalls.where("missing_bytes > 0").groupBy("file_id").agg(first).select("file_id", "first.*")
