"""Blocks of lines that two versions of a file have in common, wherever they stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lines of a file that are sorted in one place.
LINES_PER_PART = 1 << 20


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``lines(file_id, chunk, byte_offset, ...)`` with their ``number``: from 1 in each file, by ``byte_offset``.

    Every chunk of a file is numbered on its own and then moved up by the lines before it.
    """
    sizes = lines.groupBy("file_id", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_id", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("file_id", "chunk").orderBy("byte_offset"))
    placed = lines.withColumn("place", place).join(starts, ["file_id", "chunk"])
    return placed.withColumn("number", F.col("start") + F.col("place")).drop("start", "place")


def _landmarks(older: DataFrame, newer: DataFrame) -> DataFrame:
    """``(file_id, old_line, own_shift)``: lines whose text stands once in each version, and how far they moved."""
    none = F.lit(None).cast("long")
    sides = older.select("file_id", "text_key", "old_line", none.alias("new_line")).unionByName(
        newer.select("file_id", "text_key", none.alias("old_line"), "new_line")
    )
    texts = sides.where("text_key IS NOT NULL").groupBy("file_id", "text_key").agg(
        F.count("old_line").alias("n_old"),
        F.count("new_line").alias("n_new"),
        F.max("old_line").alias("old_line"),
        F.max("new_line").alias("new_line"),
    )
    return texts.where("n_old = 1 AND n_new = 1").select(
        "file_id", "old_line", (F.col("new_line") - F.col("old_line")).alias("own_shift")
    )


def _with_nearest_shifts(older: DataFrame) -> DataFrame:
    """``older`` with ``shift``: one row for each way in which the landmarks next to a line have moved.

    A line is a landmark itself, or takes the shifts of the nearest one before
    and after it. These are sought in its part of the file first, and then
    among the outermost landmarks of the other parts.
    """
    landmark = F.when(F.col("own_shift").isNotNull(), F.struct("old_line", "own_shift"))
    up = Window.partitionBy("file_id", "part").orderBy("old_line").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("file_id", "part").orderBy(F.desc("old_line")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = older.groupBy("file_id", "part").agg(F.min(landmark).alias("first"), F.max(landmark).alias("last"))
    around = parts.select(
        "file_id",
        "part",
        F.max("last").over(earlier)["own_shift"].alias("shift_of_earlier_part"),
        F.min("first").over(later)["own_shift"].alias("shift_of_later_part"),
    )
    before = F.coalesce(F.last("own_shift", ignorenulls=True).over(up), "shift_of_earlier_part")
    after = F.coalesce(F.last("own_shift", ignorenulls=True).over(down), "shift_of_later_part")
    near = older.join(around, ["file_id", "part"]).withColumn("shifts", F.array(before, after))
    return near.select(*older.columns, F.explode(F.array_distinct(F.array_compact("shifts"))).alias("shift"))


def common_blocks(older: DataFrame, newer: DataFrame, lines_per_part: int = LINES_PER_PART) -> DataFrame:
    """``(file_id, old_line, new_line, n_lines)``: the longest runs of lines that stand in both versions.

    ``older(file_id, old_line, text_key)`` and ``newer(file_id, new_line, text_key)``
    hold the numbered lines of the two versions compared under ``file_id``; a
    NULL ``text_key`` equals nothing. A block must hold a landmark, a line whose
    text occurs once in each version, so that blank and other repeated lines
    alone make no block.

    Whatever block covers a line reaches the landmark next to it, on one side or
    the other. So each line is compared with two places of the newer version at
    most, and repeated lines are never paired with each other.
    """
    part = F.floor(F.col("old_line") / lines_per_part).alias("part")
    known = older.join(_landmarks(older, newer), ["file_id", "old_line"], "left").select("*", part)
    tried = _with_nearest_shifts(known).withColumn("new_line", F.col("old_line") + F.col("shift"))
    same = tried.join(newer, ["file_id", "new_line", "text_key"])
    # Within a run, the line and its place in the order grow alike.
    place = F.row_number().over(Window.partitionBy("file_id", "shift", "part").orderBy("old_line"))
    runs = same.withColumn("run", F.col("old_line") - place).groupBy("file_id", "shift", "part", "run").agg(
        F.min("old_line").alias("first"),
        F.max("old_line").alias("last"),
        F.max(F.col("own_shift").isNotNull()).alias("has_landmark"),
    )
    # A block may go on in the next part.
    in_order = Window.partitionBy("file_id", "shift").orderBy("first")
    begins = F.coalesce(F.lag("last").over(in_order) < F.col("first") - 1, F.lit(True)).cast("int")
    blocks = runs.withColumn("begins", begins).withColumn("block", F.sum("begins").over(in_order))
    return (
        blocks.groupBy("file_id", "shift", "block")
        .agg(F.min("first").alias("old_line"), F.max("last").alias("last"), F.max("has_landmark").alias("has_landmark"))
        .where("has_landmark")
        .select(
            "file_id",
            "old_line",
            (F.col("old_line") + F.col("shift")).alias("new_line"),
            (F.col("last") - F.col("old_line") + 1).alias("n_lines"),
        )
    )
