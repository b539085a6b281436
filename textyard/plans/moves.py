"""What a new version of a text file took over from the version before, and where it moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.operators.blocks import common_blocks, numbered_lines
from textyard.plans.history import by_upload, text_versions
from textyard.sources.lines import LINE_KEY, join_files
from textyard.sources.tables import read_table


def moved_line_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of lines that each version of a text file has in common with the version before.

    ``old_line`` and ``new_line`` number the first line of a block in the two
    versions. Lines are compared by a digest of their text, so the text itself
    stays where it is read.
    """
    versions = text_versions(spark, data_dir).select(
        "file_id",
        F.lag("file_id").over(by_upload()).alias("previous_file_id"),
        F.lead("file_id").over(by_upload()).alias("next_file_id"),
    )
    compared = versions.where("previous_file_id IS NOT NULL OR next_file_id IS NOT NULL")
    text_key = F.unhex(F.sha2("line", 256)).alias("text_key")
    delivered = read_table(spark, data_dir, "text_lines", [*LINE_KEY, "line"]).select(*LINE_KEY, text_key)
    lines = numbered_lines(join_files(delivered, compared).distinct()).checkpoint()
    older = lines.where("next_file_id IS NOT NULL").select(
        F.col("next_file_id").alias("file_id"), F.col("number").alias("old_line"), "text_key"
    )
    newer = lines.where("previous_file_id IS NOT NULL").select("file_id", F.col("number").alias("new_line"), "text_key")
    pairs = versions.where("previous_file_id IS NOT NULL").select("file_id", "previous_file_id")
    return common_blocks(older, newer).join(pairs, "file_id").select(
        "file_id", "previous_file_id", "old_line", "new_line", "n_lines"
    )


# Pairs every line with every equal one, and keeps the runs that hold a line unique in both versions.
MOVED_LINE_BLOCKS_SQL = """WITH v AS (
  SELECT file_id, lag(file_id) OVER (PARTITION BY path ORDER BY uploaded_at, file_id) AS previous_file_id
  FROM (SELECT DISTINCT path, file_id, uploaded_at FROM input_files WHERE kind = 'text')
), l AS (
  SELECT file_id, line, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS i
  FROM (SELECT DISTINCT file_id, byte_offset, line FROM text_lines)
), u AS (SELECT *, count(*) OVER (PARTITION BY file_id, line) = 1 AS once FROM l),
same AS (
  SELECT v.file_id, previous_file_id, o.i AS o, n.i AS n, o.once AND n.once AS once
  FROM v JOIN u o ON o.file_id = previous_file_id JOIN u n ON n.file_id = v.file_id AND n.line = o.line
), runs AS (SELECT *, o - row_number() OVER (PARTITION BY file_id, n - o ORDER BY o) AS run FROM same)
SELECT file_id, previous_file_id, min(o) AS old_line, min(n) AS new_line, count(*) AS n_lines
FROM runs GROUP BY file_id, previous_file_id, n - o, run HAVING bool_or(once)"""
