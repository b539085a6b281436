"""Validation of record lines: ``name,salary`` records and ``word<TAB>count`` results.

Each operator splits its input into accepted rows and rejected lines instead
of failing on a bad line, so rejected lines can be written to a quarantine
table next to the clean output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textyard.functions.records import count_line_fields

COUNT_KEY = ["run_id", "part", "line"]


def parse_count_lines(count_lines: DataFrame) -> DataFrame:
    """``(run_id, part, line, valid, word, n)`` for each distinct result line."""
    distinct = count_lines.select(*COUNT_KEY).dropDuplicates(COUNT_KEY)
    return distinct.select(*COUNT_KEY, count_line_fields("line").alias("f")).select(
        *COUNT_KEY, "f.valid", "f.word", "f.n"
    )


def accepted_counts(parsed: DataFrame) -> DataFrame:
    """``(run_id, part, word, n)`` of the accepted result lines."""
    return parsed.where("valid").select("run_id", "part", "word", "n")


def rejected_counts(parsed: DataFrame) -> DataFrame:
    """``(run_id, part, line)`` of the rejected result lines, raw."""
    return parsed.where("NOT valid").select("run_id", "part", "line")


def merge_run_counts(counts: DataFrame) -> DataFrame:
    """``(word, n, runs)``: counts summed over runs and the number of runs listing each word.

    Aggregates per (word, run) first and per word second; both steps combine
    partially inside each task, so a word present in every run is no hotspot.
    """
    per_run = counts.groupBy("word", "run_id").agg(F.sum("n").alias("n"))
    return per_run.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("runs"))
