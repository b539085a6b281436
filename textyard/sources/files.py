"""Text files in and out: line scans and ``key<TAB>value`` result files.

Result files are plain text with one ``key<TAB>value`` line per row, no
quoting and no header. The CSV reader and writer are deliberately not used:
keys may start with a quote, be empty or hold tabs, and CSV handling would
alter them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.functions.records import count_line_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a text file or folder as ``(line)`` records.

    LF, CR LF and CR end a line, a final terminator adds no line, and files
    whose names start with ``_`` or ``.`` are skipped.
    """
    return spark.read.text(path).toDF("line")


def _as_text(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def kv_lines(df: DataFrame, key: str | Column, value: str | Column | None) -> DataFrame:
    """``(value)`` text rows ``key<TAB>value``; a NULL value leaves an empty field."""
    v = F.coalesce(_as_text(value), F.lit("")) if value is not None else F.lit("")
    return df.select(F.concat(F.coalesce(_as_text(key), F.lit("")), F.lit("\t"), v).alias("value"))


def write_kv(
    df: DataFrame,
    path: str,
    key: str | Column,
    value: str | Column | None,
    mode: str = "errorifexists",
    single_file: bool = False,
    order_by: list[Column] | None = None,
) -> None:
    """Write ``key<TAB>value`` lines to a new folder ``path``.

    With the default mode the write fails before any file is created when the
    folder already exists. ``order_by`` sorts the rows; with ``single_file``
    they are written in that order to one part file (meant for small results
    such as histograms).
    """
    out = df
    if order_by is not None:
        out = out.orderBy(*order_by)
    lines = kv_lines(out, key, value)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def read_counts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``word<TAB>count`` files back as ``(word, n)``; returns (accepted, rejected).

    The word is everything before the last tab, so keys holding tabs survive a
    round trip. Rejected lines are returned raw in ``(line)``.
    """
    parsed = read_lines(spark, path).select("line", count_line_fields("line").alias("f"))
    accepted = parsed.where("f.valid").select("f.word", "f.n")
    rejected = parsed.where("NOT f.valid").select("line")
    return accepted, rejected
