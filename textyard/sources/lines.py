"""Line records from the delivered-lines table and from document texts.

The loader delivers some lines more than once; a line is identified by
``(file_id, byte_offset)``. Every job counts each line once, so the first step
of a job is a de-duplication on that key. It hashes on a unique key, so even a
file that holds a large share of all lines spreads evenly over the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textyard.functions import patterns as P

LINE_KEY = ["file_id", "byte_offset"]


def distinct_lines(text_lines: DataFrame, *measures: Column, keep_null: bool = False) -> DataFrame:
    """One row per ``(file_id, byte_offset)``.

    Copies of a delivered line are exact copies, so de-duplicating on all
    kept columns gives one row per key. Those columns are grouping keys of a
    hash aggregation (combined inside each task before the shuffle), which
    avoids sorting the text as a ``first(line)`` aggregate would.

    Without ``measures`` the rows keep the key and ``line``. With ``measures``
    (named Column expressions over the line), each line is first reduced to
    the key plus those values, so the shuffle moves a few numbers per line
    instead of its text. NULL lines are dropped unless ``keep_null``.
    """
    df = text_lines if keep_null else text_lines.where(F.col("line").isNotNull())
    cols = [*LINE_KEY, *measures] if measures else [*LINE_KEY, "line"]
    return df.select(*cols).distinct()


# Bytes of a file whose lines are joined in one place.
CHUNK_BYTES = 32 << 20


def join_files(text_lines: DataFrame, files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Lines with the columns of their file in ``files``, and the ``chunk`` of the file they lie in.

    A file can hold a large share of all lines. The join is therefore on the
    file and its chunk of ``chunk_bytes``, with the file's row repeated for
    each chunk that has lines. Keep ``chunk`` among the keys of a following
    aggregation to reuse the join's partitioning.
    """
    chunk = F.floor(F.col("byte_offset") / F.lit(chunk_bytes)).alias("chunk")
    chunks = text_lines.select("file_id", chunk).distinct().join(files, "file_id")
    return text_lines.select("*", chunk).join(chunks, ["file_id", "chunk"])


def earliest_deliveries(text_lines: DataFrame) -> DataFrame:
    """One row per ``(file_id, byte_offset)`` at its earliest delivery time, NULL lines kept."""
    return text_lines.groupBy(*LINE_KEY, "line").agg(F.min("loaded_at").alias("loaded_at"))


def to_lines(df: DataFrame, col: str = "text", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Split the text in ``col`` into lines as a text-file reader would.

    Lines end at CR LF, a lone CR or a lone LF; a terminator at the very end
    adds no line, blank lines in between are lines, and NULL or empty text
    gives none. Returns the ``keep`` columns (default: every other column)
    plus ``line_no`` (1-based) and ``line``.
    """
    keep = tuple(c for c in df.columns if c != col) if keep is None else keep
    body = F.regexp_replace(F.col(col), P.FINAL_EOL, "")
    return (
        df.where(F.col(col).isNotNull() & (F.length(col) > 0))
        .select(*keep, F.posexplode(F.split(body, P.EOL, -1)).alias("pos", "line"))
        .select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )


def document_lines(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns plus ``line_no`` and ``line`` for every line of every document (see ``to_lines``)."""
    return to_lines(documents, text, keep)
