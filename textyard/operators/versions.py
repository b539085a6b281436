"""Picking current versions: the latest upload of each file path and the
latest successful run writing each output folder.

Both are "latest row per key" selections over small metadata tables. They are
computed with a partial aggregation of ``max(struct(time, id))`` (no sort, no
window), and the resulting id set is joined to the large line tables with a
semi-join whose strategy Spark picks from the id set's measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, time: str, id_col: str) -> DataFrame:
    """``(key, id_col)``: per ``key`` the ``id_col`` with the greatest ``time``, ties to the greater id."""
    latest = F.max(F.struct(F.col(time), F.col(id_col))).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, F.col(f"_latest.{id_col}").alias(id_col))


def current_text_files(input_files: DataFrame) -> DataFrame:
    """``(path, file_id)`` of the current version of every text file path."""
    text_files = input_files.where(F.col("kind") == "text")
    return latest_per_key(text_files, "path", "uploaded_at", "file_id")


def current_wordcount_runs(job_runs: DataFrame, job_name: str = "wordcount") -> DataFrame:
    """``(output_path, run_id)`` of the latest successful ``job_name`` run per output folder."""
    ok = job_runs.where((F.col("job_name") == job_name) & (F.col("status") == "SUCCEEDED"))
    return latest_per_key(ok, "output_path", "submitted_at", "run_id")
