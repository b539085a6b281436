"""Disk use of the uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.sources.tables import read_table


def folder_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes, blocks and bytes with all replicas of every folder, subfolders included.

    Only the latest version of a path takes up space. Files of unknown size are
    counted, but add nothing to the sizes. Each file adds to the folders above
    it inside the tasks, so the root folder costs a row per task.
    """
    columns = ["path", "file_id", "uploaded_at", "size_bytes", "block_size", "replication"]
    files = read_table(spark, data_dir, "input_files", columns)
    latest = files.groupBy("path").agg(F.max(F.struct("uploaded_at", "file_id", *columns[3:])).alias("f")).select("path", "f.*")
    parts = F.split("path", "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    folders = F.array_distinct(F.transform(above, lambda folder: F.when(folder == "", "/").otherwise(folder)))
    blocks = F.when(F.col("block_size") >= 1, F.ceil(F.col("size_bytes").cast("decimal(19,0)") / F.col("block_size")))
    per_file = latest.where(F.contains("path", F.lit("/"))).select(
        F.explode(folders).alias("folder"),
        F.col("size_bytes").isNull().cast("long").alias("unknown"),
        "size_bytes",
        blocks.cast("long").alias("blocks"),
        (F.col("size_bytes") * F.col("replication")).alias("disk"),
    )

    def total(column: str, name: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(name)

    return per_file.groupBy("folder").agg(
        F.count("*").alias("n_files"),
        total("unknown", "n_unknown"),
        total("size_bytes", "size_bytes"),
        total("blocks", "n_blocks"),
        total("disk", "disk_bytes"),
    )


FOLDER_DISK_USAGE_SQL = """WITH latest AS (
  SELECT * FROM input_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) = 1
),
above AS (
  SELECT DISTINCT file_id, size_bytes, block_size, replication,
         CASE WHEN i = 1 THEN '/' ELSE left(path, i - 1) END AS folder
  FROM latest, range(1, length(path) + 1) p(i) WHERE substr(path, i, 1) = '/'
)
SELECT folder, count(*) AS n_files, count(*) - count(size_bytes) AS n_unknown,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       coalesce(sum(CASE WHEN block_size >= 1 THEN (size_bytes + block_size - 1) // block_size END), 0)::BIGINT AS n_blocks,
       coalesce(sum(size_bytes * replication), 0)::BIGINT AS disk_bytes
FROM above GROUP BY folder"""
