"""Reading the input tables and the session settings jobs rely on."""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textyard import __version__


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet table; ``columns`` prunes the scan to what a job needs."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Parquet rows at ``path``; none before the first write has made the folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` or else from the default streaming
    checkpoint root ``spark.sql.streaming.checkpointLocation``. Jobs that keep
    state between runs need a location that every executor and every later
    session finds again, so neither a machine-local folder nor the folder that
    Spark makes anew for each context will do.
    """
    for root in (
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
        spark.conf.get("spark.sql.streaming.checkpointLocation", None),
    ):
        if root:
            return root
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def state_location(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder under the checkpoint root for ``job`` over ``inputs``.

    The same job over the same inputs maps to the same folder, so a stopped
    stream or incremental merge resumes where it left off. The package version
    is part of the path, so a release whose state layout differs starts afresh
    instead of resuming an incompatible checkpoint.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "textyard", __version__, job, digest)
