"""Jobs over folders of plain files: text in, saved results in."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.operators import counts, ranking
from textyard.operators.means import merge_means
from textyard.sources.files import read_counts, read_lines, write_kv
from textyard.sources.tables import checkpoint_root, table_path


def text_folder_word_count(spark: SparkSession, text: str, out: str) -> None:
    """Count the lower-cased words of a text file or folder into a new folder of ``word<TAB>count`` lines."""
    write_kv(counts.word_count(read_lines(spark, text)), out, "word", "n")


def top_saved_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of a saved word count, ties by word: ``(rank, word, n)``."""
    top = ranking.top_k(read_counts(spark, folder)[0], k, [F.desc("n"), F.asc("word")])
    return top.select(F.col("rank").cast("int").alias("rank"), "word", "n")


def merge_saved_partials(spark: SparkSession, *folders: str) -> DataFrame:
    """Mean word length per initial from tables of partials that earlier runs saved."""
    return merge_means(spark.read.parquet(*folders), ["initial"], out="avg_length")


def load_text(spark: SparkSession, text: str) -> str:
    """Store a text file or folder as a lines table, and return the data folder that holds it.

    Every line gets a key of its own, so that the corpus jobs can read it like
    delivered lines. Line order within a file is not kept.
    """
    data_dir = os.path.join(checkpoint_root(spark), "textyard", "text", uuid.uuid4().hex)
    lines = read_lines(spark, text).select(
        F.lit(0).cast("long").alias("file_id"),
        F.monotonically_increasing_id().alias("byte_offset"),
        "line",
        F.current_timestamp().alias("loaded_at"),
    )
    lines.write.parquet(table_path(data_dir, "text_lines"))
    return data_dir
