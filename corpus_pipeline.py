"""Corpus preparation: the documents table in, a training mixture out.

Every stage is a function of ``(spark, docs, data_dir)``. Its result is written
as Parquet and read back as the next stage's documents, so a stopped run loses
one stage at most and no plan grows with the number of stages. All stages but
the last return the columns they were given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.llm.contamination import find_passages, without_passages
from textyard.llm.language import UNDETERMINED, identify, learn
from textyard.llm.lines import drop_shared_lines
from textyard.llm.mixing import mix_sources, repeat_documents
from textyard.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, one_per_group
from textyard.sources.tables import checkpoint_root, read_table


#: Texts that go to Python at once; long ones may come together, and the workers of an executor share its memory.
BATCH_TEXTS = 1_000


def _bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``BATCH_TEXTS`` rows; the setting acts when a stage is written."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, str(min(BATCH_TEXTS, int(spark.conf.get(name)))))


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns as one, so that none can clash with those that an operator adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame, **replaced: Column) -> DataFrame:
    """The columns of ``docs`` out of :func:`_packed`, some of them ``replaced``."""
    own = {c: F.col(c) if c in ("doc_id", "text") else F.col("others")[c] for c in docs.columns}
    return packed.select(*[replaced.get(c, column).alias(c) for c, column in own.items()])


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told; ``lang`` becomes the predicted one.

    NULL, empty and letterless texts go, and so does every text if no document has a ``lang`` to learn from.
    """
    _bound_batches(spark)
    told = identify(_packed(docs), learn(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return _unpacked(told, docs, lang=F.col("lang_pred"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share, and documents that lose lines and have only white space left.

    ``n_chars`` follows the text. NULL and empty texts stay as they are.
    """
    _bound_batches(spark)
    left = drop_shared_lines(_packed(docs)).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return _unpacked(left, docs, n_chars=n_chars)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; texts without words are one group."""
    _bound_batches(spark)
    return one_per_group(docs, SHINGLE_WORDS, MAX_DISTANCE)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark of five words or more; NULL and empty texts hold none."""
    _bound_batches(spark)
    return without_passages(docs, find_passages(docs, read_table(spark, data_dir, "benchmark")))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target weights.

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``copy``, in place of columns of those names.
    """
    return repeat_documents(mix_sources(docs))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; stage results are kept under the checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = os.path.join(checkpoint_root(spark), "corpus_pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
