"""Physical plans: pruned scans, partial aggregation, no Python evaluation, bounded broadcasts."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from textyard.plans import arrivals, corpus, documents, files, records, runs, vocabulary
from textyard.sources.lines import join_files


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def many_parts(spark):
    """The sf0.001 line table rewritten as many part files, as a large input is stored."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = spark.read.parquet(os.path.join(data_root(), "sf0.001", "text_lines.parquet"))
    src.repartition(spark.sparkContext.defaultParallelism * 2).write.parquet(os.path.join(out, "text_lines.parquet"))
    return out


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [
    corpus.word_count, corpus.character_frequency, corpus.letter_frequency, corpus.distinct_word_count,
    corpus.average_word_length_by_initial, corpus.longest_lines, corpus.top_words_alpha,
    files.top_words_per_file, files.file_text_profile, records.average_salary_by_file,
    runs.merged_word_totals, arrivals.late_line_report, documents.word_count_by_lang,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf, job):
    text = plan(job(spark, sf))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


def test_scan_reads_only_needed_columns(spark, sf):
    text = plan(corpus.word_count(spark, sf))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<file_id:bigint,byte_offset:bigint,line:string>"]


def test_filter_reaches_scan(spark, sf):
    text = plan(corpus.word_count(spark, sf))
    assert "PushedFilters: [IsNotNull(line)]" in text


def test_partial_aggregation_before_shuffle(spark, many_parts):
    text = plan(corpus.word_count(spark, many_parts))
    assert "partial_count" in text
    assert text.index("partial_count") < text.rindex("Exchange")


def test_line_measure_shrinks_dedupe_shuffle(spark, many_parts):
    text = plan(corpus.sentence_count(spark, many_parts))
    # The de-duplicating shuffle carries the key and one number per line, not the text.
    blocks = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning", text)
    assert len(blocks) == 1
    assert "file_id" in blocks[0] and "line#" not in blocks[0]


def test_global_extreme_broadcasts_one_row(spark, sf):
    text = plan(corpus.longest_lines(spark, sf))
    assert "BroadcastExchange" in text or "BroadcastHashJoin" in text


def test_per_file_top_k_limits_before_shuffle(spark, sf):
    text = plan(files.top_words_per_file(spark, sf))
    assert "WindowGroupLimit" in text


LAZY_JOBS = [corpus.word_count, runs.current_run_counts, runs.words_per_run_diff, arrivals.current_corpus_lines]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda f: f.__name__)
def test_building_a_query_starts_no_shuffle(spark, sf, job):
    context = spark.sparkContext
    group = f"build {job.__name__}"
    context.setJobGroup(group, group)
    try:
        job(spark, sf)
        tracker = context.statusTracker()
        stages = [len(tracker.getJobInfo(i).stageIds) for i in tracker.getJobIdsForGroup(group)]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    # Reading a table's schema is a job of one stage.
    assert all(n == 1 for n in stages)


def test_lines_of_one_file_are_joined_in_many_tasks(spark):
    # Made-up lines: one file holds nearly all of them.
    lines = spark.range(5000).select(
        F.when(F.col("id") < 4900, 1).otherwise(F.col("id")).alias("file_id"), (F.col("id") * 10).alias("byte_offset")
    )
    files = lines.select("file_id").distinct().withColumn("path", F.col("file_id").cast("string"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = join_files(lines, files, chunk_bytes=500).distinct()
        per_task = joined.where("file_id = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in per_task) == 4900
    assert len(per_task) == 8 and max(r["count"] for r in per_task) < 1500


def test_word_pairs_are_counted_once(spark, sf):
    text = plan(vocabulary.word_pair_association(spark, sf))
    assert "regexp_extract_all" not in text and "Scan parquet" not in text


def test_word_relevance_splits_lines_into_words_once(spark, many_parts, sf):
    files = spark.read.parquet(os.path.join(sf, "input_files.parquet"))
    files.write.mode("ignore").parquet(os.path.join(many_parts, "input_files.parquet"))
    # Without adaptive execution, the plan tells beforehand which shuffles are used again.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(arrivals.word_relevance_by_file(spark, many_parts))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Arguments: explode(") == 1
