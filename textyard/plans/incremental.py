"""A persistent word-count table kept current by merging newly loaded lines.

Lines are taken by UTC day of delivery. Each commit merges one or more days into
the stored table:

``<store>/counts/<commit>``   the word table after the commit (word, n, last_loaded_at)
``<store>/ledger-<buckets>``  keys of the counted lines with the commit that counted them,
                              bucketed by key so each commit's check reads buckets in place
                              and shuffles only its own keys
``<store>/log``               one row per merged day with its commit

Every attempt has a commit id of its own, and its log rows are written last. So
what a stopped attempt left behind is never read: neither its table nor its line
keys are in the log. Each run looks at the last merged day again, as lines may
have arrived on it since. A line that an earlier commit counted is recognised by
its key and not counted twice.

Every version is read back from storage before the next merge, so no lineage
builds up across commits.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from textyard.functions.text import DAY_MICROS, utc_date
from textyard.operators.words import words
from textyard.plans.sql import RAW_WS_TOKENS, words_cte
from textyard.sources.lines import LINE_KEY
from textyard.sources.tables import read_or_empty, read_table, state_location

COUNTS_SCHEMA = StructType(
    [StructField("word", StringType()), StructField("n", LongType()), StructField("last_loaded_at", TimestampType())]
)
LOG_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("version", IntegerType()),
        StructField("commit", StringType()),
        StructField("buckets", IntegerType()),
    ]
)

# A new store gets one ledger bucket for this many lines: 16 bytes each, and room to grow tenfold.
LINES_PER_BUCKET = 2_000_000


def ledger_table(spark: SparkSession, store: str, buckets: int) -> str:
    """Declare (idempotently) the bucketed key ledger of ``store`` and return its table name.

    Declaring it again in a later session finds the files already written there.
    """
    location = os.path.join(store, f"ledger-{buckets}")
    name = "textyard_ledger_" + hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]
    quoted = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (file_id BIGINT, byte_offset BIGINT, commit STRING) USING parquet "
        f"CLUSTERED BY (file_id, byte_offset) INTO {int(buckets)} BUCKETS LOCATION '{quoted}'"
    )
    return name


def merged_days(spark: SparkSession, store: str) -> DataFrame:
    """The merge log: ``(day, version, commit, buckets)`` for every merged day."""
    return read_or_empty(spark, os.path.join(store, "log"), LOG_SCHEMA)


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    """The word table of the latest commit; empty before the first."""
    latest = merged_days(spark, store).agg(F.max_by("commit", "version")).first()[0]
    return _counts_of(spark, store, latest)


def _counts_of(spark: SparkSession, store: str, commit: str | None) -> DataFrame:
    if commit is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.parquet(os.path.join(store, "counts", commit))


def _new_lines(lines: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Lines at their first delivery that no earlier commit counted."""
    first = lines.groupBy(*LINE_KEY, "line").agg(F.min("loaded_at").alias("loaded_at"))
    if seen is not None:
        first = first.join(seen, LINE_KEY, "left_anti")
    return first.where(F.col("line").isNotNull())


def _word_delta(first: DataFrame) -> DataFrame:
    """Word counts of the given lines, with the latest delivery time of a line holding each word."""
    tokens = words(first.select("line", "loaded_at"), "whitespace_raw", lowercase=True, by=["loaded_at"])
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last_loaded_at"))


def merge_pending_days(
    spark: SparkSession, text_lines: DataFrame, store: str, days_per_commit: int = 31,
    ledger_buckets: int | None = None,
) -> DataFrame:
    """Merge the lines of ``text_lines`` delivered since the last run into the table at ``store``.

    ``days_per_commit`` days are merged per commit, earlier days first.
    ``ledger_buckets`` holds for a new store; by default it follows from the
    number of lines. Returns the current table.
    """
    logged = merged_days(spark, store).collect()
    newest = max(logged, key=lambda r: r.version, default=None)
    version, commit = (newest.version, newest.commit) if newest else (0, None)
    buckets = newest.buckets if newest else ledger_buckets or 16 + text_lines.count() // LINES_PER_BUCKET
    done = {r.day for r in logged}
    last_day = max(done, default=None)
    all_days = [r.d for r in text_lines.select(utc_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    pending = [d for d in all_days if d is not None and (d not in done or d == last_day)]
    epoch = dt.date(1970, 1, 1)
    ledger = ledger_table(spark, store, buckets)
    for start in range(0, len(pending), days_per_commit):
        group = pending[start : start + days_per_commit]
        # Bounds on the column itself reach the scan, which skips row groups outside of them.
        lo, hi = (F.timestamp_micros(F.lit((d - epoch).days * DAY_MICROS)) for d in (group[0], group[-1] + dt.timedelta(1)))
        batch = text_lines.where((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi))
        seen = None
        if commit:
            # One short id per commit.
            commits = merged_days(spark, store).select("commit").distinct()
            seen = spark.table(ledger).join(F.broadcast(commits), "commit", "left_semi").select(*LINE_KEY)
        first = _new_lines(batch.where(utc_date("loaded_at").isin(group)), seen).persist()
        if done.issuperset(group) and first.isEmpty():
            first.unpersist()
            continue
        merged = (
            _counts_of(spark, store, commit).unionByName(_word_delta(first))
            .groupBy("word")
            .agg(F.sum("n").cast("long").alias("n"), F.max("last_loaded_at").alias("last_loaded_at"))
        )
        version, commit = version + 1, uuid.uuid4().hex
        merged.write.parquet(os.path.join(store, "counts", commit))
        # Hash the keys the way the table buckets them, so each bucket gets one file per commit.
        keys = first.select(*LINE_KEY, F.lit(commit).alias("commit")).repartition(buckets, *LINE_KEY)
        keys.write.insertInto(ledger)
        first.unpersist()
        entries = spark.createDataFrame([(d, version, commit, buckets) for d in group], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(os.path.join(store, "log"))
    return _counts_of(spark, store, commit)


def incremental_word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept by daily merges; resumes from the merge log under the checkpoint folder."""
    lines = read_table(spark, data_dir, "text_lines", ["file_id", "byte_offset", "line", "loaded_at"])
    store = state_location(spark, "incremental_word_count", data_dir)
    return merge_pending_days(spark, lines, store)


INCREMENTAL_WORD_COUNT_UPSERT_SQL = f"""WITH lines AS (
  SELECT file_id, byte_offset, arg_min(line, loaded_at) AS line, min(loaded_at) AS loaded_at
  FROM text_lines GROUP BY file_id, byte_offset HAVING arg_min(line, loaded_at) IS NOT NULL
), {words_cte(RAW_WS_TOKENS, True, keep='loaded_at')}
SELECT word, count(*) AS n, max(loaded_at) AS last_loaded_at FROM words GROUP BY word"""
