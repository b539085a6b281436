"""How the text corpus changed: its size day by day, what each new version of a
file changed, and the trend of word lengths from stored monthly sums.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from textyard.functions.text import utc_date
from textyard.functions.tokens import token_count
from textyard.operators.means import word_length_partials
from textyard.plans.sql import LINES_CTE, WS_TOKENS, fill, words_cte
from textyard.sources.lines import LINE_KEY, distinct_lines, join_files
from textyard.sources.tables import read_or_empty, read_table, state_location


def by_upload() -> WindowSpec:
    """The versions of each path in the order of their upload."""
    return Window.partitionBy("path").orderBy("uploaded_at", "file_id")


def text_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, file_id, uploaded_at)`` of all versions of text files."""
    files = read_table(spark, data_dir, "input_files", ["path", "file_id", "kind", "uploaded_at"])
    return files.where("kind = 'text' AND uploaded_at IS NOT NULL").drop("kind").distinct()


def file_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines kept, added and removed by each version of a text file against the one before.

    Lines match by their text wherever they stand, repeats included. Every line
    is counted once per version and then set against both neighbours, so the
    text is compared in one aggregation instead of a join of versions.
    """
    versions = text_versions(spark, data_dir).select(
        "path",
        "file_id",
        F.lag("file_id").over(by_upload()).alias("previous_file_id"),
        F.lead("file_id").over(by_upload()).alias("next_file_id"),
    )
    compared = versions.where("previous_file_id IS NOT NULL OR next_file_id IS NOT NULL")
    lines = read_table(spark, data_dir, "text_lines", [*LINE_KEY, "line"]).where("line IS NOT NULL")
    kept_lines = join_files(lines, compared.drop("path")).distinct()
    per_text = kept_lines.groupBy("file_id", "previous_file_id", "next_file_id", "line").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("newer"), none.alias("a"), F.col("n").alias("b")),
        F.struct(F.col("next_file_id").alias("newer"), F.col("n").alias("a"), none.alias("b")),
    )
    matched = (
        per_text.select("line", F.inline(sides))
        .where("newer IS NOT NULL")
        .groupBy("newer", "line")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    )
    changes = matched.groupBy(F.col("newer").alias("file_id")).agg(
        F.sum(F.least("a", "b")).alias("n_kept"),
        F.sum(F.greatest(F.col("b") - F.col("a"), none)).alias("n_added"),
        F.sum(F.greatest(F.col("a") - F.col("b"), none)).alias("n_removed"),
    )
    newer = versions.where("previous_file_id IS NOT NULL").select("path", "file_id", "previous_file_id")
    return newer.join(changes, "file_id", "left").select(
        "path", "file_id", "previous_file_id", *[F.coalesce(c, none).alias(c) for c in changes.columns[1:]]
    )


def corpus_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and words of the current text corpus at the end of every UTC day.

    A version counts from its upload until a newer one of its path arrives, a
    line from its delivery on. So each adds to one day and is taken off another,
    and the totals are running sums over days.
    """
    day = utc_date("uploaded_at")
    versions = text_versions(spark, data_dir).select(
        "file_id", day.alias("start"), F.lead(day).over(by_upload()).alias("end")
    )
    lines = read_table(spark, data_dir, "text_lines", [*LINE_KEY, "line", "loaded_at"]).where("loaded_at IS NOT NULL")
    words = F.coalesce(token_count("line", "whitespace"), F.lit(0))
    # Copies of a line hold the same text, so its token count is the same in every copy.
    per_line = lines.select(*LINE_KEY, "loaded_at", words.alias("words")).groupBy(*LINE_KEY).agg(
        F.min("loaded_at").alias("loaded_at"), F.max("words").alias("words")
    )
    loaded = per_line.groupBy("file_id", utc_date("loaded_at").alias("loaded")).agg(
        F.count("*").alias("n_lines"), F.sum("words").alias("n_words")
    )
    none = F.lit(0).cast("long")
    arrived = loaded.join(versions, "file_id").withColumn("start", F.greatest("start", "loaded"))
    parts = versions.select("start", "end", F.lit(1).cast("long").alias("n_files"), none.alias("n_lines"), none.alias("n_words"))
    parts = parts.unionByName(arrived.select("start", "end", none.alias("n_files"), "n_lines", "n_words"))
    sizes = ["n_files", "n_lines", "n_words"]
    # What arrives after its version was replaced adds nothing, but its day is in the calendar.
    counts = F.col("end").isNull() | (F.col("start") < F.col("end"))
    steps = F.array(
        F.struct(F.col("start").alias("day"), *[F.when(counts, F.col(c)).otherwise(0).alias(c) for c in sizes]),
        F.struct(F.col("end").alias("day"), *[F.when(counts, -F.col(c)).otherwise(0).alias(c) for c in sizes]),
    )
    per_day = (
        parts.select(F.inline(steps)).where("day IS NOT NULL").groupBy("day").agg(*[F.sum(c).alias(c) for c in sizes])
    )
    calendar = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per day from here on.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), none).alias(c) for c in sizes]
    )


_PARTIALS = "month date, initial string, total long, n long, run string"
_LOG = "month date, run string, seq long"


def stored_word_lengths(spark: SparkSession, store: str) -> DataFrame:
    """``(month, initial, total, n)``: the stored sums and counts of token lengths."""
    log = read_or_empty(spark, os.path.join(store, "log"), _LOG)
    valid = log.groupBy("month").agg(F.max_by("run", "seq").alias("run"))
    partials = read_or_empty(spark, os.path.join(store, "partials"), _PARTIALS)
    # One short row per month.
    return partials.join(F.broadcast(valid), ["month", "run"], "left_semi").drop("run")


def store_word_lengths(spark: SparkSession, text_lines: DataFrame, store: str) -> None:
    """Add the months of ``text_lines`` that are not stored yet.

    The newest stored month is computed again, as it may have gained lines;
    text of earlier months is not read. A month counts once it is in the log,
    which is written last, so a stopped run leaves nothing that is read.
    """
    log = read_or_empty(spark, os.path.join(store, "log"), _LOG)
    newest, seq = log.agg(F.max("month"), F.coalesce(F.max("seq"), F.lit(0))).first()
    lines = text_lines.where("line IS NOT NULL AND loaded_at IS NOT NULL")
    if newest is not None:
        since = F.timestamp_seconds(F.unix_date(F.lit(newest)).cast("long") * 86_400)
        lines = lines.where(F.col("loaded_at") >= since)
    month = F.trunc(utc_date("loaded_at"), "month").alias("month")
    run = uuid.uuid4().hex
    partials = word_length_partials(distinct_lines(lines, month, F.col("line")), ["month"])
    partials.withColumn("run", F.lit(run)).write.mode("append").parquet(os.path.join(store, "partials"))
    written = read_or_empty(spark, os.path.join(store, "partials"), _PARTIALS).where(F.col("run") == run)
    entries = written.select("month", "run").distinct().withColumn("seq", F.lit(seq + 1).cast("long"))
    entries.coalesce(1).write.mode("append").parquet(os.path.join(store, "log"))


def word_length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word length per month and initial, in that month and in all months up to it.

    Sums and counts are kept under the checkpoint folder; a later run reads only
    text delivered since the newest stored month began.
    """
    store = state_location(spark, "word_length_trend", data_dir)
    store_word_lengths(spark, read_table(spark, data_dir, "text_lines"), store)
    so_far = Window.partitionBy("initial").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return stored_word_lengths(spark, store).select(
        "month",
        "initial",
        "n",
        (F.col("total") / F.col("n")).alias("avg_length"),
        (F.sum("total").over(so_far) / F.sum("n").over(so_far)).alias("avg_length_to_date"),
    )


FILE_VERSION_CHANGES_SQL = f"""WITH {LINES_CTE},
v AS (
  SELECT path, file_id, lag(file_id) OVER (PARTITION BY path ORDER BY uploaded_at, file_id) AS previous_file_id
  FROM (SELECT DISTINCT path, file_id, uploaded_at FROM input_files WHERE kind = 'text' AND uploaded_at IS NOT NULL)
), c AS (SELECT file_id, line, count(*) AS n FROM lines GROUP BY 1, 2),
newer AS (SELECT v.file_id, c.line, c.n FROM v JOIN c ON v.file_id = c.file_id WHERE previous_file_id IS NOT NULL),
older AS (SELECT v.file_id, c.line, c.n FROM v JOIN c ON v.previous_file_id = c.file_id),
m AS (
  SELECT coalesce(b.file_id, a.file_id) AS file_id, coalesce(a.n, 0) AS a, coalesce(b.n, 0) AS b
  FROM newer b FULL JOIN older a ON a.file_id = b.file_id AND a.line = b.line
), s AS (
  SELECT file_id, sum(least(a, b)) AS k, sum(greatest(b - a, 0)) AS p, sum(greatest(a - b, 0)) AS r FROM m GROUP BY 1
)
SELECT path, v.file_id, previous_file_id, CAST(coalesce(k, 0) AS BIGINT) AS n_kept,
       CAST(coalesce(p, 0) AS BIGINT) AS n_added, CAST(coalesce(r, 0) AS BIGINT) AS n_removed
FROM v LEFT JOIN s ON v.file_id = s.file_id WHERE previous_file_id IS NOT NULL"""

CORPUS_SIZE_HISTORY_SQL = f"""WITH v AS (
  SELECT DISTINCT path, file_id, uploaded_at FROM input_files WHERE kind = 'text' AND uploaded_at IS NOT NULL
), l AS (
  SELECT file_id, byte_offset, min(loaded_at) AS loaded_at, max(coalesce(len({fill(WS_TOKENS, 'line')}), 0)) AS w
  FROM text_lines WHERE loaded_at IS NOT NULL AND file_id IN (SELECT file_id FROM v) GROUP BY 1, 2
), days AS (
  SELECT CAST(unnest(generate_series(
    (SELECT date_trunc('day', min(uploaded_at)) FROM v),
    (SELECT date_trunc('day', greatest((SELECT max(uploaded_at) FROM v), (SELECT max(loaded_at) FROM l)))),
    INTERVAL 1 DAY)) AS DATE) AS day
), cur AS (
  SELECT day, path, arg_max(file_id, struct_pack(uploaded_at, file_id)) AS file_id
  FROM days JOIN v ON CAST(uploaded_at AS DATE) <= day GROUP BY day, path
), n AS (
  SELECT day, count(*) AS n_lines, sum(w) AS n_words
  FROM cur JOIN l ON l.file_id = cur.file_id AND CAST(l.loaded_at AS DATE) <= day GROUP BY day
), f AS (SELECT day, count(*) AS n_files FROM cur GROUP BY day)
SELECT days.day, coalesce(n_files, 0) AS n_files, coalesce(n_lines, 0) AS n_lines,
       CAST(coalesce(n_words, 0) AS BIGINT) AS n_words
FROM days LEFT JOIN f ON f.day = days.day LEFT JOIN n ON n.day = days.day"""

WORD_LENGTH_TREND_SQL = f"""WITH lines AS (
  SELECT DISTINCT file_id, byte_offset, line, CAST(date_trunc('month', loaded_at) AS DATE) AS month
  FROM text_lines WHERE line IS NOT NULL AND loaded_at IS NOT NULL
), {words_cte(WS_TOKENS, True, keep='month')},
p AS (SELECT month, word[1] AS initial, sum(length(word)) AS total, count(*) AS n FROM words GROUP BY 1, 2)
SELECT month, initial, n, total / n AS avg_length,
       sum(total) OVER w / sum(n) OVER w AS avg_length_to_date
FROM p WINDOW w AS (PARTITION BY initial ORDER BY month)"""
