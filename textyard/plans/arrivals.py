"""Load-side jobs: de-duplicated deliveries, current file versions, load
completeness, arrival rates and late lines.

These read the delivered-lines table together with the upload metadata in
``input_files``. Those joins go by file and chunk of the file, so that a file
that holds a large share of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.functions.text import utc_hour
from textyard.functions.tokens import token_count
from textyard.operators import counts, versions
from textyard.operators.words import positioned_words, sentence_pieces
from textyard.plans.corpus import text_lines
from textyard.plans.sql import LINES_CTE, NO_PUNCT_TOKENS, RAW_WS_TOKENS, WS_TOKENS, fill, words_cte
from textyard.sources.lines import LINE_KEY, distinct_lines, earliest_deliveries, join_files
from textyard.sources.tables import read_table

DAY_MICROS = 86_400 * 1_000_000


def dedupe_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``(file_id, byte_offset)`` from its earliest delivery, NULL lines kept."""
    return earliest_deliveries(read_table(spark, data_dir, "text_lines"))


def current_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of only the current (latest uploaded) version of each text file path."""
    current = versions.current_text_files(read_table(spark, data_dir, "input_files"))
    tl = read_table(spark, data_dir, "text_lines", ["file_id", "byte_offset", "line"])
    # Join before de-duplicating, so lines of older versions never reach the de-duplication shuffle.
    lines = join_files(tl, current).select("path", "file_id", "byte_offset", "line", "chunk")
    return lines.distinct().drop("chunk")


def current_corpus_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies (lower-cased raw whitespace tokens) over current file versions only."""
    current = versions.current_text_files(read_table(spark, data_dir, "input_files")).select("file_id")
    tl = read_table(spark, data_dir, "text_lines", ["file_id", "byte_offset", "line"])
    lines = join_files(tl.where(F.col("line").isNotNull()), current).distinct()
    return counts.word_count(lines)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text file version: distinct lines, end byte of the last line, and completeness."""
    tl = read_table(spark, data_dir, "text_lines", ["file_id", "byte_offset", "line"])
    per_line = distinct_lines(tl, F.octet_length("line").cast("long").alias("bytes"), keep_null=True)
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("byte_offset").alias("last_offset"),
        F.max_by("bytes", "byte_offset").alias("last_bytes"),
    )
    files = read_table(spark, data_dir, "input_files").where(F.col("kind") == "text")
    joined = files.select("file_id", "path", "size_bytes").join(per_file, "file_id", "left")
    end_byte = F.when(F.col("n_lines").isNull(), F.lit(0).cast("long")).otherwise(
        F.col("last_offset") + F.col("last_bytes") + F.lit(1)
    )
    return joined.select(
        "file_id", "path", "size_bytes",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        end_byte.alias("end_byte"),
    ).withColumn("complete", F.col("end_byte") == F.col("size_bytes"))


def broken_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of text file versions whose load broke off: ``(path, file_id, size_bytes, end)``."""
    broken = load_reconciliation(spark, data_dir).where("NOT complete")
    return broken.select("path", "file_id", "size_bytes", F.col("end_byte").alias("end"))


def publish_verified_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the newest version of each text file that is not known to be broken.

    ``n_files`` is the number of files that hold the word. A path of which every
    version is broken adds nothing.
    """
    broken = broken_versions(spark, data_dir).select("file_id")
    sound = read_table(spark, data_dir, "input_files").join(broken, "file_id", "left_anti")
    chosen = versions.current_text_files(sound).select("file_id")
    tl = read_table(spark, data_dir, "text_lines", ["file_id", "byte_offset", "line"])
    lines = join_files(tl.where(F.col("line").isNotNull()), chosen).distinct()
    per_file = counts.word_count(lines, by=["file_id"])
    return per_file.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("n_files"))


def word_relevance_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How typical each word is of each current text file: term frequency times inverse file frequency.

    Words are compared without punctuation and case. A word that every file
    holds scores 0.
    """
    current = versions.current_text_files(read_table(spark, data_dir, "input_files")).select("file_id")
    tl = read_table(spark, data_dir, "text_lines", ["file_id", "byte_offset", "line"])
    # The digest keeps lines apart that share a key and a number of words.
    n_words = distinct_lines(tl, token_count("line", "no_punct").alias("n_words"), F.xxhash64("line").alias("digest"))
    sizes = n_words.groupBy("file_id").agg(F.sum("n_words").alias("size")).where("size > 0")
    files = current.distinct().join(sizes, "file_id")
    # Each line brings the size of its file along, so that the counts of all words need not be joined with the files.
    lines = join_files(tl.where(F.col("line").isNotNull()), files).distinct()
    per_file = counts.word_count(lines, "no_punct", by=["file_id", "size"])
    # With count(*), this would not need n, and Spark would count the words of all lines once more without it.
    spread = per_file.groupBy("word").agg(F.count_if(F.col("n") > 0).alias("n_files"))
    score = F.col("n") / F.col("size") * F.ln(files.agg(F.count("*")).scalar() / F.col("n_files"))
    return per_file.join(spread, "word").select("file_id", "word", "n", "n_files", score.alias("score"))


def hourly_line_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and whitespace tokens delivered per UTC hour, each line at its earliest delivery."""
    tl = read_table(spark, data_dir, "text_lines", ["file_id", "byte_offset", "line", "loaded_at"])
    per_line = tl.select(
        *LINE_KEY, "loaded_at", F.coalesce(token_count("line", "whitespace"), F.lit(0)).alias("w")
    )
    # Copies of a line hold the same text, so its token count is the same in every copy.
    first = per_line.groupBy(*LINE_KEY).agg(F.min("loaded_at").alias("loaded_at"), F.max("w").alias("w"))
    return first.groupBy(utc_hour("loaded_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("w").cast("long").alias("n_words")
    )


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with lines delivered more than a day after upload: late-line count and worst delay."""
    tl = read_table(spark, data_dir, "text_lines", ["file_id", "byte_offset", "loaded_at"])
    first = tl.groupBy(*LINE_KEY).agg(F.min("loaded_at").alias("loaded_at"))
    files = read_table(spark, data_dir, "input_files", ["file_id", "path", "uploaded_at"])
    delay = F.unix_micros("loaded_at") - F.unix_micros("uploaded_at")
    per_file = (
        join_files(first, files)
        .select("file_id", "path", delay.alias("delay"))
        .groupBy("file_id", "path")
        .agg(F.count(F.when(F.col("delay") > DAY_MICROS, F.lit(1))).alias("n_late"), F.max("delay").alias("d"))
    )
    return per_file.where(F.col("n_late") > 0).select(
        "file_id", "path", "n_late", F.floor(F.col("d") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")
    )


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delimited token occurrence with its line key and 1-based position."""
    return positioned_words(text_lines(spark, data_dir), "delimited", keep=LINE_KEY)


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sentence piece of each line, stripped of blanks at both ends."""
    return sentence_pieces(text_lines(spark, data_dir), keep=LINE_KEY)


FIRST_DELIVERY_CTE = """first AS (
  SELECT file_id, byte_offset, arg_min(line, loaded_at) AS line, min(loaded_at) AS loaded_at
  FROM text_lines GROUP BY file_id, byte_offset
)"""

CURRENT_FILES_CTE = """cur AS (
  SELECT path, arg_max(file_id, (uploaded_at, file_id)) AS file_id
  FROM input_files WHERE kind = 'text' GROUP BY path
)"""

DEDUPE_DELIVERED_LINES_SQL = f"""WITH {FIRST_DELIVERY_CTE} SELECT file_id, byte_offset, line, loaded_at FROM first"""

CURRENT_CORPUS_LINES_SQL = f"""WITH {CURRENT_FILES_CTE},
l AS (SELECT file_id, byte_offset, any_value(line) AS line FROM text_lines GROUP BY 1, 2)
SELECT c.path, l.file_id, l.byte_offset, l.line FROM l JOIN cur c ON l.file_id = c.file_id"""

CURRENT_CORPUS_WORD_COUNT_SQL = f"""WITH {CURRENT_FILES_CTE},
lines AS (
  SELECT file_id, byte_offset, any_value(line) AS line FROM text_lines
  WHERE line IS NOT NULL AND file_id IN (SELECT file_id FROM cur) GROUP BY 1, 2
), {words_cte(RAW_WS_TOKENS, True)}
SELECT word, count(*) AS n FROM words GROUP BY word"""

LOAD_RECONCILIATION_SQL = """WITH l AS (
  SELECT file_id, byte_offset, any_value(line) AS line FROM text_lines GROUP BY 1, 2
), per_file AS (
  SELECT file_id, count(*) AS n_lines, max(byte_offset) AS last_offset
  FROM l GROUP BY file_id
), last_line AS (
  SELECT l.file_id, l.byte_offset + strlen(l.line) + 1 AS end_byte
  FROM l JOIN per_file p ON l.file_id = p.file_id AND l.byte_offset = p.last_offset
)
SELECT f.file_id, f.path, f.size_bytes, coalesce(p.n_lines, 0) AS n_lines,
       CASE WHEN p.file_id IS NULL THEN 0 ELSE ll.end_byte END AS end_byte,
       (CASE WHEN p.file_id IS NULL THEN 0 ELSE ll.end_byte END) = f.size_bytes AS complete
FROM input_files f LEFT JOIN per_file p ON f.file_id = p.file_id
LEFT JOIN last_line ll ON f.file_id = ll.file_id
WHERE f.kind = 'text'"""

PUBLISH_VERIFIED_WORD_COUNTS_SQL = f"""WITH r AS ({LOAD_RECONCILIATION_SQL}),
cur AS (
  SELECT path, arg_max(file_id, (uploaded_at, file_id)) AS file_id FROM input_files
  WHERE kind = 'text' AND file_id NOT IN (SELECT file_id FROM r WHERE NOT complete) GROUP BY path
), lines AS (
  SELECT file_id, byte_offset, any_value(line) AS line FROM text_lines
  WHERE line IS NOT NULL AND file_id IN (SELECT file_id FROM cur) GROUP BY 1, 2
), {words_cte(RAW_WS_TOKENS, True, keep='file_id')}
SELECT word, count(*) AS n, count(DISTINCT file_id) AS n_files FROM words GROUP BY word"""

WORD_RELEVANCE_BY_FILE_SQL = f"""WITH {CURRENT_FILES_CTE},
lines AS (
  SELECT file_id, byte_offset, any_value(line) AS line FROM text_lines
  WHERE line IS NOT NULL AND file_id IN (SELECT file_id FROM cur) GROUP BY 1, 2
), {words_cte(NO_PUNCT_TOKENS, True, keep='file_id')},
w AS (SELECT file_id, word, count(*) AS n FROM words GROUP BY 1, 2)
SELECT file_id, word, n, count(*) OVER (PARTITION BY word) AS n_files,
       n / sum(n) OVER (PARTITION BY file_id)
         * ln((SELECT count(DISTINCT file_id) FROM w) / count(*) OVER (PARTITION BY word)) AS score
FROM w"""

HOURLY_LINE_ARRIVALS_SQL = f"""WITH {FIRST_DELIVERY_CTE}
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS n_lines,
       CAST(coalesce(sum(len({fill(WS_TOKENS, 'line')})), 0) AS BIGINT) AS n_words
FROM first GROUP BY 1"""

LATE_LINE_REPORT_SQL = f"""WITH {FIRST_DELIVERY_CTE},
d AS (
  SELECT f.file_id, i.path, epoch_us(f.loaded_at) - epoch_us(i.uploaded_at) AS delay
  FROM first f JOIN input_files i ON f.file_id = i.file_id
)
SELECT file_id, path, count(*) FILTER (WHERE delay > 86400000000) AS n_late,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY file_id, path HAVING count(*) FILTER (WHERE delay > 86400000000) > 0"""

LINE_TOKENS_SQL = f"""WITH {LINES_CTE}
SELECT file_id, byte_offset, CAST(pos AS INTEGER) AS pos, word FROM (
  SELECT file_id, byte_offset, unnest(generate_series(1, len(t))) AS pos, unnest(t) AS word
  FROM (SELECT file_id, byte_offset, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM lines)
)"""

SENTENCE_SPLIT_SQL = f"""WITH {LINES_CTE}
SELECT file_id, byte_offset, CAST(pos AS INTEGER) AS pos,
       regexp_replace(s, '[\\x00-\\x20]+$', '') AS sentence FROM (
  SELECT file_id, byte_offset, unnest(generate_series(1, len(t))) AS pos, unnest(t) AS s
  FROM (SELECT file_id, byte_offset, regexp_extract_all(line, '[^.!?\\x00-\\x20][^.!?]*') AS t FROM lines)
)"""
