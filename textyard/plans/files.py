"""Per-file jobs: the corpus statistics computed for every file version.

All of these group by ``file_id``. One appended log file holds a large share
of all lines, so every per-file aggregate is combined inside each task before
its shuffle, and per-file rankings use a per-task group limit, so that file's
rows never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.operators import approx, counts, profiles, ranking
from textyard.operators.words import words
from textyard.plans.corpus import text_lines
from textyard.plans.sql import (
    LINES_CTE,
    RAW_LETTER_TOKENS,
    RAW_WS_TOKENS,
    SENTENCE_COUNT,
    WHITESPACE_COUNT,
    WS_TOKENS,
    fill,
    words_cte,
)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased raw whitespace token frequencies per file version."""
    return counts.word_count(text_lines(spark, data_dir), by=["file_id"])


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent non-empty lower-cased words of each file, ties by word."""
    wc = counts.word_count(text_lines(spark, data_dir), by=["file_id"]).where(F.col("word") != "")
    top = ranking.top_k(wc, 5, [F.desc("n"), F.asc("word")], by=["file_id"])
    return top.select("file_id", F.col("rank").cast("int").alias("rank"), "word", "n")


def file_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file version: lines, words, mean word length, sentences, whitespace, distinct words."""
    return profiles.text_profile(text_lines(spark, data_dir), ["file_id"])


def longest_line_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct longest lines of each file version."""
    return ranking.longest_lines(text_lines(spark, data_dir), by=["file_id"])


def character_frequency_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive frequency of every character but the space, per file version."""
    return counts.character_frequency(text_lines(spark, data_dir), by=["file_id"])


def approx_distinct_words_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct lower-cased ASCII-letter words per file version."""
    w = words(text_lines(spark, data_dir), "alpha_raw", lowercase=True, by=["file_id"])
    return approx.approx_distinct(w, "word", by=["file_id"])


WORD_COUNT_BY_FILE_SQL = f"""WITH {LINES_CTE}, {words_cte(RAW_WS_TOKENS, True, keep='file_id')}
SELECT file_id, word, count(*) AS n FROM words GROUP BY file_id, word"""

TOP_WORDS_PER_FILE_SQL = f"""WITH {LINES_CTE}, {words_cte(RAW_WS_TOKENS, True, keep='file_id')},
wc AS (SELECT file_id, word, count(*) AS n FROM words WHERE word <> '' GROUP BY file_id, word),
r AS (SELECT file_id, word, n, row_number() OVER (PARTITION BY file_id ORDER BY n DESC, encode(word)) AS rank FROM wc)
SELECT file_id, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 5"""

FILE_TEXT_PROFILE_SQL = f"""WITH {LINES_CTE},
stats AS (
  SELECT file_id, count(*) AS n_lines,
         CAST(sum(len({fill(WS_TOKENS, 'line')})) AS BIGINT) AS n_words,
         sum(length(regexp_replace(line, '[ \\t\\n\\v\\f\\r]+', '', 'g'))) AS chars,
         CAST(sum({fill(SENTENCE_COUNT, 'line')}) AS BIGINT) AS n_sentences,
         CAST(sum({fill(WHITESPACE_COUNT, 'line')}) AS BIGINT) AS n_whitespace
  FROM lines GROUP BY file_id
), {words_cte(RAW_LETTER_TOKENS, True, keep='file_id')},
d AS (SELECT file_id, count(DISTINCT word) AS n_distinct FROM words GROUP BY file_id)
SELECT s.file_id, s.n_lines, s.n_words,
       CASE WHEN s.n_words > 0 THEN s.chars::DOUBLE / s.n_words END AS avg_word_length,
       s.n_sentences, s.n_whitespace, coalesce(d.n_distinct, 0) AS n_distinct
FROM stats s LEFT JOIN d ON s.file_id = d.file_id"""

LONGEST_LINE_PER_FILE_SQL = f"""WITH {LINES_CTE},
m AS (SELECT file_id, max(length(line)) AS L FROM lines GROUP BY file_id)
SELECT DISTINCT l.file_id, l.line, CAST(length(l.line) AS INTEGER) AS length
FROM lines l JOIN m ON l.file_id = m.file_id AND length(l.line) = m.L"""

CHARACTER_FREQUENCY_BY_FILE_SQL = f"""WITH {LINES_CTE}
SELECT file_id, ch, count(*) AS n FROM (SELECT file_id, unnest(regexp_extract_all(line, '[^ ]')) AS ch FROM lines)
GROUP BY file_id, ch"""
