"""Corpus jobs over the delivered text lines (table ``text_lines``).

Every job reads each line once per ``(file_id, byte_offset)`` and skips NULL
lines; all file versions count. Jobs that need only a number per line compute
it before the de-duplicating shuffle, so that shuffle carries a few numbers
per line rather than its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.functions import text as T
from textyard.functions.tokens import token_count
from textyard.operators import counts, means, ranking
from textyard.plans.sql import (
    ALNUM_TOKENS,
    DELIM_TOKENS,
    LINES_CTE,
    NO_PUNCT_TOKENS,
    RAW_LETTER_TOKENS,
    RAW_WS_TOKENS,
    SENTENCE_COUNT,
    WHITESPACE_COUNT,
    WS_TOKENS,
    fill,
    words_cte,
)
from textyard.sources.lines import LINE_KEY, distinct_lines
from textyard.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str, *measures) -> DataFrame:
    """Distinct non-NULL input lines, optionally reduced to per-line ``measures``."""
    tl = read_table(spark, data_dir, "text_lines", ["file_id", "byte_offset", "line"])
    return distinct_lines(tl, *measures)


# --- grouped counts -------------------------------------------------------------------------


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every lower-cased raw whitespace token (``word``, ``n``)."""
    return counts.word_count(text_lines(spark, data_dir))


WORD_COUNT_SQL = f"""WITH {LINES_CTE}, {words_cte(RAW_WS_TOKENS, True)}
SELECT word, count(*) AS n FROM words GROUP BY word"""


def words_starting_with_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each lower-cased delimited token that starts with ``a``."""
    return counts.words_starting_with(text_lines(spark, data_dir), "a")


WORDS_STARTING_WITH_A_SQL = f"""WITH {LINES_CTE}, {words_cte(DELIM_TOKENS, True)}
SELECT word, count(*) AS n FROM words WHERE starts_with(word, 'a') GROUP BY word"""


def words_ending_with_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each lower-cased delimited token whose last character is ``a``."""
    return counts.words_ending_with(text_lines(spark, data_dir), "a")


WORDS_ENDING_WITH_A_SQL = f"""WITH {LINES_CTE}, {words_cte(DELIM_TOKENS, True)}
SELECT word, count(*) AS n FROM words WHERE ends_with(word, 'a') GROUP BY word"""


def word_initial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased delimited tokens per first character."""
    return counts.initial_counts(text_lines(spark, data_dir))


WORD_INITIAL_COUNTS_SQL = f"""WITH {LINES_CTE}, {words_cte(DELIM_TOKENS, True)}
SELECT substring(word, 1, 1) AS initial, count(*) AS n FROM words GROUP BY 1"""


def vowel_consonant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased delimited tokens starting with an ASCII vowel, and the rest."""
    return counts.vowel_consonant_counts(text_lines(spark, data_dir))


VOWEL_CONSONANT_COUNTS_SQL = f"""WITH {LINES_CTE}, {words_cte(DELIM_TOKENS, True)}
SELECT CASE WHEN substring(word, 1, 1) IN ('a', 'e', 'i', 'o', 'u') THEN 'vowel' ELSE 'consonant' END AS kind,
       count(*) AS n
FROM words GROUP BY 1"""


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased delimited tokens per length, punctuation included."""
    return counts.word_length_histogram(text_lines(spark, data_dir))


WORD_LENGTH_HISTOGRAM_SQL = f"""WITH {LINES_CTE}, {words_cte(DELIM_TOKENS, True)}
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS n FROM words GROUP BY 1"""


def alnum_word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphanumeric tokens (everything else deleted) per length."""
    return counts.word_length_histogram(text_lines(spark, data_dir), tokenizer="alnum", lowercase=False)


ALNUM_WORD_LENGTH_HISTOGRAM_SQL = f"""WITH {LINES_CTE}, {words_cte(ALNUM_TOKENS, False)}
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS n FROM words GROUP BY 1"""


def line_letter_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per number of ASCII letters; the count is taken before the de-duplication."""
    lines = text_lines(spark, data_dir, T.ascii_letter_count("line").cast("int").alias("letters"))
    return counts.count_by(lines.where(F.col("letters") > 0), ["letters"])


LINE_LETTER_HISTOGRAM_SQL = f"""WITH {LINES_CTE}
SELECT CAST(length(regexp_replace(line, '[^A-Za-z]+', '', 'g')) AS INTEGER) AS letters, count(*) AS n
FROM lines WHERE regexp_matches(line, '[A-Za-z]') GROUP BY 1"""


def character_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive frequency of every character except the space."""
    return counts.character_frequency(text_lines(spark, data_dir))


CHARACTER_FREQUENCY_SQL = f"""WITH {LINES_CTE}
SELECT ch, count(*) AS n FROM (SELECT unnest(regexp_extract_all(line, '[^ ]')) AS ch FROM lines) GROUP BY ch"""


def letter_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of Unicode letters, each lower-cased on its own."""
    return counts.letter_frequency(text_lines(spark, data_dir))


LETTER_FREQUENCY_SQL = f"""WITH {LINES_CTE}
SELECT substring(lower(replace(ch, chr(304), 'i' || chr(775))), 1, 1) AS letter, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '\\p{{L}}')) AS ch FROM lines) GROUP BY 1"""


# --- global counts --------------------------------------------------------------------------


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct input lines, blank ones included."""
    return counts.line_count(text_lines(spark, data_dir, F.lit(1).alias("one")))


LINE_COUNT_SQL = f"""WITH {LINES_CTE} SELECT count(*) AS n_lines FROM lines"""


def sentence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sentence pieces over all lines."""
    lines = text_lines(spark, data_dir, T.sentence_count("line").alias("s"))
    return lines.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("n_sentences"))


SENTENCE_COUNT_SQL = f"""WITH {LINES_CTE}
SELECT CAST(coalesce(sum({fill(SENTENCE_COUNT, 'line')}), 0) AS BIGINT) AS n_sentences FROM lines"""


def whitespace_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of whitespace characters over all lines."""
    lines = text_lines(spark, data_dir, T.whitespace_count("line").alias("ws"))
    return lines.agg(F.coalesce(F.sum("ws"), F.lit(0)).cast("long").alias("n_whitespace"))


WHITESPACE_COUNT_SQL = f"""WITH {LINES_CTE}
SELECT CAST(coalesce(sum({fill(WHITESPACE_COUNT, 'line')}), 0) AS BIGINT) AS n_whitespace FROM lines"""


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct lower-cased ASCII-letter words (plus the empty word)."""
    return counts.distinct_word_count(text_lines(spark, data_dir))


DISTINCT_WORD_COUNT_SQL = f"""WITH {LINES_CTE}, {words_cte(RAW_LETTER_TOKENS, True)}
SELECT count(DISTINCT word) AS n_distinct FROM words"""


# --- means ----------------------------------------------------------------------------------


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean length of all whitespace tokens, punctuation included."""
    lines = text_lines(
        spark, data_dir,
        T.whitespace_token_chars("line").alias("chars"),
        token_count("line", "whitespace").alias("tokens"),
    )
    return lines.agg(F.try_divide(F.sum("chars").cast("double"), F.sum("tokens")).alias("avg_length"))


AVERAGE_WORD_LENGTH_SQL = f"""WITH {LINES_CTE}, {words_cte(WS_TOKENS, False)}
SELECT avg(length(word))::DOUBLE AS avg_length FROM words"""


def average_word_length_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean length of lower-cased whitespace tokens per first character."""
    return means.average_word_length_by_initial(text_lines(spark, data_dir))


AVERAGE_WORD_LENGTH_BY_INITIAL_SQL = f"""WITH {LINES_CTE}, {words_cte(WS_TOKENS, True)}
SELECT substring(word, 1, 1) AS initial, avg(length(word))::DOUBLE AS avg_length FROM words GROUP BY 1"""


def word_length_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, sum and count of lower-cased token lengths for each initial."""
    return means.word_length_partials(text_lines(spark, data_dir), keys=["file_id"])


WORD_LENGTH_PARTIALS_SQL = f"""WITH {LINES_CTE}, {words_cte(WS_TOKENS, True, keep='file_id')}
SELECT file_id, substring(word, 1, 1) AS initial, CAST(sum(length(word)) AS BIGINT) AS total, count(*) AS n
FROM words GROUP BY 1, 2"""


def merge_mean_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file partials merged into the weighted mean length per initial."""
    return means.merge_means(word_length_partials(spark, data_dir), ["initial"])


MERGE_MEAN_PARTIALS_SQL = AVERAGE_WORD_LENGTH_BY_INITIAL_SQL


# --- rankings and extremes ------------------------------------------------------------------


def top_words_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 greatest distinct counts of case-sensitive raw tokens, greatest word per count."""
    return ranking.top_words(text_lines(spark, data_dir), 3)


TOP_WORDS_WHITESPACE_SQL = f"""WITH {LINES_CTE}, {words_cte(RAW_WS_TOKENS, False)},
wc AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT max(word) AS word, n FROM wc GROUP BY n ORDER BY n DESC LIMIT 3"""


def top_words_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 greatest distinct counts of lower-cased letter tokens, greatest word per count."""
    return ranking.top_words(text_lines(spark, data_dir), 10, tokenizer="alpha_raw", lowercase=True)


TOP_WORDS_ALPHA_SQL = f"""WITH {LINES_CTE}, {words_cte(RAW_LETTER_TOKENS, True)},
wc AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT max(word) AS word, n FROM wc GROUP BY n ORDER BY n DESC LIMIT 10"""


def longest_word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of the longest alphanumeric tokens, duplicates kept."""
    return ranking.longest_word_occurrences(text_lines(spark, data_dir))


LONGEST_WORD_OCCURRENCES_SQL = f"""WITH {LINES_CTE}, {words_cte(ALNUM_TOKENS, False)}
SELECT word FROM words WHERE length(word) = (SELECT max(length(word)) FROM words)"""


def longest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct longest tokens after deleting ASCII punctuation."""
    return ranking.longest_words(text_lines(spark, data_dir))


LONGEST_WORDS_SQL = f"""WITH {LINES_CTE}, {words_cte(NO_PUNCT_TOKENS, False)}
SELECT DISTINCT word, CAST(length(word) AS INTEGER) AS length FROM words
WHERE length(word) = (SELECT max(length(word)) FROM words)"""


def shortest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shortest delimited tokens, case-sensitive."""
    return ranking.shortest_words(text_lines(spark, data_dir))


SHORTEST_WORDS_SQL = f"""WITH {LINES_CTE}, {words_cte(DELIM_TOKENS, False)}
SELECT DISTINCT word, CAST(length(word) AS INTEGER) AS length FROM words
WHERE length(word) = (SELECT min(length(word)) FROM words)"""


def longest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines of the greatest untrimmed length."""
    return ranking.longest_lines(text_lines(spark, data_dir))


LONGEST_LINES_SQL = f"""WITH {LINES_CTE}
SELECT DISTINCT line, CAST(length(line) AS INTEGER) AS length FROM lines
WHERE length(line) = (SELECT max(length(line)) FROM lines)"""


def line_with_most_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line with the most delimited tokens; the smallest text wins a tie."""
    return ranking.line_with_most_words(text_lines(spark, data_dir))


LINE_WITH_MOST_WORDS_SQL = f"""WITH {LINES_CTE}
SELECT line, CAST(len({fill(DELIM_TOKENS, 'line')}) AS INTEGER) AS n_words FROM lines
WHERE len({fill(DELIM_TOKENS, 'line')}) > 0
ORDER BY n_words DESC, line ASC LIMIT 1"""


def most_common_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """All modal delimited-token lengths with their frequency (ties all kept)."""
    return ranking.most_common_word_length(text_lines(spark, data_dir))


MOST_COMMON_WORD_LENGTH_SQL = f"""WITH {LINES_CTE}, {words_cte(DELIM_TOKENS, False)},
h AS (SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS n FROM words GROUP BY 1)
SELECT length, n FROM h WHERE n = (SELECT max(n) FROM h)"""


def length_histogram_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-length histogram keyed by the length as text, ordered as text (1, 10, 2)."""
    hist = counts.word_length_histogram(text_lines(spark, data_dir))
    keyed = hist.select(F.col("length").cast("string").alias("length_key"), "n")
    return ranking.sort_by_key(keyed, "length_key")


LENGTH_HISTOGRAM_TEXT_ORDER_SQL = f"""WITH {LINES_CTE}, {words_cte(DELIM_TOKENS, True)}
SELECT CAST(length(word) AS VARCHAR) AS length_key, count(*) AS n FROM words GROUP BY 1 ORDER BY 1"""

