"""Jobs over the document collection (table ``documents``).

A document's text is split into lines the way a text-file reader splits a
file, and the line-level statistics are then grouped by the document's
language or source. NULL languages and sources form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.operators import approx, counts, means, profiles, ranking
from textyard.operators.words import words
from textyard.plans.sql import RAW_LETTER_TOKENS, RAW_WS_TOKENS, SENTENCE_COUNT, WS_TOKENS, fill, words_cte
from textyard.sources import lines as L
from textyard.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, data_dir, "documents", columns)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, line_no, line)`` for every line of every document."""
    return L.document_lines(_documents(spark, data_dir, ["doc_id", "text"]))


def _lines_by(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    docs = _documents(spark, data_dir, ["doc_id", group, "text"])
    return L.document_lines(docs, keep=("doc_id", group))


def word_count_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased raw whitespace token frequencies per language."""
    return counts.word_count(_lines_by(spark, data_dir, "lang"), by=["lang"])


def letter_frequency_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unicode letter frequencies, each letter lower-cased alone, per language."""
    return counts.letter_frequency(_lines_by(spark, data_dir, "lang"), by=["lang"])


def top_words_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent lower-cased words of the collection, ties by word."""
    wc = counts.word_count(document_lines(spark, data_dir))
    top = ranking.top_k(wc, 10, [F.desc("n"), F.asc("word")])
    return top.select(F.col("rank").cast("int").alias("rank"), "word", "n")


def top_words_per_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent non-empty lower-cased words of each language, ties by word."""
    wc = counts.word_count(_lines_by(spark, data_dir, "lang"), by=["lang"]).where(F.col("word") != "")
    top = ranking.top_k(wc, 10, [F.desc("n"), F.asc("word")], by=["lang"])
    return top.select("lang", F.col("rank").cast("int").alias("rank"), "word", "n")


def average_word_length_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whitespace-token length per source; NULL for a source without tokens."""
    docs = _documents(spark, data_dir, ["doc_id", "source", "text"])
    per_line = means.average_word_length(L.document_lines(docs, keep=("doc_id", "source")), by=["source"])
    sources = docs.select("source").distinct()
    return profiles.join_groups(sources, per_line, ["source"]).select("source", "avg_length")


def lang_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: documents, lines, words, sentences and distinct ASCII-letter words."""
    docs = _documents(spark, data_dir, ["doc_id", "lang", "text"])
    n_docs = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n_docs"))
    lines = L.document_lines(docs, keep=("doc_id", "lang"))
    stats = profiles.line_stats(lines, ["lang"])
    distinct = counts.distinct_word_count(lines, by=["lang"])
    out = profiles.join_groups(profiles.join_groups(n_docs, stats, ["lang"]), distinct, ["lang"])
    zero = F.lit(0).cast("long")
    return out.select(
        "lang", "n_docs",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_words", zero).alias("n_words"),
        F.coalesce("n_sentences", zero).alias("n_sentences"),
        F.coalesce("n_distinct", zero).alias("n_distinct"),
    )


def approx_distinct_words_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct lower-cased ASCII-letter words per language."""
    w = words(_lines_by(spark, data_dir, "lang"), "alpha_raw", lowercase=True, by=["lang"])
    return approx.approx_distinct(w, "word", by=["lang"])


DOC_LINES_CTE = r"""doc_lines AS (
  SELECT doc_id, lang, source, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line
  FROM (
    SELECT doc_id, lang, source,
           regexp_split_to_array(regexp_replace(text, '(?:\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
    FROM documents WHERE text IS NOT NULL AND length(text) > 0
  )
)"""

DOCUMENT_LINES_SQL = f"""WITH {DOC_LINES_CTE} SELECT doc_id, line_no, line FROM doc_lines"""

WORD_COUNT_BY_LANG_SQL = f"""WITH {DOC_LINES_CTE}, {words_cte(RAW_WS_TOKENS, True, source='doc_lines', keep='lang')}
SELECT lang, word, count(*) AS n FROM words GROUP BY lang, word"""

LETTER_FREQUENCY_BY_LANG_SQL = f"""WITH {DOC_LINES_CTE}
SELECT lang, substring(lower(replace(ch, chr(304), 'i' || chr(775))), 1, 1) AS letter, count(*) AS n
FROM (SELECT lang, unnest(regexp_extract_all(line, '\\p{{L}}')) AS ch FROM doc_lines) GROUP BY 1, 2"""

TOP_WORDS_DOCUMENTS_SQL = f"""WITH {DOC_LINES_CTE}, {words_cte(RAW_WS_TOKENS, True, source='doc_lines')},
wc AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, encode(word)) AS INTEGER) AS rank, word, n
FROM wc ORDER BY n DESC, encode(word) LIMIT 10"""

TOP_WORDS_PER_LANG_SQL = f"""WITH {DOC_LINES_CTE}, {words_cte(RAW_WS_TOKENS, True, source='doc_lines', keep='lang')},
wc AS (SELECT lang, word, count(*) AS n FROM words WHERE word <> '' GROUP BY lang, word),
r AS (SELECT lang, word, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, encode(word)) AS rank FROM wc)
SELECT lang, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 10"""

AVERAGE_WORD_LENGTH_BY_SOURCE_SQL = f"""WITH {DOC_LINES_CTE}, {words_cte(WS_TOKENS, False, source='doc_lines', keep='source')},
a AS (SELECT source, avg(length(word))::DOUBLE AS avg_length FROM words GROUP BY source)
SELECT s.source, a.avg_length FROM (SELECT DISTINCT source FROM documents) s
LEFT JOIN a ON s.source IS NOT DISTINCT FROM a.source"""

LANG_TEXT_PROFILE_SQL = f"""WITH {DOC_LINES_CTE},
docs AS (SELECT lang, count(*) AS n_docs FROM documents GROUP BY lang),
stats AS (
  SELECT lang, count(*) AS n_lines, CAST(sum(len({fill(WS_TOKENS, 'line')})) AS BIGINT) AS n_words,
         CAST(sum({fill(SENTENCE_COUNT, 'line')}) AS BIGINT) AS n_sentences
  FROM doc_lines GROUP BY lang
), {words_cte(RAW_LETTER_TOKENS, True, source='doc_lines', keep='lang')},
d AS (SELECT lang, count(DISTINCT word) AS n_distinct FROM words GROUP BY lang)
SELECT docs.lang, docs.n_docs, coalesce(s.n_lines, 0) AS n_lines, coalesce(s.n_words, 0) AS n_words,
       coalesce(s.n_sentences, 0) AS n_sentences, coalesce(d.n_distinct, 0) AS n_distinct
FROM docs LEFT JOIN stats s ON docs.lang IS NOT DISTINCT FROM s.lang
LEFT JOIN d ON docs.lang IS NOT DISTINCT FROM d.lang"""
