"""Approximate corpus statistics in bounded memory.

For corpora too large for an exact distinct count, full frequency table or
sort, these jobs build fixed-size sketches inside each task and merge the
sketches, so the shuffle moves sketches rather than words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.operators import approx
from textyard.operators.words import words
from textyard.plans.corpus import text_lines

LENGTH_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct lower-cased ASCII-letter words (plus the empty word)."""
    w = words(text_lines(spark, data_dir), "alpha_raw", lowercase=True)
    return approx.approx_distinct(w, "word")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ten most frequent lower-cased raw whitespace tokens with their counts."""
    w = words(text_lines(spark, data_dir), "whitespace_raw", lowercase=True)
    return approx.approx_top(w, "word", 10)


def approx_word_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of whitespace-token length."""
    w = words(text_lines(spark, data_dir), "whitespace").select(F.length("word").alias("len"))
    return approx.approx_quantiles(w, "len", LENGTH_QUANTILES, "length", cast="int")


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of untrimmed line length."""
    lines = text_lines(spark, data_dir, F.length("line").alias("len"))
    return approx.approx_quantiles(lines, "len", LENGTH_QUANTILES, "length", cast="int")
