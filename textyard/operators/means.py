"""Means over words and records, and mergeable mean partials.

A mean is carried as ``(total, n)`` partials wherever it may be combined
later: partials from separate batches or files merge by summing both parts,
which gives the correctly weighted mean, never a mean of means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textyard.functions import text as T
from textyard.functions.records import salary_fields
from textyard.functions.tokens import first_char, token_count
from textyard.operators.words import words


def average_word_length(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., avg_length)``: mean length of all whitespace tokens, punctuation included.

    Computed per line (characters inside tokens, token count) and summed, so
    no row per token is generated. NULL when a group has no token.
    """
    per_line = df.select(
        *by, T.whitespace_token_chars(col).alias("chars"), token_count(col, "whitespace").alias("tokens")
    )
    return per_line.groupBy(*by).agg(
        F.try_divide(F.sum("chars").cast("double"), F.sum("tokens")).alias("avg_length")
    )


def mean_partials(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(keys..., total, n)``: sum and count of the non-NULL ``value`` per key, to merge later."""
    return df.groupBy(*keys).agg(F.sum(value).alias("total"), F.count(value).alias("n"))


def word_length_partials(
    df: DataFrame, keys: Sequence[str] = (), tokenizer: str = "whitespace", lowercase: bool = True, col: str = "line"
) -> DataFrame:
    """``(keys..., initial, total, n)``: sum and count of token lengths per first character."""
    w = words(df, tokenizer, col, lowercase, keys)
    return (
        w.select(*keys, first_char("word").alias("initial"), F.length("word").alias("len"))
        .groupBy(*keys, "initial")
        .agg(F.sum("len").cast("long").alias("total"), F.count(F.lit(1)).alias("n"))
    )


def merge_means(partials: DataFrame, by: Sequence[str], total: str = "total", n: str = "n", out: str = "avg_length") -> DataFrame:
    """``(by..., out)``: sum of totals over sum of counts per group."""
    return partials.groupBy(*by).agg(F.try_divide(F.sum(total).cast("double"), F.sum(n)).alias(out))


def average_word_length_by_initial(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., initial, avg_length)``: mean length of lower-cased whitespace tokens per first character."""
    return merge_means(word_length_partials(df, by, col=col), [*by, "initial"])


def parse_salaries(df: DataFrame, col: str = "line") -> DataFrame:
    """Add ``valid``, ``name`` and ``salary`` to each record line (see ``salary_fields``)."""
    return df.withColumn("_f", salary_fields(col)).select(
        *[c for c in df.columns], "_f.valid", "_f.name", "_f.salary"
    )


def average_salary(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., avg_salary)``: mean of valid salaries; NaN spreads, NULL when none is valid."""
    valid = records.where("valid")
    return valid.groupBy(*by).agg(F.avg("salary").alias("avg_salary"))
