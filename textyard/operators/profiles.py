"""Text profiles: several statistics of a group of lines in one pass.

Per-line measures (tokens, token characters, sentences, whitespace) are
computed once per line and summed per group; the distinct-word count is a
separate distributed distinct. Both results have one row per group and are
joined on the group columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textyard.functions import text as T
from textyard.functions.tokens import token_count
from textyard.operators.counts import distinct_word_count


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    """Join two per-group results on ``by``, treating NULL group values as equal."""
    if not by:
        raise ValueError("join_groups needs at least one group column")
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in by]
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{c}" for c in by])


def line_stats(lines: DataFrame, by: Sequence[str], col: str = "line") -> DataFrame:
    """``(by..., n_lines, n_words, token_chars, n_sentences, n_whitespace)`` per group."""
    per_line = lines.select(
        *by,
        token_count(col, "whitespace").alias("w"),
        T.whitespace_token_chars(col).alias("c"),
        T.sentence_count(col).alias("s"),
        T.whitespace_count(col).alias("ws"),
    )
    return per_line.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("w").alias("n_words"),
        F.sum("c").alias("token_chars"),
        F.sum("s").alias("n_sentences"),
        F.sum("ws").alias("n_whitespace"),
    )


def text_profile(lines: DataFrame, by: Sequence[str], col: str = "line") -> DataFrame:
    """``(by..., n_lines, n_words, avg_word_length, n_sentences, n_whitespace, n_distinct)``.

    One row per group that has at least one line. ``n_distinct`` counts
    distinct lower-cased ASCII-letter runs plus the empty word when a line
    has no ASCII letter.
    """
    stats = line_stats(lines, by, col).withColumn(
        "avg_word_length", F.try_divide(F.col("token_chars").cast("double"), F.col("n_words"))
    )
    distinct = distinct_word_count(lines, col=col, by=by)
    return join_groups(stats, distinct, by).select(
        *by, "n_lines", "n_words", "avg_word_length", "n_sentences", "n_whitespace", "n_distinct"
    )
