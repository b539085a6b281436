"""Units of text as rows: one row per word, character or sentence occurrence.

The text column is dropped right after ``explode`` so that only the unit and
the grouping columns travel into the aggregation that follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textyard.functions.tokens import characters, sentences, tokenize


def words(
    df: DataFrame,
    tokenizer: str = "whitespace",
    col: str = "line",
    lowercase: bool = False,
    by: Sequence[str] = (),
    out: str = "word",
) -> DataFrame:
    """``by`` columns plus one ``out`` row per token of ``col``.

    With ``lowercase`` each token is lower-cased on its own with Unicode full
    case mapping (so its length may change, as for U+0130).
    """
    exploded = df.select(*by, F.explode(tokenize(F.col(col), tokenizer)).alias(out))
    if lowercase:
        exploded = exploded.withColumn(out, F.lower(out))
    return exploded


def positioned_words(
    df: DataFrame, tokenizer: str = "delimited", col: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """``keep`` columns plus ``pos`` (1-based index in the line) and ``word``."""
    return df.select(*keep, F.posexplode(tokenize(F.col(col), tokenizer)).alias("p", "word")).select(
        *keep, (F.col("p") + 1).cast("int").alias("pos"), "word"
    )


def chars(df: DataFrame, keep: str = "non_space", col: str = "line", by: Sequence[str] = (), out: str = "ch") -> DataFrame:
    """``by`` columns plus one ``out`` row per character (code point) of ``col``."""
    return df.select(*by, F.explode(characters(F.col(col), keep)).alias(out))


def sentence_pieces(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``pos`` (1-based order in the line) and ``sentence``."""
    return df.select(*keep, F.posexplode(sentences(F.col(col))).alias("p", "sentence")).select(
        *keep, (F.col("p") + 1).cast("int").alias("pos"), "sentence"
    )
