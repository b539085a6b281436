"""Frequencies, histograms and global counts over text lines.

Every operator takes a DataFrame with a text column (``col``, default
``line``) and returns a lazy DataFrame. ``by`` names extra grouping columns
(a file, a language); empty ``by`` gives one global result. Grouped counts run
as partial + final hash aggregation, so a very frequent word is combined
inside each task before the shuffle and never concentrates in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textyard.functions import text as T
from textyard.functions.tokens import first_char, tokenize
from textyard.operators.words import chars, words


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., n)``: rows per distinct key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def word_count(
    df: DataFrame,
    tokenizer: str = "whitespace_raw",
    lowercase: bool = True,
    col: str = "line",
    by: Sequence[str] = (),
) -> DataFrame:
    """``(by..., word, n)``: occurrences of each distinct token.

    The default counts lower-cased raw whitespace tokens, so punctuation stays
    attached (``data`` and ``data.`` differ) and the empty token is a word.
    """
    return count_by(words(df, tokenizer, col, lowercase, by), [*by, "word"])


def words_starting_with(
    df: DataFrame, prefix: str = "a", tokenizer: str = "delimited", lowercase: bool = True,
    col: str = "line", by: Sequence[str] = (),
) -> DataFrame:
    """``(by..., word, n)`` for each distinct token that starts with ``prefix``."""
    w = words(df, tokenizer, col, lowercase, by)
    return count_by(w.where(F.col("word").startswith(prefix)), [*by, "word"])


def words_ending_with(
    df: DataFrame, suffix: str = "a", tokenizer: str = "delimited", lowercase: bool = True,
    col: str = "line", by: Sequence[str] = (),
) -> DataFrame:
    """``(by..., word, n)`` for each distinct token that ends with ``suffix``."""
    w = words(df, tokenizer, col, lowercase, by)
    return count_by(w.where(F.col("word").endswith(suffix)), [*by, "word"])


def initial_counts(
    df: DataFrame, tokenizer: str = "delimited", lowercase: bool = True, col: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """``(by..., initial, n)``: tokens per first character, whatever it is."""
    w = words(df, tokenizer, col, lowercase, by)
    return count_by(w.select(*by, first_char("word").alias("initial")), [*by, "initial"])


def vowel_consonant_counts(
    df: DataFrame, vowels: str = "aeiou", tokenizer: str = "delimited", lowercase: bool = True,
    col: str = "line", by: Sequence[str] = (),
) -> DataFrame:
    """``(by..., kind, n)``: ``vowel`` when a token starts with one of ``vowels``, else ``consonant``.

    A class without tokens has no row.
    """
    w = words(df, tokenizer, col, lowercase, by)
    kind = F.when(first_char("word").isin(*vowels), F.lit("vowel")).otherwise(F.lit("consonant"))
    return count_by(w.select(*by, kind.alias("kind")), [*by, "kind"])


def word_length_histogram(
    df: DataFrame, tokenizer: str = "delimited", lowercase: bool = True, col: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """``(by..., length, n)``: tokens per length in code points."""
    w = words(df, tokenizer, col, lowercase, by)
    return count_by(w.select(*by, F.length("word").cast("int").alias("length")), [*by, "length"])


def line_letter_histogram(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., letters, n)``: lines per number of ASCII letters; letterless lines are left out."""
    letters = T.ascii_letter_count(col).cast("int").alias("letters")
    return count_by(df.select(*by, letters).where(F.col("letters") > 0), [*by, "letters"])


def character_frequency(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., ch, n)``: case-sensitive count of every character except U+0020."""
    return count_by(chars(df, "non_space", col, by, "ch"), [*by, "ch"])


def letter_frequency(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., letter, n)``: Unicode letters, each lower-cased on its own.

    Letters are counted as written first and lower-cased afterwards, so the
    case mapping runs once per distinct letter instead of once per occurrence.
    """
    raw = count_by(chars(df, "letter", col, by, "ch"), [*by, "ch"])
    return raw.groupBy(*by, T.lower_first_char("ch").alias("letter")).agg(F.sum("n").alias("n"))


def line_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_lines)``: number of lines, blank ones included; 0 for no lines."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_lines"))


def sentence_count(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_sentences)``: sentence pieces over all lines, counted per line without explode."""
    return df.groupBy(*by).agg(F.coalesce(F.sum(T.sentence_count(col)), F.lit(0)).alias("n_sentences"))


def whitespace_count(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_whitespace)``: whitespace characters over all lines."""
    return df.groupBy(*by).agg(F.coalesce(F.sum(T.whitespace_count(col)), F.lit(0)).alias("n_whitespace"))


def distinct_word_count(
    df: DataFrame, tokenizer: str = "alpha_raw", lowercase: bool = True, col: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """``(by..., n_distinct)``: exact number of distinct tokens.

    Planned as a distributed distinct on ``(by, word)`` followed by a count,
    so no task ever holds the whole vocabulary.
    """
    w = words(df, tokenizer, col, lowercase, by)
    return w.groupBy(*by).agg(F.count_distinct("word").alias("n_distinct"))


def line_token_count(col: str = "line", tokenizer: str = "delimited"):
    """Column: tokens per line (helper for ranking lines)."""
    return F.size(tokenize(F.col(col), tokenizer)).cast("int")
