"""Per-line measures as Column expressions.

Global counts (sentences, whitespace, letters, token lengths) are computed per
line with one regex call and summed, instead of exploding one row per unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textyard.functions import patterns as P
from textyard.functions.tokens import as_column


def sentence_count(c: str | Column) -> Column:
    """Number of sentence pieces in one line."""
    return F.regexp_count(as_column(c), F.lit(P.SENTENCE)).cast("long")


def whitespace_count(c: str | Column) -> Column:
    """Number of whitespace characters (Java ``isWhitespace`` set) in one line.

    Counted as the length lost when those characters are deleted, which needs
    no regular expression and builds no array.
    """
    c = as_column(c)
    return (F.length(c) - F.length(F.translate(c, P.WHITESPACE_CHARS, ""))).cast("long")


def ascii_letter_count(c: str | Column) -> Column:
    """Number of ASCII letters in one line."""
    return F.length(F.regexp_replace(as_column(c), P.NOT_ASCII_LETTERS, ""))


def whitespace_token_chars(c: str | Column) -> Column:
    """Total length, in code points, of the whitespace tokens of one line."""
    return F.length(F.translate(as_column(c), P.WS_CHARS, "")).cast("long")


def lower_first_char(c: str | Column) -> Column:
    """Lower-case one character on its own and keep the first code point."""
    return F.substring(F.lower(as_column(c)), 1, 1)


HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def utc_hour(c: str | Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(as_column(c))
    return F.timestamp_micros(F.floor(micros / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_column(c)) / F.lit(DAY_MICROS)).cast("int"))
