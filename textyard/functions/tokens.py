"""Tokenizers as Column expressions.

Each tokenizer maps a string column to an ``array<string>`` of tokens with a
single JVM regular-expression call, so tokenizing stays inside whole-stage code
generation and never leaves the JVM.

Tokenizer names:

``whitespace``      maximal runs of non-whitespace (space, tab, LF, VT, FF, CR).
``whitespace_raw``  ``whitespace`` preceded by one empty token when the line is
                    empty, or starts with whitespace and still holds a token.
``delimited``       maximal runs outside space, tab, LF, CR, FF (VT is kept).
``alpha_raw``       runs of ASCII letters; a line with none gives one ``""``.
``alpha``           runs of ASCII letters, no empty token.
``alnum``           delete everything but ASCII letters, digits and
                    whitespace, then take ``whitespace`` tokens.
``no_punct``        delete the 32 ASCII punctuation characters, then take
                    ``whitespace`` tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textyard.functions import patterns as P


def as_column(c: str | Column) -> Column:
    """A column name or a Column, as a Column."""
    return F.col(c) if isinstance(c, str) else c


def extract_all(c: str | Column, pattern: str) -> Column:
    """All non-overlapping matches of ``pattern`` in ``c``, left to right."""
    return F.regexp_extract_all(as_column(c), F.lit(pattern), 0)


def whitespace_tokens(c: str | Column) -> Column:
    return extract_all(c, P.WHITESPACE_TOKEN)


def raw_whitespace_tokens(c: str | Column) -> Column:
    c = as_column(c)
    tokens = whitespace_tokens(c)
    return F.when(c.rlike(P.RAW_LEADING_EMPTY), F.array_prepend(tokens, F.lit(""))).otherwise(tokens)


def delimited_tokens(c: str | Column) -> Column:
    return extract_all(c, P.DELIMITED_TOKEN)


def letter_tokens(c: str | Column) -> Column:
    return extract_all(c, P.LETTER_TOKEN)


def raw_letter_tokens(c: str | Column) -> Column:
    c = as_column(c)
    return F.when(c.rlike(P.ASCII_LETTER), letter_tokens(c)).otherwise(F.array(F.lit("")))


def alnum_tokens(c: str | Column) -> Column:
    return whitespace_tokens(F.regexp_replace(as_column(c), P.NOT_ALNUM_OR_WS, ""))


def no_punct_tokens(c: str | Column) -> Column:
    return whitespace_tokens(F.regexp_replace(as_column(c), P.ASCII_PUNCT, ""))


TOKENIZERS = {
    "whitespace": whitespace_tokens,
    "whitespace_raw": raw_whitespace_tokens,
    "delimited": delimited_tokens,
    "alpha_raw": raw_letter_tokens,
    "alpha": letter_tokens,
    "alnum": alnum_tokens,
    "no_punct": no_punct_tokens,
}

# Token patterns whose match count equals the token count, so a line's token
# count is one regex match count with no explode.
_COUNT_PATTERNS = {
    "whitespace": P.WHITESPACE_TOKEN,
    "delimited": P.DELIMITED_TOKEN,
    "alpha": P.LETTER_TOKEN,
}


def tokenize(c: str | Column, tokenizer: str) -> Column:
    """The token array of ``c`` under the named tokenizer."""
    try:
        return TOKENIZERS[tokenizer](c)
    except KeyError:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; choose from {sorted(TOKENIZERS)}") from None


def token_count(c: str | Column, tokenizer: str = "whitespace") -> Column:
    """Number of tokens in ``c``; a regex match count where one exists."""
    if tokenizer in _COUNT_PATTERNS:
        return F.regexp_count(as_column(c), F.lit(_COUNT_PATTERNS[tokenizer])).cast("long")
    return F.size(tokenize(c, tokenizer)).cast("long")


def characters(c: str | Column, keep: str = "non_space") -> Column:
    """Array of single characters (code points): all but U+0020, or only letters."""
    if keep == "non_space":
        return extract_all(c, P.NON_SPACE_CHAR)
    if keep == "letter":
        return extract_all(c, P.LETTER_CHAR)
    raise ValueError(f"unknown character class {keep!r}")


def sentences(c: str | Column) -> Column:
    """Sentence pieces of one line, each stripped of U+0000-U+0020 at both ends."""
    pieces = extract_all(c, P.SENTENCE)
    return F.transform(pieces, lambda s: F.regexp_replace(s, P.TRAILING_CONTROL, ""))


def first_char(c: str | Column) -> Column:
    """First code point of ``c``."""
    return F.substring(as_column(c), 1, 1)
