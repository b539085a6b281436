"""Word definitions on edge-case lines: each tokenizer, sentences and whitespace."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from textyard.functions import text as T
from textyard.functions.tokens import sentences, tokenize

# Lines with the tokens each tokenizer must give (before lower-casing).
CASES = [
    {"line": "", "whitespace": [], "whitespace_raw": [""], "delimited": [], "alpha_raw": [""], "alnum": [], "no_punct": [],
     "sentences": 0, "whitespace_chars": 0},
    {"line": "   ", "whitespace": [], "whitespace_raw": [], "delimited": [], "alpha_raw": [""], "alnum": [], "no_punct": [],
     "sentences": 0, "whitespace_chars": 3},
    {"line": "  Ab ab ", "whitespace": ["Ab", "ab"], "whitespace_raw": ["", "Ab", "ab"], "alpha_raw": ["Ab", "ab"],
     "whitespace_chars": 4},
    {"line": "don't re-use x2 café.", "whitespace": ["don't", "re-use", "x2", "café."],
     "alpha_raw": ["don", "t", "re", "use", "x", "caf"], "alnum": ["dont", "reuse", "x2", "caf"],
     "no_punct": ["dont", "reuse", "x2", "café"]},
    {"line": "123 ?!", "whitespace": ["123", "?!"], "alpha_raw": [""], "alnum": ["123"], "no_punct": ["123"], "sentences": 1},
    {"line": "a\u000bb", "whitespace": ["a", "b"], "delimited": ["a\u000bb"], "whitespace_chars": 1},
    {"line": "a\u00a0b\u2003c", "whitespace": ["a\u00a0b\u2003c"], "alpha_raw": ["a", "b", "c"], "alnum": ["abc"],
     "whitespace_chars": 1},
    {"line": "Pi is 3.14... ok?! ", "alnum": ["Pi", "is", "314", "ok"], "sentences": 3},
    {"line": ". . .", "whitespace": [".", ".", "."], "no_punct": [], "sentences": 0},
    # A tab before the first word also opens with the empty token.
    {"line": "\tword", "whitespace_raw": ["", "word"], "delimited": ["word"]},
    # A supplementary character is one character of a token.
    {"line": "a\U0001F600 b", "whitespace": ["a\U0001F600", "b"], "no_punct": ["a\U0001F600", "b"]},
]

TOKENIZERS = ["whitespace", "whitespace_raw", "delimited", "alpha_raw", "alnum", "no_punct"]


@pytest.mark.parametrize("tokenizer", TOKENIZERS)
def test_tokenizers(spark, tokenizer):
    cases = [c for c in CASES if tokenizer in c]
    df = lines_df(spark, [c["line"] for c in cases])
    got = [r.t for r in df.select(tokenize("line", tokenizer).alias("t")).collect()]
    assert got == [c[tokenizer] for c in cases]


def test_alpha_drops_empty_token(spark):
    df = lines_df(spark, ["", "123", "ab1cd"])
    got = [r.t for r in df.select(tokenize("line", "alpha").alias("t")).collect()]
    assert got == [[], [], ["ab", "cd"]]


def test_sentence_counts(spark):
    cases = [c for c in CASES if "sentences" in c]
    df = lines_df(spark, [c["line"] for c in cases])
    got = [r.n for r in df.select(T.sentence_count("line").alias("n")).collect()]
    assert got == [c["sentences"] for c in cases]


def test_sentence_pieces_are_stripped(spark):
    df = lines_df(spark, ["  Hello there.  How are you?\tFine ", "a . b"])
    got = [r.s for r in df.select(sentences("line").alias("s")).collect()]
    assert got == [["Hello there", "How are you", "Fine"], ["a ", "b"]]


def test_whitespace_counts(spark):
    cases = [c for c in CASES if "whitespace_chars" in c]
    df = lines_df(spark, [c["line"] for c in cases])
    got = [r.n for r in df.select(T.whitespace_count("line").alias("n")).collect()]
    assert got == [c["whitespace_chars"] for c in cases]


def test_whitespace_set(spark):
    counted = "\t\n\u000b\f\r\u001c\u001f \u1680\u2000\u2006\u2008\u200a\u2028\u2029\u205f\u3000"
    not_counted = "\u00a0\u2007\u202fx\u0085"
    df = lines_df(spark, [counted + not_counted])
    assert df.select(T.whitespace_count("line")).first()[0] == len(counted)


def test_full_case_mapping(spark):
    df = lines_df(spark, ["İ", "ΟΔΟΣ", "ΟΣ.", "Σ"])
    got = [r.w for r in df.select(F.lower("line").alias("w")).collect()]
    assert got == ["i̇", "οδος", "ος.", "σ"]
