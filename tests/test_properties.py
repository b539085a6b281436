"""Spark expressions against direct Python implementations on generated strings.

Strings are drawn from an alphabet of the characters that decide word, sentence
and record boundaries, so every rule meets its edge cases.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.conftest import lines_df
from textyard.functions import text as T
from textyard.functions.records import count_line_fields, salary_fields
from textyard.functions.tokens import tokenize

ALPHABET = [
    "a", "B", "z", "\u00e9", "\u03a3", "\u0130", "7", "0", ".", "!", "?", ",", "'", "-", "_",
    " ", "\t", "\u000b", "\u000c", "\r", "\u00a0", "\u2003", "\u2007", "\u202f", "\u3000", "\u001c",
    "\ufeff", "\U0001F600", "x", "e", "+", "d",
]
WS = " \t\n\x0b\x0c\r"
# The Java isWhitespace set: U+0009-U+000D, U+001C-U+0020, U+1680, U+2000-U+2006,
# U+2008-U+200A, U+2028, U+2029, U+205F, U+3000.
JAVA_WS = (
    {chr(c) for c in range(0x09, 0x0E)} | {chr(c) for c in range(0x1C, 0x21)} | {"\u1680"}
    | {chr(c) for c in range(0x2000, 0x2007)} | {chr(c) for c in range(0x2008, 0x200B)}
    | {"\u2028", "\u2029", "\u205f", "\u3000"}
)
PUNCT = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def _strings(n=400, seed=7):
    rnd = random.Random(seed)
    out = ["", " ", "\t", "..."]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 14))))
    return out


def ws_tokens(s):
    return [t for t in re.split(f"[{re.escape(WS)}]+", s) if t]


def raw_ws_tokens(s):
    toks = ws_tokens(s)
    lead = s == "" or (s[0] in WS and bool(toks))
    return [""] + toks if lead else toks


def delimited_tokens(s):
    return [t for t in re.split(r"[ \t\n\r\x0c]+", s) if t]


def alpha_raw(s):
    toks = re.findall(r"[A-Za-z]+", s)
    return toks if toks else [""]


def alnum(s):
    return ws_tokens("".join(c for c in s if c.isascii() and (c.isalnum() or c in WS)))


def no_punct(s):
    return ws_tokens("".join(c for c in s if c not in PUNCT))


def sentences(s):
    pieces = re.split(r"[.!?]", s)
    return [p.strip("".join(chr(i) for i in range(33))) for p in pieces if any(ord(c) > 32 for c in p)]


PYTHON_TOKENIZERS = {
    "whitespace": ws_tokens, "whitespace_raw": raw_ws_tokens, "delimited": delimited_tokens,
    "alpha_raw": alpha_raw, "alnum": alnum, "no_punct": no_punct,
}


def test_tokenizers_match_python(spark):
    strings = _strings()
    df = lines_df(spark, strings)
    cols = [tokenize("line", name).alias(name) for name in PYTHON_TOKENIZERS]
    for s, row in zip(strings, df.select("line", *cols).collect()):
        assert row.line == s
        for name, ref in PYTHON_TOKENIZERS.items():
            assert row[name] == ref(s), (name, s)


def test_line_measures_match_python(spark):
    strings = _strings(seed=11)
    df = lines_df(spark, strings).select(
        "line",
        T.sentence_count("line").alias("s"),
        T.whitespace_count("line").alias("w"),
        T.ascii_letter_count("line").alias("l"),
        T.whitespace_token_chars("line").alias("c"),
    )
    for s, row in zip(strings, df.collect()):
        assert row.s == len(sentences(s)), s
        assert row.w == sum(c in JAVA_WS for c in s), s
        assert row.l == sum(c.isascii() and c.isalpha() for c in s), s
        assert row.c == sum(len(t) for t in ws_tokens(s)), s


JAVA_FLOAT = re.compile(
    r"[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?\d+)[fFdD]?)"
)


def salary(line):
    if line is None:
        return None
    s = line.strip("".join(chr(i) for i in range(33)))
    if not s:
        return None
    parts = s.rstrip(",").split(",")
    if len(parts) != 2:
        return None
    f = parts[1].strip("".join(chr(i) for i in range(33)))
    if not JAVA_FLOAT.fullmatch(f):
        return None
    return float.fromhex(f.rstrip("fFdD")) if "x" in f.lower() else float(f.rstrip("fFdD"))


def test_salaries_match_python(spark):
    rnd = random.Random(3)
    pieces = ["a", "b c", "", " ", ",", "1", "2.5", "-3", "1e3", "7d", "0x1p2", "NaN", "inf", "Infinity", "+.5",
              "$4", "5.", "\t", "\r", "x"]
    lines = [None] + ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 6))) for _ in range(400)]
    got = lines_df(spark, lines).select(salary_fields("line").alias("f")).collect()
    for line, row in zip(lines, got):
        want = salary(line)
        if want is None:
            assert not row.f.valid, line
        else:
            assert row.f.valid, line
            assert row.f.salary == want or (want != want and row.f.salary != row.f.salary), line


def test_count_lines_match_python(spark):
    rnd = random.Random(5)
    pieces = ["w", "\t", "-", "1", "9", "0", " ", "\r", "+", '"', "x", "12345678901", "99999999999"]
    lines = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 8))) for _ in range(400)]
    got = lines_df(spark, lines).select(count_line_fields("line").alias("f")).collect()
    for line, row in zip(lines, got):
        m = re.fullmatch(r"(.*)\t(-?[0-9]{1,19})", line, flags=re.S)
        ok = bool(m) and -(2**63) <= int(m.group(2)) < 2**63
        assert row.f.valid == ok, line
        if ok:
            assert (row.f.word, row.f.n) == (m.group(1), int(m.group(2))), line


def test_lower_then_measure(spark):
    # Lower-casing happens per token, so a token's length may grow (U+0130).
    df = lines_df(spark, ["İx ΣΑΣ"]).select(F.explode(tokenize("line", "whitespace")).alias("w"))
    got = [(r.w, r.n) for r in df.select(F.lower("w").alias("w"), F.length(F.lower("w")).alias("n")).collect()]
    assert got == [("i̇x", 3), ("σας", 3)]
