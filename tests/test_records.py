"""Record parsing: salary lines and word-count result lines."""

from __future__ import annotations

import math

from tests.conftest import lines_df
from textyard.functions.records import count_line_fields, salary_fields
from textyard.operators import means

# Each pair is a record line and the salary it yields; None means the line is rejected.
# The lines, malformed ones included, are made up for the test.
SALARY_CASES = [
    ("a,10", 10.0), ("b, 20 ", 20.0), ("c,30,,", 30.0), (",50", 50.0), ("f,1e2", 100.0),
    ("g,7d", 7.0), ("h,-7", -7.0), ("p,0x1p3", 8.0), ("q,.5f", 0.5), ("r,+3.", 3.0),
    ("d,40,x", None), ("e,", None), ("name,salary", None), ('"l,m",5', None), ("", None),
    ("j,inf", None), ("n,nan", None), ("s,$1,000", None), ("t;5", None), ("u\t5", None),
    ("v,1 000", None), ("w,1e", None), ("x,0x1.8", None), (None, None),
]


def test_salary_lines(spark):
    df = lines_df(spark, [c[0] for c in SALARY_CASES])
    got = [r.f for r in df.select(salary_fields("line").alias("f")).collect()]
    assert [g.salary for g in got] == [c[1] for c in SALARY_CASES]
    assert [g.valid for g in got] == [c[1] is not None for c in SALARY_CASES]


def test_salary_names_are_kept_as_split(spark):
    df = lines_df(spark, ["  Ann Lee ,5", ",7"])
    assert [r.f.name for r in df.select(salary_fields("line").alias("f")).collect()] == ["Ann Lee ", ""]


def test_average_salary_of_fixture_lines(spark):
    lines = ["a,10", "b, 20 ", "c,30,,", ",50", "f,1e2", "g,7d", "h,-7", "d,40,x", "e,", "name,salary",
             '"l,m",5', "", "j,inf", "n,nan"]
    recs = means.parse_salaries(lines_df(spark, lines))
    assert means.average_salary(recs).first()[0] == 30.0


def test_nan_and_infinity_are_accepted(spark):
    nan = means.parse_salaries(lines_df(spark, ["a,10", "i,NaN"]))
    assert math.isnan(means.average_salary(nan).first()[0])
    inf = means.parse_salaries(lines_df(spark, ["a,10", "k,Infinity", "m,-Infinity"]))
    assert math.isnan(means.average_salary(inf).first()[0])
    pos = means.parse_salaries(lines_df(spark, ["a,10", "k,+Infinity"]))
    assert means.average_salary(pos).first()[0] == math.inf


def test_average_salary_of_nothing_is_null(spark):
    recs = means.parse_salaries(lines_df(spark, ["name,salary", ""]))
    assert means.average_salary(recs).first()[0] is None


# Result lines, well-formed and broken, made up for the test.
COUNT_CASES = [
    ("the\t5", ("the", 5)), ("\t57", ("", 57)), ('"q\t3', ('"q', 3)), ("a\tb\t2", ("a\tb", 2)),
    ("big\t-1294967296", ("big", -1294967296)), ("max\t9223372036854775807", ("max", 9223372036854775807)),
    ("over\t9223372036854775808", None), ("plus\t+4", None), ("sp\t 4", None), ("cr\t4\r", None),
    ("notab 4", None), ("empty\t", None), ("cut\t12x", None), ("twenty\t12345678901234567890", None),
]


def test_count_lines(spark):
    df = lines_df(spark, [c[0] for c in COUNT_CASES])
    got = [r.f for r in df.select(count_line_fields("line").alias("f")).collect()]
    assert [(g.word, g.n) if g.valid else None for g in got] == [c[1] for c in COUNT_CASES]
