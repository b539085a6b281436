"""Parsers for delimited record lines, as Column expressions.

``name,salary`` lines follow the rules of a Java ``trim`` / ``split(",")`` /
``Double.parseDouble`` pipeline; ``word<TAB>count`` lines are the output format
of the word-count jobs. Both parse without exceptions, so a malformed line is
flagged instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textyard.functions import patterns as P
from textyard.functions.tokens import as_column


def strip_control(c: str | Column) -> Column:
    """Remove characters U+0000-U+0020 from both ends."""
    return F.regexp_replace(as_column(c), P.EDGE_CONTROL, "")


def salary_fields(c: str | Column) -> Column:
    """``struct<valid, name, salary>`` for one ``name,salary`` line.

    The line is stripped, trailing commas are removed and the rest is split on
    commas. It is valid when exactly two fields remain and the stripped second
    field is in full a Java floating-point literal. Names are kept as split.
    NULL lines are invalid.
    """
    stripped = strip_control(c)
    body = F.regexp_replace(stripped, P.TRAILING_COMMAS, "")
    parts = F.split(body, ",", -1)
    raw_salary = strip_control(F.get(parts, 1))
    valid = F.coalesce(
        as_column(c).isNotNull()
        & (F.length(stripped) > 0)
        & (F.size(parts) == 2)
        & raw_salary.rlike(P.FLOAT_LITERAL),
        F.lit(False),
    )
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.get(parts, 0)).alias("name"),
        F.when(valid, raw_salary.try_cast("double")).alias("salary"),
    )


def count_line_fields(c: str | Column) -> Column:
    """``struct<valid, word, n>`` for one ``word<TAB>count`` line.

    The word is everything before the last tab and may be empty or hold any
    character; the count is ``-?[0-9]{1,19}`` and must fit a BIGINT.
    """
    c = as_column(c)
    matches = c.rlike(P.COUNT_LINE)
    n = F.when(matches, F.regexp_extract(c, P.COUNT_LINE, 2).try_cast("long"))
    valid = F.coalesce(n.isNotNull(), F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.regexp_extract(c, P.COUNT_LINE, 1)).alias("word"),
        F.when(valid, n).alias("n"),
    )
