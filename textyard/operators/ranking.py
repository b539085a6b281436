"""Top-k rankings and extremes with explicit tie rules.

Four tie rules occur:

* one row per distinct count, the greatest word holding it (``top_distinct_counts``);
* all tied rows, duplicates kept (``extreme`` without ``distinct``);
* all tied rows, distinct (``extreme(..., distinct=True)``);
* one row, the smallest key winning a tie (``first_by``), and a true top-k
  with a deterministic tie-breaker (``top_k``).

Extremes are found with a global aggregate (one row per task reaches the
final aggregation) followed by a broadcast semi-join of that single row, so
tied rows stay where they are instead of funnelling into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textyard.functions.tokens import token_count
from textyard.operators.counts import word_count, word_length_histogram
from textyard.operators.words import words


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extreme(df: DataFrame, measure: str, fn: str = "max", by: Sequence[str] = (), distinct: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``measure`` equals the ``fn`` (max or min) of their group.

    Without ``by`` the aggregate is a single row, so broadcasting it is
    bounded by construction. With ``by`` the per-group extremes are joined
    null-safely on the group columns and Spark chooses the join strategy from
    their measured size.
    """
    agg = {"max": F.max, "min": F.min}[fn]
    best = df.groupBy(*by).agg(agg(measure).alias("_best"))
    if by:
        # Group columns are renamed on the aggregate side so the self-join condition is unambiguous.
        best = best.select(*[F.col(c).alias(f"_g_{c}") for c in by], "_best")
        cond = [df[c].eqNullSafe(best[f"_g_{c}"]) for c in by] + [df[measure] == best["_best"]]
        out = df.join(best, cond, "left_semi")
    else:
        out = df.join(F.broadcast(best), df[measure] == best["_best"], "left_semi")
    return out.distinct() if distinct else out


def top_distinct_counts(
    counts: DataFrame, n: int, word: str = "word", count: str = "n", by: Sequence[str] = ()
) -> DataFrame:
    """The ``n`` greatest distinct counts, each with the greatest word (byte order) holding it.

    Returns ``(by..., word, count)`` ordered by count descending; other words
    that share a count are not returned. One pass over the counts: each task
    reduces its words to one row per distinct count before the shuffle, and
    the final top-n runs over distinct counts only (per ``by`` group).
    """
    per_count = counts.groupBy(*by, count).agg(F.max(word).alias(word))
    if by:
        top = top_k(per_count, n, [F.desc(count)], by)
        return top.select(*by, word, count)
    return per_count.orderBy(F.desc(count)).limit(n).select(word, count)


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per ``by`` group in ``order``, numbered ``rank`` from 1.

    Ties in ``order`` must be broken by the caller (for example by word) so
    the result is deterministic. Per group, Spark plans a per-task group limit
    before the shuffle, so each task sends at most ``k`` rows per group even
    when one group holds most of the data. Without groups, each task keeps its
    own first ``k`` rows and only those are merged; the numbering then runs
    over at most ``k`` rows.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def first_by(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row of ``df`` in ``order`` (a per-task top-1, then a final pick)."""
    return df.orderBy(*order).limit(1)


def sort_by_key(df: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Order rows by ``key``; ``as_text`` orders a number by its decimal text (1, 10, 2)."""
    k = _col(key).cast("string") if as_text else _col(key)
    return df.orderBy(k)


# --- rankings over a text column ---------------------------------------------------------------


def _token_lengths(df: DataFrame, tokenizer: str, col: str, by: Sequence[str]) -> DataFrame:
    return words(df, tokenizer, col, False, by).withColumn("length", F.length("word").cast("int"))


def top_words(
    df: DataFrame, n: int = 3, tokenizer: str = "whitespace_raw", lowercase: bool = False, col: str = "line",
    by: Sequence[str] = (),
) -> DataFrame:
    """``(by..., word, n)``: the ``n`` greatest distinct word counts, the greatest word for each."""
    return top_distinct_counts(word_count(df, tokenizer, lowercase, col, by), n, by=by)


def longest_word_occurrences(
    df: DataFrame, tokenizer: str = "alnum", col: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """``(by..., word)``: every occurrence of the longest tokens, duplicates and case kept."""
    return extreme(_token_lengths(df, tokenizer, col, by), "length", "max", by).select(*by, "word")


def longest_words(df: DataFrame, tokenizer: str = "no_punct", col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., word, length)``: the distinct longest tokens, case-sensitive."""
    return extreme(_token_lengths(df, tokenizer, col, by), "length", "max", by, distinct=True)


def shortest_words(df: DataFrame, tokenizer: str = "delimited", col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., word, length)``: the distinct shortest tokens, case-sensitive."""
    return extreme(_token_lengths(df, tokenizer, col, by), "length", "min", by, distinct=True)


def longest_lines(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., line, length)``: the distinct lines of greatest untrimmed length."""
    lines = df.select(*by, F.col(col).alias("line"), F.length(col).cast("int").alias("length"))
    return extreme(lines, "length", "max", by, distinct=True)


def line_with_most_words(
    df: DataFrame, tokenizer: str = "delimited", col: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """``(by..., line, n_words)``: the line with the most tokens; the smallest text wins a tie.

    Lines without tokens are never chosen. With ``by``, one line per group.
    """
    lines = df.select(*by, F.col(col).alias("line"), token_count(col, tokenizer).cast("int").alias("n_words"))
    order = [F.desc("n_words"), F.asc("line")]
    candidates = lines.where(F.col("n_words") > 0)
    if by:
        return top_k(candidates, 1, order, by).drop("rank")
    return first_by(candidates, order)


def most_common_word_length(
    df: DataFrame, tokenizer: str = "delimited", col: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """``(by..., length, n)``: every most frequent token length with its count (ties kept)."""
    return extreme(word_length_histogram(df, tokenizer, False, col, by), "n", "max", by)
