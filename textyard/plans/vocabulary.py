"""What the words of the corpus have to do with each other and with time.

Words are compared without case, punctuation and byte order marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textyard.functions.text import utc_date
from textyard.functions.tokens import tokenize
from textyard.plans.sql import FULL_LOWER, LINES_CTE, NO_PUNCT_TOKENS, fill
from textyard.sources.lines import distinct_lines, earliest_deliveries
from textyard.sources.tables import read_table

#: Chi-squared with one degree of freedom passes this once in a thousand times by chance.
SIGNIFICANT = 10.83
#: A word is suspect if one that differs in a single edit is so many times as frequent.
TIMES_AS_FREQUENT = 100

_LINE = ["file_id", "byte_offset", "line"]


def plain_words(line: str = "line") -> Column:
    """Lower-cased words of a line in order, without punctuation and byte order marks."""
    return tokenize(F.lower(F.regexp_replace(line, "[\\x{FEFF}\\p{Punct}]+", "")), "whitespace")


def log_likelihood(both: Column, first: Column, second: Column, everything: Column) -> Column:
    """Log-likelihood ratio of two events: seen together ``both`` times, each alone, and out of ``everything``."""
    cells = [
        (both, first, second),
        (first - both, first, everything - second),
        (second - both, everything - first, second),
        (everything - first - second + both, everything - first, everything - second),
    ]
    terms = [F.when(seen > 0, seen * F.ln(seen / (a.cast("double") * b / everything))).otherwise(0.0) for seen, a, b in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def word_pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that stand together far more often than chance: names, terms and set phrases.

    Pairs are counted inside the tasks before anything is shuffled, so pairs of
    frequent words cost a row per task. The counts are stored once, and the
    totals of each word are summed up from them.
    """
    lines = distinct_lines(read_table(spark, data_dir, "text_lines", _LINE))
    words = lines.select(plain_words().alias("words"))
    rest = F.greatest(F.size("words") - 1, F.lit(0))
    neighbours = F.arrays_zip(
        F.slice("words", F.lit(1), rest).alias("first_word"), F.slice("words", F.lit(2), rest).alias("second_word")
    )
    # A filter on the number of words, or inline() without _outer, would split every line into words once more.
    pairs = words.select(F.inline_outer(neighbours)).where("second_word IS NOT NULL")
    pairs = pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("n")).checkpoint()
    starts = pairs.groupBy("first_word").agg(F.sum("n").alias("n_first"))
    ends = pairs.groupBy("second_word").agg(F.sum("n").alias("n_second"))
    known = pairs.where("n > 1").join(starts, "first_word").join(ends, "second_word")
    known = known.withColumn("n_all", pairs.agg(F.sum("n")).scalar())
    score = log_likelihood(*map(F.col, ("n", "n_first", "n_second", "n_all")))
    more = F.col("n") > F.col("n_first").cast("double") * F.col("n_second") / F.col("n_all")
    return known.where(more).select("first_word", "second_word", "n", score.alias("score")).where(F.col("score") > SIGNIFICANT)


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks in which a word arrived unusually often: new topics, and recurring errors in logs.

    A week is high if it holds the word more often than its share of all words
    lets expect, by more than chance explains. Neighbouring high weeks are one burst.
    """
    lines = earliest_deliveries(read_table(spark, data_dir, "text_lines", [*_LINE, "loaded_at"]).where("line IS NOT NULL"))
    week = F.trunc(utc_date("loaded_at"), "week").alias("week")
    weekly = lines.select(week, F.explode(plain_words()).alias("word")).groupBy("word", "week").agg(F.count("*").alias("n"))
    words = weekly.groupBy("word").agg(F.sum("n").alias("n_word"))
    # One row per week, with the figure of all weeks beside it.
    weeks = weekly.groupBy("week").agg(F.sum("n").alias("n_week")).withColumn(
        "n_all", F.sum("n_week").over(Window.partitionBy())
    )
    known = weekly.join(words, "word").join(F.broadcast(weeks), "week")
    expected = F.col("n_word").cast("double") * F.col("n_week") / F.col("n_all")
    high = known.withColumn("expected", expected).where(
        (F.col("n") > F.col("expected"))
        & (log_likelihood(*map(F.col, ("n", "n_word", "n_week", "n_all"))) > SIGNIFICANT)
    )
    # Within a run, the week and its place in the order grow alike.
    run = F.date_sub("week", 7 * F.row_number().over(Window.partitionBy("word").orderBy("week")))
    return (
        high.withColumn("run", run)
        .groupBy("word", "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.sum("n").alias("n"),
            F.sum("expected").alias("expected"),
        )
        .drop("run")
    )


def _without_one(word: str) -> Column:
    """``word`` as it is and without each of its letters: what remains, and the place and letter left out."""

    def shortened(place: Column) -> Column:
        rest = F.concat(F.substring(word, F.lit(1), place - 1), F.substring(word, place + 1, F.length(word)))
        return F.struct(rest.alias("rest"), place.alias("place"), F.substring(word, place, F.lit(1)).alias("letter"))

    whole = F.struct(F.col(word).alias("rest"), F.lit(0).alias("place"), F.lit("").alias("letter"))
    return F.array_prepend(F.transform(F.sequence(F.lit(1), F.length(word)), shortened), whole)


def misspelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that are probably misspelled, each with the frequent word that was probably meant.

    Words that are one edit apart agree once at most one letter is left out of
    either. So words meet on what then remains, instead of being compared with
    each other, and the places and letters left out tell whether it is one edit.
    """
    lines = distinct_lines(read_table(spark, data_dir, "text_lines", _LINE))
    words = lines.select(F.explode(plain_words()).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    words = words.where(F.col("word").rlike(r"\A\p{L}+\z"))
    frequent = words.where(F.col("n") >= TIMES_AS_FREQUENT)
    # No word much longer than the frequent ones can be close to one, however long it is.
    longest = frequent.agg(F.max(F.length("word"))).scalar()
    meant = frequent.select(F.col("word").alias("suggestion"), F.col("n").alias("n_suggestion"))
    meant = meant.select("*", F.inline(_without_one("suggestion")))
    meant = meant.withColumnsRenamed({"place": "its_place", "letter": "its_letter"})
    found = words.where(F.length("word") <= longest + 1).select("word", "n", F.inline(_without_one("word")))
    apart = F.abs(F.col("place") - F.col("its_place"))
    inserted = (F.col("place") == 0) != (F.col("its_place") == 0)
    replaced = (F.col("place") > 0) & (apart == 0)
    swapped = (F.col("place") > 0) & (F.col("its_place") > 0) & (apart == 1) & (F.col("letter") == F.col("its_letter"))
    close = found.join(meant, "rest").where(
        (F.col("word") != F.col("suggestion"))
        & (F.col("n_suggestion") >= TIMES_AS_FREQUENT * F.col("n"))
        & (inserted | replaced | swapped)
    )
    best = F.min(F.struct((-F.col("n_suggestion")).alias("less"), "suggestion")).alias("best")
    return close.groupBy("word", "n").agg(best).select("word", "n", "best.suggestion", (-F.col("best.less")).alias("n_suggestion"))


_PLAIN = fill(NO_PUNCT_TOKENS, "replace(line, chr(65279), '')")


def _llr(both: str, first: str, second: str, everything: str) -> str:
    cells = [
        (both, first, second),
        (f"({first} - {both})", first, f"({everything} - {second})"),
        (f"({second} - {both})", f"({everything} - {first})", second),
        (f"({everything} - {first} - {second} + {both})", f"({everything} - {first})", f"({everything} - {second})"),
    ]
    terms = (f"CASE WHEN {o} > 0 THEN {o} * ln({o} / ({a}::DOUBLE * {b} / {everything})) ELSE 0 END" for o, a, b in cells)
    return f"2 * ({' + '.join(terms)})"


WORD_PAIR_ASSOCIATION_SQL = f"""WITH {LINES_CTE},
split AS (SELECT file_id, byte_offset, {_PLAIN} AS t FROM lines),
words AS (SELECT file_id, byte_offset, generate_subscripts(t, 1) AS i, unnest(t) AS t FROM split),
neighbours AS (
  SELECT {fill(FULL_LOWER, "t")} AS a,
         lead({fill(FULL_LOWER, "t")}) OVER (PARTITION BY file_id, byte_offset ORDER BY i) AS b FROM words
),
pairs AS (SELECT a, b, count(*) AS n FROM neighbours WHERE b IS NOT NULL GROUP BY a, b),
known AS (
  SELECT *, sum(n) OVER (PARTITION BY a)::BIGINT AS s, sum(n) OVER (PARTITION BY b)::BIGINT AS e, sum(n) OVER ()::BIGINT AS m
  FROM pairs
),
scored AS (SELECT *, {_llr("n", "s", "e", "m")} AS score FROM known WHERE n > 1 AND n > s::DOUBLE * e / m)
SELECT a AS first_word, b AS second_word, n, score FROM scored WHERE score > {SIGNIFICANT}"""

WORD_BURSTS_SQL = f"""WITH lines AS (
  SELECT file_id, byte_offset, any_value(line) AS line, min(loaded_at) AS loaded_at
  FROM text_lines WHERE line IS NOT NULL GROUP BY file_id, byte_offset
),
split AS (SELECT date_trunc('week', loaded_at)::DATE AS week, unnest({_PLAIN}) AS t FROM lines),
weekly AS (SELECT {fill(FULL_LOWER, "t")} AS word, week, count(*) AS n FROM split GROUP BY 1, 2),
known AS (
  SELECT *, sum(n) OVER (PARTITION BY word)::BIGINT AS s, sum(n) OVER (PARTITION BY week)::BIGINT AS w, sum(n) OVER ()::BIGINT AS m
  FROM weekly
),
high AS (
  SELECT *, s::DOUBLE * w / m AS expected, week - 7 * row_number() OVER (PARTITION BY word ORDER BY week)::INTEGER AS run
  FROM known WHERE n > s::DOUBLE * w / m AND {_llr("n", "s", "w", "m")} > {SIGNIFICANT}
)
SELECT word, min(week) AS first_week, max(week) AS last_week, sum(n)::BIGINT AS n, sum(expected) AS expected
FROM high GROUP BY word, run"""

MISSPELLED_WORDS_SQL = f"""WITH {LINES_CTE},
split AS (SELECT unnest({_PLAIN}) AS t FROM lines),
counted AS (SELECT {fill(FULL_LOWER, "t")} AS word, count(*) AS n FROM split GROUP BY 1),
words AS (SELECT * FROM counted WHERE regexp_full_match(word, '\\p{{L}}+')),
close AS (
  SELECT a.word, a.n, b.word AS suggestion, b.n AS n_suggestion FROM words a
  JOIN words b ON b.n >= {TIMES_AS_FREQUENT} * a.n AND a.word <> b.word AND abs(length(a.word) - length(b.word)) <= 1
  WHERE EXISTS (
    SELECT 1 FROM range(1, length(a.word) + 2) p(i) WHERE
      left(a.word, i - 1) = left(b.word, i - 1) AND (
        substr(a.word, i + 1) = substr(b.word, i + 1) AND length(a.word) = length(b.word)
        OR substr(a.word, i + 1) = substr(b.word, i) AND i <= length(a.word)
        OR substr(a.word, i) = substr(b.word, i + 1) AND i <= length(b.word)
        OR substr(a.word, i, 1) = substr(b.word, i + 1, 1) AND substr(a.word, i + 1, 1) = substr(b.word, i, 1)
           AND substr(a.word, i + 2) = substr(b.word, i + 2) AND i < length(a.word) AND i < length(b.word)
      )
  )
)
SELECT word, n, suggestion, n_suggestion FROM close
QUALIFY row_number() OVER (PARTITION BY word ORDER BY n_suggestion DESC, suggestion) = 1"""
