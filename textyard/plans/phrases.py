"""A stored index of where every word stands in the current text files, to find phrases without reading the text.

The index is a Parquet table in buckets by word, sorted by word within its
files. A search reads the buckets of the phrase's words only, and of these the
row groups that can hold the word.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textyard.operators.versions import current_text_files
from textyard.plans.sql import FULL_LOWER, NO_PUNCT_TOKENS, fill
from textyard.plans.vocabulary import plain_words
from textyard.sources.lines import LINE_KEY, join_files
from textyard.sources.tables import read_table, state_location

BUCKETS = 256
_INDEX = "word string, file_id long, byte_offset long, positions array<long>, bucket int"


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _first_places(words: str) -> Column:
    """Where another word begins in sorted ``words(word, position)``, from 0."""
    begins = F.transform(words, lambda x, i: F.when((i == 0) | (x.word != F.get(words, i - 1).word), i))
    return F.filter(begins, lambda i: i.isNotNull())


def _gathered(words: str, firsts: str) -> Column:
    """``(word, positions)`` of each distinct word of sorted ``words``, which begin at ``firsts``."""

    def one(first: Column, i: Column) -> Column:
        end = F.coalesce(F.get(firsts, i + 1), F.size(words))
        return F.struct(F.get(words, first).word.alias("word"), F.slice(words, first + 1, end - first).position.alias("positions"))

    return F.transform(firsts, one)


def word_positions(lines: DataFrame) -> DataFrame:
    """``(word, file_id, byte_offset, positions)`` from ``lines(file_id, byte_offset, line, chunk)``, each line once.

    Words are numbered from 1 through the whole file, so neighbours have
    neighbouring numbers across line ends too. The numbers are summed up per
    chunk of a file first, so a file with very many lines is spread over tasks.
    The places of a word are gathered within its line, so no word is sent
    anywhere before the index is stored.
    """
    counted = lines.select(*LINE_KEY, "chunk", plain_words().alias("words"))
    sizes = counted.groupBy("file_id", "chunk").agg(F.sum(F.size("words")).alias("n_words"))
    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_id", "chunk", F.coalesce(F.sum("n_words").over(before), F.lit(0)).alias("chunk_start"))
    above = Window.partitionBy("file_id", "chunk").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("above", F.coalesce(F.sum(F.size("words")).over(above), F.lit(0)))
    start = F.col("chunk_start") + F.col("above") + 1
    numbered = F.transform("words", lambda word, i: F.struct(word.alias("word"), (start + i).alias("position")))
    # inline() without _outer would evaluate all of this once more, to leave out lines without words.
    return (
        placed.join(starts, ["file_id", "chunk"])
        .select(*LINE_KEY, F.array_sort(numbered).alias("sorted"))
        .select("*", _first_places("sorted").alias("firsts"))
        .select(*LINE_KEY, F.inline_outer(_gathered("sorted", "firsts")))
        .where("word IS NOT NULL")
        .select("word", *LINE_KEY, "positions")
    )


def store_index(positions: DataFrame, table: str) -> None:
    """Write the rows of :func:`word_positions` as a new table at ``table``."""
    bucketed = positions.withColumn("bucket", _bucket(F.col("word")))
    # Words of one bucket may be many, so the files of a bucket are cut by word and file.
    bucketed.repartitionByRange("bucket", "word", "file_id").sortWithinPartitions("bucket", "word", "file_id", "byte_offset").write.partitionBy(
        "bucket"
    ).parquet(table, compression="zstd")


def look_up(spark: SparkSession, table: str, word: str) -> DataFrame:
    """The index rows of one word, given as it is stored (lower-cased, without punctuation)."""
    bucket = spark.range(1).select(_bucket(F.lit(word))).first()[0]
    return spark.read.schema(_INDEX).parquet(table).where((F.col("bucket") == bucket) & (F.col("word") == word)).drop("bucket")


def find_phrase(spark: SparkSession, table: str, phrase: str) -> DataFrame:
    """``(file_id, byte_offset, position)`` of the first word of every place of ``phrase``, from the index alone."""
    words = spark.createDataFrame([(phrase,)], "line string").select(plain_words()).first()[0]
    if not words:
        raise ValueError("the phrase has no words")

    def starts(i: int) -> DataFrame:
        found = look_up(spark, table, words[i]).select(*LINE_KEY, F.explode("positions").alias("position"))
        found = found.withColumn("position", F.col("position") - i)
        return found if i == 0 else found.select("file_id", "position")

    return reduce(lambda a, b: a.join(b, ["file_id", "position"], "left_semi"), map(starts, range(len(words)))).select(
        *LINE_KEY, "position"
    )


def phrase_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the current text files anew and return the stored index."""
    current = current_text_files(read_table(spark, data_dir, "input_files")).select("file_id")
    lines = read_table(spark, data_dir, "text_lines", [*LINE_KEY, "line"]).where("line IS NOT NULL")
    table = os.path.join(state_location(spark, "phrase_positions", data_dir), uuid.uuid4().hex)
    store_index(word_positions(join_files(lines, current).distinct()), table)
    return spark.read.schema(_INDEX).parquet(table).select("word", *LINE_KEY, "positions")


PHRASE_POSITIONS_SQL = f"""WITH current AS (
  SELECT file_id FROM input_files WHERE kind = 'text'
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) = 1
),
lines AS (
  SELECT file_id, byte_offset, any_value(line) AS line FROM text_lines
  WHERE line IS NOT NULL AND file_id IN (SELECT file_id FROM current) GROUP BY file_id, byte_offset
),
split AS (SELECT file_id, byte_offset, {fill(NO_PUNCT_TOKENS, "replace(line, chr(65279), '')")} AS t FROM lines),
words AS (SELECT file_id, byte_offset, generate_subscripts(t, 1) AS i, unnest(t) AS t FROM split),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset, i) AS position FROM words
)
SELECT {fill(FULL_LOWER, "t")} AS word, file_id, byte_offset, list(position ORDER BY position) AS positions
FROM numbered GROUP BY 1, 2, 3"""
