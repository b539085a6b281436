"""Which of the current text files are about the same things."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.operators.similar import most_similar
from textyard.operators.versions import current_text_files
from textyard.plans.arrivals import CURRENT_FILES_CTE
from textyard.plans.sql import FULL_LOWER, NO_PUNCT_TOKENS, fill
from textyard.plans.vocabulary import plain_words
from textyard.sources.lines import join_files
from textyard.sources.tables import read_table


def related_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every current text file, the five others that are most similar to it.

    A word weighs the more, the more often the file has it and the fewer files
    have it at all. Words that every file has say nothing, and a file with no
    other words is related to none.
    """
    current = current_text_files(read_table(spark, data_dir, "input_files")).select("file_id")
    delivered = read_table(spark, data_dir, "text_lines", ["file_id", "byte_offset", "line"]).where("line IS NOT NULL")
    words = join_files(delivered, current).distinct().select("file_id", F.explode(plain_words()).alias("word"))
    per_file = words.groupBy("file_id", "word").agg(F.count("*").alias("n")).checkpoint()
    n_files = per_file.agg(F.count_distinct("file_id")).scalar()
    telling = per_file.groupBy("word").agg(F.count("*").alias("n_files")).where(F.col("n_files") < n_files)
    weight = F.col("n") * F.ln(n_files / F.col("n_files"))
    return most_similar(per_file.join(telling, "word").select("file_id", "word", weight.alias("weight")))


RELATED_FILES_SQL = f"""WITH {CURRENT_FILES_CTE},
lines AS (
  SELECT file_id, byte_offset, any_value(line) AS line FROM text_lines
  WHERE line IS NOT NULL AND file_id IN (SELECT file_id FROM cur) GROUP BY 1, 2
),
split AS (SELECT file_id, unnest({fill(NO_PUNCT_TOKENS, "replace(line, chr(65279), '')")}) AS t FROM lines),
counted AS (SELECT file_id, {fill(FULL_LOWER, "t")} AS word, count(*) AS n FROM split GROUP BY 1, 2),
weighted AS (
  SELECT file_id, word, n * ln((SELECT count(DISTINCT file_id) FROM counted) / count(*) OVER (PARTITION BY word)) AS w
  FROM counted
),
norms AS (SELECT file_id, sqrt(sum(w * w)) AS norm FROM weighted GROUP BY 1),
pairs AS (
  SELECT a.file_id, b.file_id AS related_file_id, sum(a.w * b.w) AS dot
  FROM weighted a JOIN weighted b ON a.word = b.word AND a.file_id <> b.file_id AND a.w > 0 AND b.w > 0 GROUP BY 1, 2
),
scored AS (
  SELECT p.file_id, related_file_id, round(dot / a.norm / b.norm, 6) AS similarity
  FROM pairs p JOIN norms a ON p.file_id = a.file_id JOIN norms b ON p.related_file_id = b.file_id
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY similarity DESC, related_file_id)::INTEGER AS rank,
       related_file_id, similarity
FROM scored WHERE similarity > 0 QUALIFY rank <= 5"""
