"""Salary-record jobs over ``salary_lines`` (``name,salary`` lines of records files).

Each line is validated where it is read; the de-duplicating shuffle on
``(file_id, byte_offset)`` then carries only the parsed fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textyard.functions.records import salary_fields, strip_control
from textyard.operators import approx, means
from textyard.operators.profiles import join_groups
from textyard.sources.lines import LINE_KEY, distinct_lines, join_files
from textyard.sources.tables import read_table


def salary_records(spark: SparkSession, data_dir: str, keep_null: bool = True, keep_line: bool = False) -> DataFrame:
    """``(file_id, byte_offset, valid, name, salary)``, one row per distinct record line.

    ``keep_line`` adds the raw ``line`` (for quarantine tables).
    """
    sl = read_table(spark, data_dir, "salary_lines", ["file_id", "byte_offset", "line"])
    if not keep_null:
        sl = sl.where(F.col("line").isNotNull())
    # Copies of a line are exact copies, so de-duplicating the parsed rows on
    # all their columns (a hash aggregation) leaves one row per line.
    parsed = sl.select(*LINE_KEY, "line", salary_fields("line").alias("f"))
    extra = ["line"] if keep_line else []
    return parsed.select(*LINE_KEY, *extra, "f.valid", "f.name", "f.salary").distinct()


def salary_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record line with whether it is valid; name and salary only for valid lines."""
    return salary_records(spark, data_dir)


def valid_and_rejected(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated records (with ``line``) into the clean table and the quarantine table."""
    return (
        records.where("valid").select(*LINE_KEY, "name", "salary"),
        records.where("NOT valid").select(*LINE_KEY, "line"),
    )


def average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all valid salaries (NaN spreads; NULL when no line is valid)."""
    return means.average_salary(salary_records(spark, data_dir, keep_null=False))


def average_salary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per records file: path, mean valid salary, valid and rejected line counts."""
    recs = salary_records(spark, data_dir)
    per_file = recs.groupBy("file_id").agg(
        F.avg(F.when(F.col("valid"), F.col("salary"))).alias("avg_salary"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("n_valid"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("n_rejected"),
    )
    files = read_table(spark, data_dir, "input_files", ["file_id", "path"])
    return join_groups(per_file, files, ["file_id"]).select(
        "file_id", "path", "avg_salary", "n_valid", "n_rejected"
    )


SALARY_QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the finite valid salaries."""
    recs = salary_records(spark, data_dir, keep_null=False)
    finite = recs.where(F.col("valid") & ~F.isnan("salary") & (F.abs("salary") != F.lit(float("inf"))))
    return approx.approx_quantiles(finite, "salary", SALARY_QUANTILES, "salary")


_STRIP = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_FLOAT = (
    r"^[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)$"
)

SALARY_RECORDS_CTE = f"""recs AS (
  SELECT file_id, byte_offset, any_value(line) AS line FROM salary_lines GROUP BY file_id, byte_offset
), s1 AS (
  SELECT file_id, byte_offset, line, {_STRIP.format(x='line')} AS s FROM recs
), s2 AS (
  SELECT *, string_split(regexp_replace(s, ',+$', ''), ',') AS parts FROM s1
), s3 AS (
  SELECT *, {_STRIP.format(x='parts[2]')} AS f2 FROM s2
), parsed AS (
  SELECT file_id, byte_offset, line,
         coalesce(line IS NOT NULL AND length(s) > 0 AND len(parts) = 2
                  AND regexp_matches(f2, '{_FLOAT}'), false) AS valid,
         parts[1] AS p1, f2
  FROM s3
), records AS (
  SELECT file_id, byte_offset, line, valid,
         CASE WHEN valid THEN p1 END AS name,
         CASE WHEN valid THEN TRY_CAST(regexp_replace(f2, '[fFdD]$', '') AS DOUBLE) END AS salary
  FROM parsed
)"""

SALARY_RECORD_VALIDATION_SQL = f"""WITH {SALARY_RECORDS_CTE}
SELECT file_id, byte_offset, valid, name, salary FROM records"""

AVERAGE_SALARY_SQL = f"""WITH {SALARY_RECORDS_CTE}
SELECT avg(salary)::DOUBLE AS avg_salary FROM records WHERE valid AND line IS NOT NULL"""

AVERAGE_SALARY_BY_FILE_SQL = f"""WITH {SALARY_RECORDS_CTE}
SELECT r.file_id, f.path, avg(CASE WHEN valid THEN salary END)::DOUBLE AS avg_salary,
       count(*) FILTER (WHERE valid) AS n_valid, count(*) FILTER (WHERE NOT valid) AS n_rejected
FROM records r LEFT JOIN input_files f ON r.file_id = f.file_id
GROUP BY r.file_id, f.path"""


def current_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid salary of each name, the one recorded before it, and the number of its records.

    Records are ordered by their file's upload, then by file and position. Only
    the last two of a name are ever sorted, however many it has.
    """
    lines = read_table(spark, data_dir, "salary_lines", ["file_id", "byte_offset", "line"])
    files = read_table(spark, data_dir, "input_files", ["file_id", "uploaded_at"])
    named = (
        join_files(distinct_lines(lines), files)
        .select("file_id", "byte_offset", "uploaded_at", salary_fields("line").alias("f"))
        .where("f.valid")
        .select("file_id", "byte_offset", "uploaded_at", strip_control("f.name").alias("name"), "f.salary")
        .where(F.col("name") != "")
    )
    newest = Window.partitionBy("name").orderBy(F.desc("uploaded_at"), F.desc("file_id"), F.desc("byte_offset"))
    last_two = named.withColumn("age", F.row_number().over(newest)).where("age <= 2")
    latest = last_two.groupBy("name").agg(
        F.max(F.when(F.col("age") == 1, F.col("salary"))).alias("salary"),
        F.max(F.when(F.col("age") == 2, F.col("salary"))).alias("previous_salary"),
    )
    return latest.join(named.groupBy("name").agg(F.count("*").alias("n_records")), "name")


CURRENT_SALARIES_SQL = f"""WITH {SALARY_RECORDS_CTE}, named AS (
  SELECT r.file_id, byte_offset, uploaded_at, salary, {_STRIP.format(x='name')} AS name
  FROM records r JOIN input_files USING (file_id) WHERE valid
), ranked AS (
  SELECT name, salary, lag(salary) OVER w AS previous_salary, row_number() OVER w AS i, count(*) OVER (PARTITION BY name) AS n
  FROM named WHERE name <> '' WINDOW w AS (PARTITION BY name ORDER BY uploaded_at, file_id, byte_offset)
)
SELECT name, salary, previous_salary, n AS n_records FROM ranked WHERE i = n"""
