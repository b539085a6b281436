"""Jobs over earlier word-count runs: ``job_runs`` and their ``count_lines`` output.

Result lines are parsed back into ``(word, n)`` rows, malformed lines are set
aside, and the counts of the current run of every output folder are merged
and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.operators import ranking, records, versions
from textyard.sources.lines import join_files
from textyard.sources.tables import read_table


def parsed_count_lines(spark: SparkSession, data_dir: str, runs: DataFrame | None = None) -> DataFrame:
    """Distinct result lines with their parse: ``(run_id, part, line, valid, word, n)``.

    With ``runs`` (a frame with ``run_id``), only those runs' lines are read
    on, before the de-duplicating shuffle.
    """
    lines = read_table(spark, data_dir, "count_lines", ["run_id", "part", "line"])
    if runs is not None:
        lines = lines.join(runs.select("run_id"), "run_id", "left_semi")
    return records.parse_count_lines(lines)


def read_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted result lines as typed ``(run_id, part, word, n)`` rows."""
    return records.accepted_counts(parsed_count_lines(spark, data_dir))


def rejected_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected result lines, raw, with their run and part file."""
    return records.rejected_counts(parsed_count_lines(spark, data_dir))


def top_k_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 words of every successful run's output, by count then word."""
    runs = read_table(spark, data_dir, "job_runs", ["run_id", "status"]).where(F.col("status") == "SUCCEEDED")
    counts = read_count_files(spark, data_dir).join(runs.select("run_id"), "run_id", "left_semi")
    top = ranking.top_k(counts, 10, [F.desc("n"), F.asc("word")], by=["run_id"])
    return top.select("run_id", F.col("rank").cast("int").alias("rank"), "word", "n")


def current_run_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed result lines of the latest successful word-count run of each output folder."""
    runs = versions.current_wordcount_runs(read_table(spark, data_dir, "job_runs"))
    return parsed_count_lines(spark, data_dir, runs).join(runs, "run_id")


def current_counts(lines: DataFrame) -> DataFrame:
    """The accepted ones of :func:`current_run_lines`."""
    return lines.where("valid").select("output_path", "run_id", "word", "n")


def current_rejects(lines: DataFrame) -> DataFrame:
    """The rejected ones of :func:`current_run_lines`."""
    return lines.where("NOT valid").select("output_path", "run_id", "part", "line")


def current_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(output_path, run_id, word, n)`` of the current run of each output folder."""
    return current_counts(current_run_lines(spark, data_dir))


def current_run_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the current runs: rejected lines with run, part and raw text."""
    return current_rejects(current_run_lines(spark, data_dir))


def words_per_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose count changed between the two latest successful word-count runs of each folder.

    One row per output folder with at least two successful runs and per word
    whose count differs between them (a word missing from one run counts as
    absent there): ``(output_path, word, n_previous, n_latest, change)``.
    """
    runs = read_table(spark, data_dir, "job_runs")
    ok = runs.where((F.col("job_name") == "wordcount") & (F.col("status") == "SUCCEEDED"))
    recent = ranking.top_k(ok, 2, [F.desc("submitted_at"), F.desc("run_id")], by=["output_path"])
    pairs = recent.groupBy("output_path").agg(
        F.max(F.when(F.col("rank") == 1, F.col("run_id"))).alias("latest_run"),
        F.max(F.when(F.col("rank") == 2, F.col("run_id"))).alias("previous_run"),
    ).where(F.col("previous_run").isNotNull())
    both_runs = pairs.select(F.col("latest_run").alias("run_id")).union(pairs.select(F.col("previous_run").alias("run_id")))
    accepted = records.accepted_counts(parsed_count_lines(spark, data_dir, both_runs))
    per_run = accepted.groupBy("run_id", "word").agg(F.sum("n").alias("n"))
    latest = per_run.join(pairs.select("output_path", F.col("latest_run").alias("run_id")), "run_id")
    previous = per_run.join(pairs.select("output_path", F.col("previous_run").alias("run_id")), "run_id")
    both = latest.select("output_path", "word", F.col("n").alias("n_latest")).join(
        previous.select("output_path", "word", F.col("n").alias("n_previous")), ["output_path", "word"], "full"
    )
    change = F.coalesce("n_latest", F.lit(0)) - F.coalesce("n_previous", F.lit(0))
    return both.where(~F.col("n_latest").eqNullSafe(F.col("n_previous"))).select(
        "output_path", "word", "n_previous", "n_latest", change.cast("long").alias("change")
    )


def word_count_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults in the output of every word-count run, whatever its status.

    Per run: part files without a line, distinct words, rejected lines, counts
    below zero and words on more than one line. A run without output has zeros.
    """
    runs = read_table(spark, data_dir, "job_runs", ["run_id", "job_name", "status", "reducers"])
    runs = runs.where("job_name = 'wordcount'").drop("job_name")
    ids = runs.select("run_id").distinct()
    per_word = parsed_count_lines(spark, data_dir, ids).groupBy("run_id", "valid", "word").agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("n") < 0, 1)).alias("negative")
    )
    found = per_word.groupBy("run_id").agg(
        F.count(F.when(F.col("valid"), 1)).alias("n_words"),
        F.sum(F.when(~F.col("valid"), F.col("lines"))).alias("n_rejected"),
        F.sum("negative").alias("n_negative"),
        F.count(F.when(F.col("valid") & (F.col("lines") > 1), 1)).alias("n_repeated"),
    )
    number = F.regexp_extract("part", r"^part-r-(\d{5,9})$", 1).try_cast("int")
    parts = read_table(spark, data_dir, "count_lines", ["run_id", "part"]).distinct().join(runs, "run_id")
    expected = (number < F.col("reducers")) & (F.col("part") == F.format_string("part-r-%05d", number))
    present = parts.where(expected).groupBy("run_id").agg(F.count_distinct("part").alias("present"))
    missing = F.coalesce("reducers", F.lit(0)) - F.coalesce("present", F.lit(0))
    return runs.join(present, "run_id", "left").join(found, "run_id", "left").select(
        "run_id",
        "status",
        missing.cast("long").alias("n_missing_parts"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_words", "n_rejected", "n_negative", "n_repeated")],
    )


def merged_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per word over the current runs, and how many runs list it."""
    return records.merge_run_counts(current_run_counts(spark, data_dir))


def top_words_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 words with the greatest merged counts, ties by word."""
    totals = merged_word_totals(spark, data_dir).select("word", "n")
    top = ranking.top_k(totals, 10, [F.desc("n"), F.asc("word")])
    return top.select(F.col("rank").cast("int").alias("rank"), "word", "n")


PARSED_CTE = r"""cl AS (SELECT DISTINCT run_id, part, line FROM count_lines),
parsed AS (
  SELECT run_id, part, line,
         TRY_CAST(regexp_extract(line, '(?s)^(.*)\t(-?[0-9]{1,19})$', 2) AS BIGINT) AS n0,
         regexp_extract(line, '(?s)^(.*)\t(-?[0-9]{1,19})$', 1) AS w0,
         regexp_matches(line, '(?s)^(.*)\t(-?[0-9]{1,19})$') AS m
  FROM cl
), accepted AS (
  SELECT run_id, part, w0 AS word, n0 AS n FROM parsed WHERE m AND n0 IS NOT NULL
)"""

CURRENT_RUNS_CTE = """cur AS (
  SELECT output_path, arg_max(run_id, (submitted_at, run_id)) AS run_id
  FROM job_runs WHERE job_name = 'wordcount' AND status = 'SUCCEEDED' GROUP BY output_path
)"""

READ_COUNT_FILES_SQL = f"""WITH {PARSED_CTE} SELECT run_id, part, word, n FROM accepted"""

TOP_K_FROM_COUNTS_SQL = f"""WITH {PARSED_CTE},
ranked AS (
  SELECT a.run_id, a.word, a.n,
         row_number() OVER (PARTITION BY a.run_id ORDER BY a.n DESC, encode(a.word) ASC) AS rank
  FROM accepted a JOIN job_runs j ON a.run_id = j.run_id WHERE j.status = 'SUCCEEDED'
)
SELECT run_id, CAST(rank AS INTEGER) AS rank, word, n FROM ranked WHERE rank <= 10"""

CURRENT_RUN_COUNTS_SQL = f"""WITH {PARSED_CTE}, {CURRENT_RUNS_CTE}
SELECT c.output_path, a.run_id, a.word, a.n FROM accepted a JOIN cur c ON a.run_id = c.run_id"""

WORD_COUNT_RUN_AUDIT_SQL = f"""WITH {PARSED_CTE},
runs AS (SELECT run_id, status, reducers FROM job_runs WHERE job_name = 'wordcount'),
wanted AS (
  SELECT run_id, 'part-r-' || CASE WHEN i < 100000 THEN lpad(CAST(i AS VARCHAR), 5, '0') ELSE CAST(i AS VARCHAR) END AS part
  FROM (SELECT run_id, unnest(generate_series(0, reducers - 1)) AS i FROM runs)
), missing AS (
  SELECT run_id, count(*) AS n FROM wanted ANTI JOIN count_lines USING (run_id, part) GROUP BY run_id
), words AS (SELECT run_id, word, count(*) AS k FROM accepted GROUP BY run_id, word),
w AS (SELECT run_id, count(*) AS n_words, count(*) FILTER (WHERE k > 1) AS n_repeated FROM words GROUP BY run_id),
neg AS (SELECT run_id, count(*) AS n FROM accepted WHERE n < 0 GROUP BY run_id),
rej AS (SELECT run_id, count(*) AS n FROM parsed WHERE (m AND n0 IS NOT NULL) IS NOT TRUE GROUP BY run_id)
SELECT r.run_id, r.status, coalesce(missing.n, 0) AS n_missing_parts, coalesce(w.n_words, 0) AS n_words,
       coalesce(rej.n, 0) AS n_rejected, coalesce(neg.n, 0) AS n_negative, coalesce(w.n_repeated, 0) AS n_repeated
FROM runs r LEFT JOIN missing ON missing.run_id = r.run_id LEFT JOIN w ON w.run_id = r.run_id
LEFT JOIN neg ON neg.run_id = r.run_id LEFT JOIN rej ON rej.run_id = r.run_id"""

MERGED_WORD_TOTALS_SQL = f"""WITH {PARSED_CTE}, {CURRENT_RUNS_CTE}
SELECT a.word, CAST(sum(a.n) AS BIGINT) AS n, count(DISTINCT a.run_id) AS runs
FROM accepted a JOIN cur c ON a.run_id = c.run_id GROUP BY a.word"""

TOP_WORDS_FROM_RUNS_SQL = f"""WITH {PARSED_CTE}, {CURRENT_RUNS_CTE},
t AS (SELECT a.word, CAST(sum(a.n) AS BIGINT) AS n FROM accepted a JOIN cur c ON a.run_id = c.run_id GROUP BY a.word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, encode(word) ASC) AS INTEGER) AS rank, word, n
FROM t ORDER BY n DESC, encode(word) ASC LIMIT 10"""

REJECTED_COUNT_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT run_id, part, line FROM parsed WHERE NOT (m AND n0 IS NOT NULL)"""

CURRENT_RUN_REJECTS_SQL = f"""WITH {PARSED_CTE}, {CURRENT_RUNS_CTE}
SELECT c.output_path, p.run_id, p.part, p.line FROM parsed p JOIN cur c ON p.run_id = c.run_id
WHERE NOT (p.m AND p.n0 IS NOT NULL)"""

WORDS_PER_RUN_DIFF_SQL = f"""WITH {PARSED_CTE},
ranked AS (
  SELECT output_path, run_id,
         row_number() OVER (PARTITION BY output_path ORDER BY submitted_at DESC, run_id DESC) AS rk
  FROM job_runs WHERE job_name = 'wordcount' AND status = 'SUCCEEDED'
), pairs AS (
  SELECT output_path, max(run_id) FILTER (WHERE rk = 1) AS latest_run, max(run_id) FILTER (WHERE rk = 2) AS previous_run
  FROM ranked GROUP BY output_path HAVING max(run_id) FILTER (WHERE rk = 2) IS NOT NULL
), per_run AS (SELECT run_id, word, CAST(sum(n) AS BIGINT) AS n FROM accepted GROUP BY run_id, word),
l AS (SELECT p.output_path, r.word, r.n FROM per_run r JOIN pairs p ON r.run_id = p.latest_run),
v AS (SELECT p.output_path, r.word, r.n FROM per_run r JOIN pairs p ON r.run_id = p.previous_run)
SELECT coalesce(l.output_path, v.output_path) AS output_path, coalesce(l.word, v.word) AS word,
       v.n AS n_previous, l.n AS n_latest, CAST(coalesce(l.n, 0) - coalesce(v.n, 0) AS BIGINT) AS change
FROM l FULL OUTER JOIN v ON l.output_path = v.output_path AND l.word = v.word
WHERE l.n IS DISTINCT FROM v.n"""


def stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output folders whose input gained lines after their latest successful run.

    A run's input is every current file at or below its ``input_path``. Files
    are matched by their parent folders, so paths are joined on equality.
    """
    runs = read_table(spark, data_dir, "job_runs").where(F.col("status") == "SUCCEEDED")
    latest = versions.latest_per_key(runs, "output_path", "submitted_at", "run_id").select("run_id")
    latest = runs.join(latest, "run_id").select("output_path", "run_id", "input_path", "submitted_at")
    files = versions.latest_per_key(read_table(spark, data_dir, "input_files"), "path", "uploaded_at", "file_id")
    parts = F.split("path", "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inputs = files.select("file_id", F.explode(folders).alias("input_path")).join(latest, "input_path")
    first_needed = inputs.groupBy("file_id").agg(F.min("submitted_at").alias("since"))

    def new_lines(table: str) -> DataFrame:
        lines = read_table(spark, data_dir, table, ["file_id", "byte_offset", "loaded_at"])
        late = join_files(lines, first_needed).where("loaded_at > since")
        # Copies of a line are exact, so they have one loading time.
        per_line = late.select("file_id", "byte_offset", "chunk", "loaded_at").distinct()
        return per_line.groupBy("file_id", "loaded_at").agg(F.count("*").alias("n"))

    found = new_lines("text_lines").unionAll(new_lines("salary_lines")).join(inputs, "file_id")
    per_file = found.where("loaded_at > submitted_at").groupBy("output_path", "run_id", "file_id").agg(
        F.sum("n").alias("n"), F.max("loaded_at").alias("last")
    )
    return per_file.groupBy("output_path", "run_id").agg(
        F.sum("n").alias("n_new_lines"), F.count("*").alias("n_files"), F.max("last").alias("last_loaded_at")
    )


STALE_OUTPUTS_SQL = """WITH latest AS (
  SELECT output_path, arg_max(struct_pack(run_id, input_path, submitted_at), struct_pack(submitted_at, run_id)) AS r
  FROM job_runs WHERE status = 'SUCCEEDED' GROUP BY output_path
), files AS (
  SELECT path, arg_max(file_id, struct_pack(uploaded_at, file_id)) AS file_id FROM input_files GROUP BY path
), new_lines AS (
  SELECT DISTINCT 't' AS kind, file_id, byte_offset, loaded_at FROM text_lines
  UNION ALL SELECT DISTINCT 's', file_id, byte_offset, loaded_at FROM salary_lines
)
SELECT output_path, r.run_id AS run_id, count(*) AS n_new_lines, count(DISTINCT n.file_id) AS n_files,
       max(loaded_at) AS last_loaded_at
FROM latest JOIN files ON path = r.input_path OR starts_with(path, r.input_path || '/')
JOIN new_lines n ON n.file_id = files.file_id AND n.loaded_at > r.submitted_at
GROUP BY output_path, r.run_id"""
