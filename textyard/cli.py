"""Command-line job runner.

    python -m textyard list
    python -m textyard run JOB (--data DIR | --text PATH) --out DIR [--label TEXT]
    python -m textyard top --counts DIR --out DIR
    python -m textyard merge --partials DIR... --out DIR
    python -m textyard refresh --data DIR --table DIR

``--data`` is the folder holding the input tables (``<table>.parquet``);
``--text`` runs a job over text lines on plain text files instead. ``top`` ranks
the words that an earlier ``word_count`` saved, ``merge`` combines the tables
that ``word_length_partials`` saved, and ``refresh`` keeps the lines of the
current file versions as a table.
Statistic jobs write ``key<TAB>value`` text lines into ``--out``, which must
not exist yet: the job fails before writing anything if it does. Table jobs
write one Parquet table per output under ``--out`` (clean rows and, where a
job validates its input, a quarantine table of rejected lines).
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.operators.records import accepted_counts, rejected_counts
from textyard.plans import (
    arrivals,
    corpus,
    current,
    documents,
    estimates,
    files,
    folders,
    history,
    incremental,
    moves,
    phrases,
    records,
    related,
    runs,
    storage,
    vocabulary,
)
from textyard.sources.files import write_kv
from textyard.streaming import queries as streams

Plan = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class KV:
    """A statistic written as ``key<TAB>value`` lines.

    With a ``quarantine`` of the input that was left out, the lines go to
    ``counts`` and that table to ``quarantine`` under the output folder.
    """

    plan: Plan
    key: str | None
    value: str | None
    label: str | None = None
    single_file: bool = False
    order_by: tuple[str, ...] = ()
    quarantine: Plan | None = None

    def write(self, spark: SparkSession, data: str, out: str, label: str | None) -> None:
        df = self.plan(spark, data)
        key: str | Column = F.lit(label or self.label) if self.key is None else self.key
        order = [F.col(c) for c in self.order_by] or None
        folder = os.path.join(out, "counts") if self.quarantine else out
        write_kv(df, folder, key, self.value, single_file=self.single_file, order_by=order)
        if self.quarantine:
            self.quarantine(spark, data).write.parquet(os.path.join(out, "quarantine"))


@dataclass(frozen=True)
class Tables:
    """A job writing one or more Parquet tables under the output folder.

    Several tables are cut from one ``plan``, which runs once for all of them.
    """

    plan: Plan
    outputs: dict[str, Callable[[DataFrame], DataFrame]]

    def write(self, spark: SparkSession, data: str, out: str, label: str | None) -> None:
        result = self.plan(spark, data)
        if len(self.outputs) > 1:
            result = result.persist()
        for name, cut in self.outputs.items():
            cut(result).write.mode("errorifexists").parquet(os.path.join(out, name))
        result.unpersist()


def _whole(df: DataFrame) -> DataFrame:
    return df


def _salary_records(spark: SparkSession, data: str) -> DataFrame:
    return records.salary_records(spark, data, keep_line=True)


JOBS: dict[str, KV | Tables] = {
    "word_count": KV(corpus.word_count, "word", "n"),
    "words_starting_with_a": KV(corpus.words_starting_with_a, "word", "n"),
    "words_ending_with_a": KV(corpus.words_ending_with_a, "word", "n"),
    "word_initial_counts": KV(corpus.word_initial_counts, "initial", "n"),
    "vowel_consonant_counts": KV(corpus.vowel_consonant_counts, "kind", "n"),
    "word_length_histogram": KV(corpus.word_length_histogram, "length", "n"),
    "alnum_word_length_histogram": KV(corpus.alnum_word_length_histogram, "length", "n"),
    "line_letter_histogram": KV(corpus.line_letter_histogram, "letters", "n"),
    "character_frequency": KV(corpus.character_frequency, "ch", "n"),
    "letter_frequency": KV(corpus.letter_frequency, "letter", "n"),
    "line_count": KV(corpus.line_count, None, "n_lines", label="Total Lines"),
    "sentence_count": KV(corpus.sentence_count, None, "n_sentences", label="Total Sentences"),
    "whitespace_count": KV(corpus.whitespace_count, None, "n_whitespace", label="Whitespace Count"),
    "distinct_word_count": KV(corpus.distinct_word_count, None, "n_distinct", label="distinct words"),
    "average_word_length": KV(corpus.average_word_length, None, "avg_length", label="average"),
    "average_word_length_by_initial": KV(corpus.average_word_length_by_initial, "initial", "avg_length"),
    "average_salary": KV(records.average_salary, None, "avg_salary", label="Average Salary"),
    "top_words_whitespace": KV(corpus.top_words_whitespace, "word", "n", single_file=True),
    "top_words_alpha": KV(corpus.top_words_alpha, "word", "n", single_file=True),
    "longest_word_occurrences": KV(corpus.longest_word_occurrences, "word", None),
    "longest_words": KV(corpus.longest_words, "word", "length"),
    "shortest_words": KV(corpus.shortest_words, "word", "length"),
    "longest_lines": KV(corpus.longest_lines, "line", "length"),
    "line_with_most_words": KV(corpus.line_with_most_words, "line", "n_words"),
    "most_common_word_length": KV(corpus.most_common_word_length, "length", "n"),
    "length_histogram_text_order": KV(
        corpus.length_histogram_text_order, "length_key", "n", single_file=True, order_by=("length_key",)
    ),
    "publish_verified_word_counts": KV(
        arrivals.publish_verified_word_counts, "word", "n", quarantine=arrivals.broken_versions
    ),
    "read_count_files": Tables(
        runs.parsed_count_lines, {"counts": accepted_counts, "rejected": rejected_counts}
    ),
    "current_run_counts": Tables(
        runs.current_run_lines, {"counts": runs.current_counts, "rejected": runs.current_rejects}
    ),
    "word_length_partials": Tables(corpus.word_length_partials, {"partials": _whole}),
    "current_salaries": Tables(records.current_salaries, {"salaries": _whole}),
    "stale_outputs": Tables(runs.stale_outputs, {"outputs": _whole}),
    "salary_record_validation": Tables(
        _salary_records,
        {"records": lambda df: records.valid_and_rejected(df)[0], "quarantine": lambda df: records.valid_and_rejected(df)[1]},
    ),
    "line_tokens": Tables(arrivals.line_tokens, {"tokens": _whole}),
    "dedupe_delivered_lines": Tables(arrivals.dedupe_delivered_lines, {"lines": _whole}),
    "current_corpus_lines": Tables(arrivals.current_corpus_lines, {"lines": _whole}),
}

# Jobs whose result is a table of its own; written as Parquet under the output folder.
for _name, _plan in {
    "document_lines": documents.document_lines,
    "top_k_from_counts": runs.top_k_from_counts,
    "merge_mean_partials": corpus.merge_mean_partials,
    "sentence_split": arrivals.sentence_split,
    "load_reconciliation": arrivals.load_reconciliation,
    "merged_word_totals": runs.merged_word_totals,
    "top_words_from_runs": runs.top_words_from_runs,
    "current_corpus_word_count": arrivals.current_corpus_word_count,
    "word_count_by_file": files.word_count_by_file,
    "character_frequency_by_file": files.character_frequency_by_file,
    "word_count_run_audit": runs.word_count_run_audit,
    "word_relevance_by_file": arrivals.word_relevance_by_file,
    "file_version_changes": history.file_version_changes,
    "moved_line_blocks": moves.moved_line_blocks,
    "corpus_size_history": history.corpus_size_history,
    "word_length_trend": history.word_length_trend,
    "folder_disk_usage": storage.folder_disk_usage,
    "misspelled_words": vocabulary.misspelled_words,
    "phrase_positions": phrases.phrase_positions,
    "word_bursts": vocabulary.word_bursts,
    "word_pair_association": vocabulary.word_pair_association,
    "related_files": related.related_files,
    "words_per_run_diff": runs.words_per_run_diff,
    "streaming_late_line_alerts": streams.streaming_late_line_alerts,
    "stalled_load_alerts": streams.stalled_load_alerts,
    "top_words_per_file": files.top_words_per_file,
    "file_text_profile": files.file_text_profile,
    "longest_line_per_file": files.longest_line_per_file,
    "average_salary_by_file": records.average_salary_by_file,
    "word_count_by_lang": documents.word_count_by_lang,
    "letter_frequency_by_lang": documents.letter_frequency_by_lang,
    "top_words_documents": documents.top_words_documents,
    "top_words_per_lang": documents.top_words_per_lang,
    "average_word_length_by_source": documents.average_word_length_by_source,
    "lang_text_profile": documents.lang_text_profile,
    "hourly_line_arrivals": arrivals.hourly_line_arrivals,
    "late_line_report": arrivals.late_line_report,
    "approx_distinct_words": estimates.approx_distinct_words,
    "approx_distinct_words_by_file": files.approx_distinct_words_by_file,
    "approx_top_words": estimates.approx_top_words,
    "approx_word_length_quantiles": estimates.approx_word_length_quantiles,
    "approx_line_length_quantiles": estimates.approx_line_length_quantiles,
    "approx_salary_quantiles": records.approx_salary_quantiles,
    "approx_distinct_words_by_lang": documents.approx_distinct_words_by_lang,
    "incremental_word_count_upsert": incremental.incremental_word_count_upsert,
    "streaming_word_count": streams.streaming_word_count,
    "streaming_line_count": streams.streaming_line_count,
    "streaming_salary_average": streams.streaming_salary_average,
    "streaming_count_file_ingest": streams.streaming_count_file_ingest,
    "windowed_line_count_watermark": streams.windowed_line_count_watermark,
}.items():
    JOBS[_name] = Tables(_plan, {"result": _whole})


def session(app: str = "textyard") -> SparkSession:
    """The active session, or a new one with settings the jobs rely on."""
    return (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="textyard", description="Text-corpus statistics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder holding the input tables")
    source.add_argument("--text", help="text file or folder, for jobs over text lines")
    run.add_argument("--out", required=True, help="new output folder")
    run.add_argument("--label", help="key printed beside a single-number result")
    top = sub.add_parser("top", help="rank the words of a saved word count")
    top.add_argument("--counts", required=True, help="output folder of an earlier word count")
    top.add_argument("--out", required=True, help="new output folder")
    merge = sub.add_parser("merge", help="mean word length per initial from saved partials")
    merge.add_argument("--partials", required=True, nargs="+", help="partials tables of earlier runs")
    merge.add_argument("--out", required=True, help="new output folder")
    refresh = sub.add_parser("refresh", help="bring a stored table of the current corpus up to date")
    refresh.add_argument("--data", required=True, help="folder holding the input tables")
    refresh.add_argument("--table", required=True, help="folder of the stored table, new or existing")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    if args.command == "top":
        best = folders.top_saved_words(session("textyard top"), args.counts)
        write_kv(best, args.out, "word", "n", single_file=True, order_by=[F.col("rank")])
        return 0
    if args.command == "merge":
        write_kv(folders.merge_saved_partials(session("textyard merge"), *args.partials), args.out, "initial", "avg_length")
        return 0
    if args.command == "refresh":
        current.refresh_current_corpus(session("textyard refresh"), args.data, args.table)
        return 0
    spark = session(f"textyard {args.job}")
    data = args.data or folders.load_text(spark, args.text)
    JOBS[args.job].write(spark, data, args.out, args.label)
    return 0


if __name__ == "__main__":
    sys.exit(main())
