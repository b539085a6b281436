"""Judging URLs by host and path rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.llm.keys import row_columns, whole_row
from textyard.sources.tables import read_table

#: ``(action, host, path)`` of the crawl's rules.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
DEFAULT = "allow"
PREFIX_BYTES = 4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules as ``(action, rule_host, rule_path)``."""
    return spark.createDataFrame(list(rules), "action string, rule_host string, rule_path string")


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("\n"), path), 256))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """``urls(host, path, ...)`` with ``rule`` (NULL if none fits) and ``verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's
    path. The longest fitting rule wins; of equally long ones ``block`` wins,
    then the last in code point order. Without a rule the verdict is
    ``default``.

    Each URL is expanded into its host suffixes and path prefixes, of those
    lengths that rules have. They meet the rules in an equi-join on the first
    ``PREFIX_BYTES`` of a digest; then the whole digest is compared. Neither
    side is gathered: verdicts are taken per distinct host and path and joined
    back. NULL hosts and paths fit no rule.
    """
    keyed_rules = rules.distinct().select(
        "action",
        F.concat("rule_host", "rule_path").alias("rule"),
        _digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, PREFIX_BYTES))
    lengths = rules.agg(
        F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.collect_set(F.length("rule_path")).alias("chars"),
    )
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter("labels", lambda n: n <= F.size(parts)), lambda n: F.array_join(F.slice(parts, -n, n), ".")
    )
    prefixes = F.transform(
        F.filter("chars", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    expanded = (
        urls.select("host", "path")
        .distinct()
        .withColumns({c: lengths.select(c).scalar() for c in lengths.columns})
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("digest", F.explode(F.transform(prefixes, lambda prefix: _digest(F.col("suffix"), prefix))))
        .withColumn("short", F.substring("digest", 1, PREFIX_BYTES))
    )
    order = F.struct(F.length("rule"), F.col("action") == "block", "rule")
    fitting = expanded.join(keyed_rules, "short").where(F.col("digest") == F.col("rule_digest"))
    site = F.concat("host", F.lit("\n"), "path")
    best = fitting.groupBy(site.alias("best_site")).agg(F.max_by(F.struct("rule", "action"), order).alias("best"))
    keyed = urls.select(whole_row(), site.alias("site"))
    return keyed.join(best, F.col("site") == F.col("best_site"), "left").select(
        *row_columns(urls, "rule", "verdict"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return judge_urls(urls, rule_table(spark))
