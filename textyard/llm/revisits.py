"""Full responses for not-modified revisits in a web archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that must not replace those of the stored response.
KEPT_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def canonical_url(url: Column) -> Column:
    """URL without scheme, default port, fragment and a final slash; the host is lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^(?:[^:/?#]*://)?([^#]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"(?s)^([^/?]*)", 1)), r":(?:80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, r"(?s)^[^/?]*(.*)$", 1), r"/$", ""))


def plain_headers(headers: Column) -> Column:
    """Headers by lower-cased name; of names that differ in case only, the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(
        names,
        F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]),
    )


def latest_responses(captures: DataFrame) -> DataFrame:
    """``(site, second, source)``: for each URL and second with captures, the latest full response before it.

    The as-of join runs over one row per URL and second, in two levels: within
    a day, and over the days of a URL. A window therefore never holds more than
    86,400 rows of a day or one row for each day, however often one URL was
    fetched.
    """
    moments = (
        captures.groupBy("site", "second")
        .agg(F.max(F.when(F.col("full"), F.struct("second", "record_id"))).alias("here"))
        .withColumn("day", F.floor(F.col("second") / 86_400))
    )
    earlier = Window.partitionBy("site", "day").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("site", "day").agg(F.max("here").alias("last")).select(
        "site", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("before")
    )
    return (
        moments.withColumn("today", F.last("here", ignorenulls=True).over(earlier))
        .join(days, ["site", "day"])
        .select("site", "second", F.coalesce("today", "before")["record_id"].alias("source"))
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """What every revisit in ``captures`` stands for.

    ``captures`` has ``record_id``, ``url``, ``fetched_at`` (timestamp, compared
    by the second), ``status`` (304 marks a revisit, 200 a full response; others
    are ignored) and ``headers`` (map of strings). Each revisit gets the latest
    earlier full response of its canonical URL as ``refers_to``; of several in
    one second, the one with the largest id. Returned are ``record_id``, ``url``,
    ``fetched_at``, ``refers_to``, ``outcome`` and ``headers``:

    * ``resolved``: an entity tag (weakly compared) or, without one on both
      sides, the modification date agrees. ``headers`` are the response's,
      updated by the revisit's except for ``KEPT_HEADERS``.
    * ``unchecked``: the two share no kind of validator; headers as above.
    * ``changed``: the validators differ, so the body is not known. No headers.
    * ``missing``: there is no earlier full response. No headers.

    Revisits with a NULL URL or time are ``missing``, and repeated revisits are
    answered each. A response that is stored more than once counts once. The body stays with the
    record that ``refers_to`` names. Other columns are not read.
    """
    keyed = captures.select(
        "record_id",
        "url",
        "fetched_at",
        F.col("status").isin(200).alias("full"),
        F.col("status").isin(304).alias("revisit"),
        plain_headers(F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("site"),
        F.unix_seconds("fetched_at").alias("second"),
    )
    known = keyed.where(F.col("site").isNotNull() & F.col("second").isNotNull() & (F.col("full") | F.col("revisit")))
    sources = latest_responses(known).withColumnsRenamed({"site": "at_site", "second": "at_second"})
    # Maps have no order, so the smallest of their sorted entries stands for a record that is stored more than once.
    entries = F.array_sort(F.map_entries("headers"))
    stored = keyed.where("full").groupBy(F.col("record_id").alias("stored_id")).agg(
        F.map_from_entries(F.min(entries)).alias("stored")
    )
    joined = (
        keyed.where("revisit")
        .join(sources, (F.col("site") == F.col("at_site")) & (F.col("second") == F.col("at_second")), "left")
        .join(stored, F.col("source") == F.col("stored_id"), "left")
    )
    tags = [F.regexp_replace(F.col(side)["etag"], "^W/", "") for side in ("headers", "stored")]
    dates = [F.col(side)["last-modified"] for side in ("headers", "stored")]
    agrees = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    outcome = (
        F.when(F.col("stored_id").isNull(), "missing")
        .when(agrees.isNull(), "unchecked")
        .when(agrees, "resolved")
        .otherwise("changed")
    )
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    stale = F.map_filter("stored", lambda name, _: ~F.map_contains_key(updates, name))
    return joined.select(
        "record_id",
        "url",
        "fetched_at",
        F.col("source").alias("refers_to"),
        outcome.alias("outcome"),
        F.when(outcome.isin("resolved", "unchecked"), F.map_concat(stale, updates)).alias("headers"),
    )
