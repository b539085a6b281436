"""URL rules, against a direct reading of each URL."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from textyard.llm.urls import RULES, judge_urls, rule_table, url_host, url_path

URLS = [
    f"{scheme}{host}{path}{rest}"
    for scheme, host, path, rest in itertools.product(
        ["http://", "HTTPS://", ""],
        ["example.net", "A.Example.NET", "net", "xnet", "b.example.com", "org", "a.b.c.org", "", "net.", "example.net:80"],
        ["", "/", "/en", "/en/x", "/de/", "/fr/fr/", "/fr/\nx"],
        ["", "?u=http://c.net/", "#/en/"],
    )
] + [None, "", "://", "x" * 50_000, "http://" + "a." * 5_000 + "net/"]


def _parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    path = rest[cut:]
    return rest[:cut].lower(), path[: min((path.index(c) for c in "?#" if c in path), default=len(path))]


def _verdict(host, path, rules):
    fits = [(len(h + p), a == "block", h + p, a) for a, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, "allow")


def test_every_url_gets_its_longest_rule(spark):
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] * 2, "id int, url string, rule string")
    split = table.select("id", "rule", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    extra = [*RULES, ("allow", "net", "/"), ("block", "b.c.org", "/fr/f"), ("allow", "example.com", "")]
    for rules in (RULES, extra):
        got = judge_urls(split, rule_table(spark, rules)).collect()
        assert len(got) == 2 * len(URLS)
        for r in got:
            host, path = _parts(URLS[r.id])
            assert (r.host, r.path, r.rule, r.verdict) == (host, path, *_verdict(host, path, rules)), URLS[r.id]
    assert judge_urls(split.limit(0), rule_table(spark)).count() == 0
    assert judge_urls(split.limit(3), rule_table(spark).limit(0)).where("verdict = 'allow'").count() == 3
