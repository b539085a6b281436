"""Targets of sources and copies of documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textyard.llm.mixing import mix_sources, repeat_documents, source_targets


def _shared_out(sizes, weights, share, most):
    """Targets by repeated sharing of what is cut off."""
    left, open_sources, target = share * sum(sizes.values()), dict(weights), dict.fromkeys(sizes, 0.0)
    while open_sources:
        level = left / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if level * w > most * sizes[s]]
        for s in full or open_sources:
            target[s] = most * sizes[s] if full else level * open_sources[s]
        if not full:
            break
        left -= sum(most * sizes[s] for s in full)
        open_sources = {s: w for s, w in open_sources.items() if s not in full}
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [5, 900, 40, 3, 60], [0, 10, 1000], [7]])
def test_targets_share_what_ceilings_cut_off(spark, sizes):
    names = [*"abcdefg"[: len(sizes) - 1], None]
    frame = spark.createDataFrame(list(zip(names, sizes)), "source string, size long")
    weights = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(names)}
    got = {r.source: r.target for r in source_targets(frame).collect()}
    assert got == pytest.approx(_shared_out(dict(zip(names, sizes)), weights, 1.5, 2.0))


def test_copies_follow_the_rate_and_reruns_agree(spark, make_docs):
    docs = make_docs([(i, "one two  three", "en", "ab"[i % 2] if i % 5 else None) for i in range(3000)] + [(9000, None), (9001, "")])
    mixed = mix_sources(docs).cache()
    for r in mixed.groupBy("source").agg(F.first("target"), F.sum(F.col("size") * F.col("copies")), F.sum("size")).collect():
        assert r[2] == pytest.approx(r[1], rel=0.1, abs=1)
        assert r[2] <= 2 * r[3]
    again = mix_sources(docs.repartition(5))
    assert mixed.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).count() == 0
    assert repeat_documents(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixed.where("doc_id >= 9000").agg(F.sum("size")).first()[0] == 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_small_sources_come_near_their_targets(make_docs):
    docs = make_docs([(i, "w " * (1 + i * i % 997), "en", f"s{i % 23}") for i in range(1000)])
    for r in mix_sources(docs).groupBy("source").agg(F.first("target"), F.sum(F.col("size") * F.col("copies"))).collect():
        assert r[2] == pytest.approx(r[1], rel=0.05)


def test_runs_without_python(spark, make_docs, capsys):
    mix_sources(make_docs([(1, "a b")])).explain()
    assert "Python" not in capsys.readouterr().out
