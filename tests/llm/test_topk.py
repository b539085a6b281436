"""Nearest vectors, against a full sort."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from textyard.llm.topk import FEW, _best, nearest

SCHEMA = "vec_id long, vector array<double>, rank string"


def _plain(rows, top):
    usable = [(i, v) for i, v, _ in rows if i is not None and v is not None and all(x is not None and abs(x) < 1e400 and x == x for x in v)]
    out = set()
    for q, a in usable:
        if q % 7 == 0:
            scores = sorted((-int(sum(x * y for x, y in zip(a, b))), i) for i, b in usable if i != q and len(a) == len(b))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:top], 1)}
    return out


def test_best_scores_with_ties_and_odd_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [float(rng.randint(-3, 3)) for _ in range(4)], "x") for i in range(400)]
    rows += [(i, [1.0, 2.0, 3.0, 1.0], "x") for i in range(400, 600)]  # many copies of one vector
    rows += [(700, [2.0**30, 2.0**28], "x"), (701, [2.0**29, 3.0], "x"), (703, [5.0, 7.0], "x"), (707, [], "x")]
    rows += [(714, None, "x"), (721, [1.0, None, 0.0, 0.0], "x"), (728, [float("nan")] * 4, "x"), (735, [float("inf")] * 4, "x"), (None, [1.0] * 4, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    for shard_rows in (16_384, 50, 3):
        got = [tuple(r) for r in nearest(vectors, F.col("vec_id") % 7 == 0, 5, shard_rows).collect()]
        assert len(got) == len(set(got)) and set(got) == _plain(rows, 5)
    assert nearest(vectors.limit(0), F.col("vec_id") % 7 == 0).count() == 0


def test_ids_stored_more_than_once_are_asked_and_listed_once(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(4)], "x") for i in range(60)]
    rows += rows[:20] * 7  # stored eight times in all
    rows += [(i, [float(rng.randint(-9, 9)) for _ in range(n)], "x") for i in range(30) for n in (2, 2, 4)]
    best = {}
    for q, a, _ in rows:
        for i, b, _ in rows:
            if q % 7 == 0 and i != q and len(a) == len(b):
                score = int(sum(x * y for x, y in zip(a, b)))
                best.setdefault(q, {})[i] = max(score, best.get(q, {}).get(i, score))
    ranked = {q: sorted((-s, i) for i, s in of.items())[:5] for q, of in best.items()}
    wanted = sorted((q, rank, i, -s) for q, of in ranked.items() for rank, (s, i) in enumerate(of, 1))
    for shard_rows in (16_384, 10):
        got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0, 5, shard_rows).collect()
        assert sorted(map(tuple, got)) == wanted


def test_best_columns_of_rows_with_many_equal_scores():
    rng = np.random.default_rng(5)
    scores = np.where(rng.random((40, 60)) < 0.5, 0, rng.integers(-3, 4, (40, 60)))
    for kind in (np.int64, np.float64):
        for k in (1, 5, FEW, FEW + 1, 59, 60, 70):
            found = sorted(zip(*(x.tolist() for x in _best(scores.astype(kind), k))))
            ranked = [sorted(range(60), key=lambda c: (-row[c], c))[:k] for row in scores]
            assert found == [(r, c) for r, columns in enumerate(ranked) for c in sorted(columns)]
