"""Hard negatives, against a full sort of all scores."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from textyard.llm.negatives import mine_negatives

SCHEMA = "vec_id long, label int, vector array<double>, score string"


def _plain(rows, n_positives, n_negatives):
    usable = {}
    for i, label, v, _ in rows:
        if None not in (i, label, v) and all(x is not None and abs(x) < float("inf") for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    out = []
    for a, (label, v) in usable.items():
        if a % 7:
            continue
        ranked = sorted(
            (-sum(int(x) * int(y) for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a and len(w) == len(v)
        )
        for s, p, _ in [x for x in ranked if x[2] == label][:n_positives]:
            inside = [(i, -t) for t, i, other in ranked if other != label and -50 * s <= -100 * t <= -95 * s]
            out += [(a, p, rank, i, -s, t) for rank, (i, t) in enumerate(inside[:n_negatives], 1)]
    return sorted(out)


def test_windows_ties_and_odd_rows(spark):
    rng = random.Random(8)
    rows = [(i, rng.randint(0, 3), [float(rng.randint(-4, 6)) for _ in range(4)], "x") for i in range(300)]
    rows += [(i, i % 2, [1.0, 2.0, 3.0, 1.0], "x") for i in range(300, 420)]  # many copies of one vector
    rows += [(i, i % 3, [0.0] * 4, "x") for i in range(420, 440)]
    rows += [(i, i % 2, [2.0**28 * (i % 5), 3.0], "x") for i in range(440, 460)]
    rows += [(462, None, [1.0] * 4, "x"), (469, 1, None, "x"), (476, 1, [1.0, None, 0.0, 0.0], "x"), (None, 1, [1.0] * 4, "x")]
    rows += [(483, 1, [float("nan")] * 4, "x"), (490, 1, [float("inf")] * 4, "x"), (497, 1, [], "x"), *rows[:30]]
    rows += [(i, 2, [1.0, 1.0, 0.0, 5.0], "x") for i in range(10)]  # ids stored again with other vectors
    vectors = spark.createDataFrame(rows, SCHEMA)
    wanted = _plain(rows, 5, 3)
    assert len(wanted) > 300
    for shard_rows in (16_384, 60):
        got = mine_negatives(vectors, F.col("vec_id") % 7 == 0, shard_rows=shard_rows).collect()
        assert sorted(map(tuple, got)) == wanted
    assert mine_negatives(vectors.limit(0), F.col("vec_id") % 7 == 0).count() == 0
