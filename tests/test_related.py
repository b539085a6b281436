"""The most similar files equal a comparison of all pairs, for any size of the blocks."""

from __future__ import annotations

import math
import random

import pytest

from tests.conftest import rows
from textyard.operators.similar import most_similar


def _all_pairs(files, top):
    norms = {k: math.sqrt(sum(w * w for w in words.values())) for k, words in files.items()}
    found = []
    for a, words in files.items():
        scores = []
        for b, others in files.items():
            dot = sum(w * others.get(x, 0) for x, w in words.items())
            if a != b and round(dot / norms[a] / norms[b], 6) > 0:
                scores.append((-round(dot / norms[a] / norms[b], 6), b))
        found += [(a, rank, b, -s) for rank, (s, b) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_words,block_files", [(1 << 20, 1 << 10), (60, 1 << 10), (1 << 20, 3)])
def test_equals_all_pairs(spark, block_words, block_files):
    draw = random.Random(3)
    files = {k: {f"w{draw.randrange(40)}": draw.choice([0.5, 1.0, 2.5]) for _ in range(draw.randrange(1, 12))} for k in range(40)}
    # Copies of a file tie, and two files share no word with any other.
    files |= {50: files[7], 51: files[7], 52: files[7], 60: {"alone": 1.0}, -4: {"apart": 1.0}}
    weights = [(k, x, w) for k, words in files.items() for x, w in words.items()]
    got = rows(most_similar(spark.createDataFrame(weights, "file_id long, word string, weight double"), 3, block_words, block_files))
    want = _all_pairs(files, 3)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=2e-6)


def test_no_files(spark):
    assert rows(most_similar(spark.createDataFrame([], "file_id long, word string, weight double"))) == []


def test_blocks_are_not_sent_around_for_every_comparison(spark, capsys):
    weights = spark.range(60).selectExpr("id AS file_id", "concat('w', id % 7) AS word", "1.0 AS weight")
    most_similar(weights, 3, block_files=5).explain()
    plan = capsys.readouterr().out
    # The links found are all that is shuffled; the files are read where they are stored.
    assert plan.count("Exchange") == 1 and "CartesianProduct" in plan and "explode" not in plan
