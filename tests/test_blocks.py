"""Common blocks of two versions equal a plain search for them."""

from __future__ import annotations

import random

from tests.conftest import rows
from textyard.operators.blocks import common_blocks, numbered_lines


def _plain_blocks(old, new):
    found = []
    for i in range(len(old)):
        for j in range(len(new)):
            if old[i] is None or old[i] != new[j] or (i and j and old[i - 1] is not None and old[i - 1] == new[j - 1]):
                continue
            n = 0
            while i + n < len(old) and j + n < len(new) and old[i + n] is not None and old[i + n] == new[j + n]:
                n += 1
            if any(old.count(t) == 1 and new.count(t) == 1 for t in old[i : i + n]):
                found.append((i + 1, j + 1, n))
    return found


def _found(spark, versions, lines_per_part):
    older = [(k, i, t) for k, (old, _) in enumerate(versions) for i, t in enumerate(old, 1)]
    newer = [(k, i, t) for k, (_, new) in enumerate(versions) for i, t in enumerate(new, 1)]
    return rows(
        common_blocks(
            spark.createDataFrame(older, "file_id long, old_line long, text_key string"),
            spark.createDataFrame(newer, "file_id long, new_line long, text_key string"),
            lines_per_part,
        )
    )


def test_blocks_of_edited_files(spark):
    draw = random.Random(5)
    versions = [([], ["a"]), (["a"], []), (["", ""], ["", ""]), ([None, "a", None], [None, "a", None])]
    for _ in range(60):
        old = [draw.choice(["", "", "--", None, *map(str, range(30))]) for _ in range(draw.randrange(1, 40))]
        cut, put = sorted(draw.choices(range(len(old) + 1), k=2))
        new = old[put:] + old[:cut] + old[cut:put]
        for _ in range(draw.randrange(4)):
            new[draw.randrange(len(new))] = draw.choice(["", "new", "7"])
        versions.append((old, new))
    want = sorted((k, *block) for k, (old, new) in enumerate(versions) for block in _plain_blocks(old, new))
    assert len(want) > 100
    assert _found(spark, versions, 1 << 20) == want
    assert _found(spark, versions, 4) == want


def test_lines_are_numbered_across_chunks(spark):
    lines = [(1, 0, 0), (1, 0, 9), (1, 2, 70), (1, 1, 40), (2, 1, 50)]
    got = numbered_lines(spark.createDataFrame(lines, "file_id long, chunk long, byte_offset long"))
    assert rows(got.select("file_id", "byte_offset", "number")) == [(1, 0, 1), (1, 9, 2), (1, 40, 3), (1, 70, 4), (2, 50, 1)]
