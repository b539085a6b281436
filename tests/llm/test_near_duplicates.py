"""SimHash fingerprints and near-duplicate groups, against direct comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from textyard.llm.components import connected_components
from textyard.llm.simhash import close_pairs, near_duplicates, one_per_group, simhash


def _plain(text, width=3):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_bits_over_repeated_shingles():
    long = " ".join(random.Random(1).choices(["Ab", "c", "É", "d e", "f"], k=70_000))
    for text in (None, "", " \n", "One", "one TWO", "a b c d", "a a a a a b", "É é x y", long):
        assert simhash(text) % 2**64 == _plain(text)


def test_close_pairs_are_all_pairs_within_the_distance(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = set(base)
    for value in base:
        for flips in (1, 2, 3, 4, 5):
            for bit in rng.sample(range(64), flips):
                value ^= 1 << bit
            values.add(value)
    values |= {0, 1, 1 << 63, 2**64 - 1}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    for distance in (1, 3, 6):
        want = {frozenset((a, b)) for a in signed for b in signed if 0 < ((a ^ b) % 2**64).bit_count() <= distance}
        assert {frozenset(r) for r in close_pairs(prints, distance).collect()} == want


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame(path + star + [(7, 8), (200, 200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)} | {200: 200}
    assert connected_components(edges.limit(0)).count() == 0


def test_copies_share_a_class_and_one_document_stays(spark, make_docs):
    words = [f"w{i}" for i in range(400)]
    near = [*words[:200], "other", *words[201:]]
    docs = make_docs(
        [(9, " ".join(words)), (4, " ".join(words).upper()), (6, " ".join(near)), (3, "something else here"),
         (8, None), (7, ""), (3, "something else here"), (None, "a text without an id")]
    )
    found = near_duplicates(docs)
    classes = {r.doc_id: r.component_id for r in found.collect()}
    together = (simhash(" ".join(words)) ^ simhash(" ".join(near))) % 2**64
    assert together.bit_count() <= 3
    assert classes == {9: 4, 4: 4, 6: 4, 3: 3, 8: 7, 7: 7, None: None}
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 4, 7]


def test_missing_and_repeated_ids_keep_one_document_of_a_group(make_docs):
    texts = [f"{x} " * 30 for x in ("one text", "another one here", "a third of them", "and the last")]
    rows = [(None, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2])]
    rows += [(5, texts[3]), (6, texts[3]), (6, texts[2].upper()), (2, texts[2])]
    got = sorted(((r.doc_id or 0), r.text) for r in one_per_group(make_docs(rows)).collect())
    assert got == sorted([(2, texts[0]), (0, texts[1]), (2, texts[2]), (5, texts[3])])


def test_no_documents(make_docs):
    docs = make_docs([(1, "x")])
    assert near_duplicates(docs.limit(0)).count() == 0
