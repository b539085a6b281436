"""Benchmark passages planted in made-up documents."""

from __future__ import annotations

import itertools
import random

import numpy as np

from textyard.llm.contamination import (
    MASKS,
    SeedIndex,
    find_passages,
    similar_stretch,
    without_passages,
    word_hashes,
)

ITEMS = "item_id long, text string"


def _words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randint(0, 9999)}" for _ in range(n)]


def test_a_seed_fits_whichever_three_of_fifteen_words_are_replaced():
    for replaced in itertools.combinations(range(15), 3):
        assert any(
            all(start + offset not in replaced for offset in mask) for mask in MASKS for start in range(15 - mask[-1])
        )


def test_items_are_found_whichever_words_are_replaced_as_far_as_allowed():
    rng = random.Random(9)
    for n in range(1, 16):
        item = _words(rng, n)
        index = SeedIndex.build([7], [word_hashes(" ".join(item))])
        for k in range(n // 5 + 2):
            for replaced in itertools.combinations(range(n), k):
                text = ["before", *("other" if i in replaced else w for i, w in enumerate(item)), "after"]
                found = list(index.passages(word_hashes(" ".join(text)), 13, 0.8))
                if k <= n // 5:
                    assert len(found) == 1, (n, replaced)
                    if n <= 13:
                        assert found == [(7, 1, n, n - k)]
                elif n <= 13:
                    assert not found


def test_short_items_and_scripts_without_spaces(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "中国的首都是哪里"), (3, "日本で一番高い山は何ですか"), (4, "?!")], ITEMS)
    docs = make_docs([(1, "x who wrote faust y"), (2, "who wrote it"), (3, "请问中国的首都在哪里呢"), (4, "中国的山"), (5, "問題:日本で一番高い山は何ですか。")])
    assert {(r.doc_id, r.item_id) for r in find_passages(docs, benchmark).collect()} == {(1, 1), (3, 2), (5, 3)}


def test_longest_similar_stretch_matches_a_search_over_all_ranges():
    rng = random.Random(4)
    for _ in range(300):
        equal = np.array([rng.random() < 0.7 for _ in range(rng.randint(1, 25))])
        best = max(
            (j - i for i in range(len(equal)) for j in range(i + 1, len(equal) + 1)
             if equal[i] and equal[j - 1] and equal[i:j].mean() >= 0.8 - 1e-9),
            default=0,
        )
        start, end = similar_stretch(equal, 0.8)
        assert end - start == best


def test_words_ignore_case_of_ascii_and_punctuation():
    assert (word_hashes("The, CAT! É") == word_hashes("the\ncat (É)")).all()
    assert len(word_hashes(None)) == len(word_hashes(" .,;")) == 0


def test_passages_with_replaced_words_are_found_and_clean_documents_stay(spark, make_docs):
    rng = random.Random(8)
    items = [_words(rng, 20), _words(rng, 40), _words(rng, 6)]

    def filler(n):
        return " ".join(_words(rng, n))

    changed = [w if i % 6 else "other" for i, w in enumerate(items[0])]
    scattered = [w if i % 3 else "other" for i, w in enumerate(items[1])]
    docs = make_docs(
        [
            (1, f"{filler(50)} {' '.join(items[0]).upper()}. {filler(9)}"),
            (2, f"{filler(3)} {' '.join(changed)}"),
            (3, " ".join(items[1][10:30]) + filler(20_000)),
            (4, " ".join(scattered)),
            (5, " ".join(items[1][:10])),
            (6, filler(200)),
            (7, " ".join(items[2])),
            (8, None),
            (9, ""),
            (None, " ".join(items[1])),
        ]
    )
    table = [(i, " ".join(words)) for i, words in enumerate(items)] + [(0, " ".join(items[0])), (5, None), (None, "x"), (6, "a b c")]
    benchmark = spark.createDataFrame(table, ITEMS)
    found = find_passages(docs, benchmark)
    expected = {(1, 0), (2, 0), (3, 1), (7, 2), (None, 1)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert [(r.first_word, r.last_word) for r in found.where("doc_id = 1").collect()] == [(50, 69)]
    # The same from several blocks of the benchmark.
    assert {(r.doc_id, r.item_id) for r in find_passages(docs, benchmark, block_words=25).collect()} == expected
    clean = without_passages(docs, found)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 8, 9]
    # A short item is found, but is no reason to drop a document.
    city = find_passages(make_docs([(1, "We went to Paris last year")]), spark.createDataFrame([(1, "Paris")], ITEMS))
    assert city.count() == 1 and without_passages(make_docs([(1, "We went to Paris last year")]), city).count() == 1
    assert find_passages(docs, benchmark.limit(0)).count() == 0
    assert find_passages(docs.limit(0), benchmark).count() == 0


def test_items_that_begin_alike_are_only_aligned_where_more_is_equal():
    rng = random.Random(2)
    frame = _words(rng, 9)
    items = [frame + _words(rng, rng.randint(6, 30)) for _ in range(10_000)]
    index = SeedIndex.build(list(range(len(items))), [word_hashes(" ".join(item)) for item in items])
    text = ["before"]
    for i in (17, 4_000, 9_999):
        text += [*items[i], "between", *frame, "other", "words"]
    words = word_hashes(" ".join(text))
    found = list(index.passages(words, 13, 0.8))
    assert [(i, n_equal) for i, _, _, n_equal in found] == [(i, len(items[i])) for i in (17, 4_000, 9_999)]
    assert all(text[first : last + 1] == items[i] for i, first, last, _ in found)
    assert len(index.alignments(words, 13, 0.8)) == 3
