"""Shared lines, against a direct count over all documents."""

from __future__ import annotations

import random
from collections import defaultdict

from textyard.llm.lines import drop_shared_lines, line_keep_bitmaps


def _plain(docs, min_chars, min_docs):
    def key(line):
        return line.encode().lower().strip(b" \t\n\v\f\r").decode()

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id
        ]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_shared_lines_stay_in_the_largest_document_only(spark, make_docs):
    rng = random.Random(2)
    pool = [f"{'Shared é' if i % 2 else 'LINE'} number {i:02d}" for i in range(12)]
    docs = [(i, "\n".join(rng.choices([*pool, " " + pool[0].upper() + "\t", "short", ""], k=rng.randint(1, 9)))) for i in range(60)]
    # One line in every document, over several partitions, and one long document.
    docs = [(i, text + "\na line that every document has") for i, text in docs] + [(60, "\n".join(pool * 3000)), (61, ""), (62, None)]
    frame = make_docs(docs).repartition(7)
    got = {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in drop_shared_lines(frame, 14, 3).collect()}
    assert got == _plain(docs, 14, 3)
    assert drop_shared_lines(frame).columns == [*frame.columns, "n_lines", "n_dropped"]


def test_repeated_ids_and_empty_table(spark, make_docs):
    line = "x" * 50
    docs = make_docs([(1, line), (1, line), (1, f"other\n{line}"), (None, line), (2, line), (3, line), (4, line)])
    found = sorted((r.doc_id or 0, r.n_lines, r.n_dropped) for r in line_keep_bitmaps(docs).collect())
    assert found == [(0, 1, 1), (1, 1, 1), (1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 1, 0)]
    assert drop_shared_lines(docs.limit(0)).count() == 0
