"""Documents with odd rows, made up for these tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, row string, text_key int, size string"


@pytest.fixture()
def make_docs(spark):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``, with columns whose names clash."""

    def make(rows):
        full = [(*r, *("en", "s")[len(r) - 2 :])[:4] if len(r) < 4 else r for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or ""), "x", 1, "y") for r in full], DOCS)

    return make
