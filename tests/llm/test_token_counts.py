"""Token counts, against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from textyard.llm.token_counts import Transducer, compose, count_tokens, read_vocabulary, state_map

PIECES = ["a", "e", "th", "the", "ing", " ", "  ", "\n", "\t", "\r\n", "　", "'", "'s", "'re", "'ll", "1", "12", "é", "漢"]
PIECES += ["🙂", ".", "!!", "=====", "aaaa", "<|endoftext|>", "<|endof"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts(n, longest):
    rng = random.Random(5)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, longest))) for _ in range(n)]


def _library(path, texts):
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_transducer_counts_like_the_library(path):
    texts = _texts(5_000, 60)
    wanted = _library(path, texts)
    transducer = Transducer(read_vocabulary(path))
    assert [transducer.count(t) for t in texts] == wanted
    forgetful = Transducer(read_vocabulary(path), max_states=50)
    assert [forgetful.count(t) for t in texts[:500]] == wanted[:500]
    assert len(forgetful.states) < 1_000


def test_state_maps_of_chunks_compose_in_any_grouping(path):
    transducer, rng = Transducer(read_vocabulary(path)), random.Random(6)
    for text in _texts(300, 60):
        size = rng.randint(1, 20)
        maps = [state_map(transducer, text[i : i + size]) for i in range(0, len(text), size)] or [state_map(transducer, "")]
        cut = rng.randint(1, len(maps))
        parts = [compose(transducer, x) for x in (maps[:cut], maps[cut:]) if x]
        assert compose(transducer, parts) == compose(transducer, maps)
        whole = compose(transducer, maps)
        assert transducer.count(whole.head) + whole.count + transducer.count(whole.tail or "") == transducer.count(text)


def test_documents_long_and_odd(path, make_docs):
    texts = [None, "", " ", "x" * 5_000, *_texts(60, 400)]
    texts += texts[-5:]  # copies
    docs = make_docs([(None if i == 7 else i // 2, t) for i, t in enumerate(texts)])
    wanted = sorted((-1 if i == 7 else i // 2, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, _library(path, [t or "" for t in texts]))))
    for chunk_chars in (1 << 16, 100):
        got = count_tokens(docs, read_vocabulary(path), chunk_chars).collect()
        assert sorted((-1 if r[0] is None else r[0], r[1], r[2]) for r in got) == wanted
    assert count_tokens(docs.limit(0), read_vocabulary(path)).count() == 0
