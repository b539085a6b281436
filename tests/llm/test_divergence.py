"""Divergence of sources, against a dense evaluation of every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from textyard.llm.divergence import source_divergence


def _plain(rows, min_docs, top):
    docs = [(text or "", lang or "", source or "") for _, text, lang, source in rows]
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), d[0])) for d in docs]
    out = []
    for lang in {d[1] for d in docs}:
        holding, total, own = Counter(), Counter(), defaultdict(Counter)
        for (_, its, source), found in zip(docs, words):
            if its == lang:
                holding.update(set(found))
                total.update(found)
                own[source].update(found)
        kept = sorted(t for t, n in holding.items() if n >= min_docs)

        def share(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (size + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        q, shares = share(total), {s: share(c) for s, c in own.items()}
        for source, p in shares.items():
            pairs = [(-sum(gap(p[t], o[t]) for t in kept), other.encode()) for other, o in shares.items() if other != source]
            terms = [(-gap(p[t], q[t]), t.encode()) for t in kept if own[source][t] and p[t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_pairs_and_terms_equal_a_dense_evaluation(make_docs):
    rng = random.Random(9)
    vocabulary = ["the", "The", "of", "Ärger", "ärger", "naïve", "漢字", "a1b", "x-y", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = []
    for i in range(300):
        source = rng.choice(["s0", "s0", "s0", "s1", "s2", "Ω", None, ""])
        text = " ".join(rng.choices(vocabulary, [1 / (j + 1) for j in range(len(vocabulary))], k=rng.randint(0, 40)))
        rows.append((i, text, rng.choice(["en", "en", "de", None]), source))
    rows += [(i, "Copied words of the day", "en", f"s{i % 4}") for i in range(300, 420)]  # a group of copies
    rows += [(500, None, "en", "silent"), (501, "", "none", "a"), (502, "rare", "none", "b"), (503, "rare", "one", "b")]
    for min_docs, top in ((10, 10), (3, 2)):
        got = source_divergence(make_docs(rows), min_docs, top).collect()
        assert sorted(map(tuple, got)) == _plain(rows, min_docs, top)
    assert source_divergence(make_docs(rows).limit(0)).count() == 0
