"""License names and notices, against a word-by-word search."""

from __future__ import annotations

import math
import random
import re
import textwrap

from textyard.llm.licenses import PHRASES, TEMPLATES, contained_templates, scan_licenses


def _words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _named(text):
    words = _words(text)
    hits = [(i, label) for i in range(len(words)) for p, label in PHRASES.items() if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in hits]
    return len(words), len(hits), min(starts, default=None), max(starts, default=None), {label for _, label in hits}


def test_names_match_a_word_by_word_search(spark, make_docs):
    rng = random.Random(6)
    pieces = ["MIT", "license", "License.", "cc", "BY-NC", "by", "gnu General", "PUBLIC\n", "apache", "émit", "x", "😀", "-", "cc-by"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(150)]
    texts += [None, "", "mit license", "word " * 30_000 + "MIT License " + "😀a " * 20_000]
    docs = make_docs(list(enumerate(texts)))
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, set(r.base)) for r in scan_licenses(docs).collect()}
    assert got == {i: _named(t) for i, t in enumerate(texts)}


def _places(text):
    """Every run of words that holds enough of a template and the words of its label."""
    words = _words(text)
    for template, label in TEMPLATES.items():
        wanted, span = set(template.split()), math.ceil(len(template.split()) / 0.8)
        for i in range(len(words)):
            held = wanted & set(words[i : i + span])
            if words[i] in wanted and len(held) >= 0.8 * len(wanted) - 1e-9 and wanted & set(re.split("[-.]", label)) <= held:
                yield i, template, len(held), len(held) / len(wanted)


def test_places_that_hold_a_template_are_all_found(spark, make_docs):
    rng = random.Random(7)
    texts = []
    for _ in range(250):
        words = rng.choices(["the", "of", "more", "is", "software"], k=rng.randint(0, 90))
        for template in rng.choices(list(TEMPLATES), k=2):
            kept = [w for w in template.split() if rng.random() < 0.93]
            if rng.random() < 0.3:
                rng.shuffle(kept)
            words += [*kept, *rng.choices(["the", "of", "more", "is", "license"], k=rng.randint(0, 60))]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", ", "]) for w in words))
    found = contained_templates(make_docs([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")])).collect()
    plain = {i: list(_places(t)) for i, t in enumerate(texts)}
    got = [(r.doc_id, r.first_word, r.template, r.n_common, r.containment) for r in found]
    assert len(got) == len(set(got)) and set(got) <= {(i, *x) for i, of in plain.items() for x in of}
    # What is left out has a similar notice nearby that is held better.
    by_doc = {i: [x[1:] for x in got if x[0] == i] for i in plain}
    for i, of in plain.items():
        for place in set(of) - set(by_doc[i]):
            better = [o for o in by_doc[i] if abs(o[0] - place[0]) <= 34 * 4 and (o[3], o[2]) > (place[3], place[2])]
            assert any(len(set(o[1].split()) & set(place[1].split())) >= 3 for o in better), place


def test_similar_wording_gives_no_wrong_label(make_docs):
    wanted = {
        "licensed under CC BY 4.0": {"cc-by"},
        "released under the BSD license": set(),
        "Released under the Apache license": {"apache"},
        "All of the animals have rights; seats are reserved": set(),
        "Released under the MIT license.": {"mit"},
        "Licensed under CC BY-SA 4.0": {"cc-by", "cc-by-sa-4.0"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": {"cc-by-nc-4.0"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": {"cc-by-4.0"},
    }
    found = scan_licenses(make_docs(list(enumerate(wanted)))).collect()
    assert {r.doc_id: set(r.labels) for r in found} == dict(enumerate(wanted.values()))


def test_notices_wrapped_over_lines_are_found(spark, make_docs):
    def wrap(text, width, prefix=""):
        return "\n".join(prefix + line for line in textwrap.wrap(text, width))

    filler = "some words about nothing much " * 30
    cases = [(t, width, prefix) for t in TEMPLATES for width, prefix in ((72, "# "), (40, " * "), (16, ""))]
    texts = [f"{filler}\n\n{wrap(t.capitalize(), width, prefix)} {filler}" for t, width, prefix in cases]
    # Single words of a notice, far from each other.
    texts.append("\n".join(f"{word} {filler}" for word in "all rights reserved".split()[::-1] * 3))
    found = scan_licenses(make_docs(list(enumerate(texts))))
    got = {r.doc_id: (set(r.labels), set(r.base), r.score) for r in found.collect()}
    for i, (template, _, _) in enumerate(cases):
        labels, named, score = got[i]
        assert labels == named | {TEMPLATES[template]} and score == 1, cases[i]
    assert got[len(cases)] == (set(), set(), 0)


def test_labels_scores_and_plan(spark, make_docs, capsys):
    docs = make_docs([(1, "Licensed under CC BY-NC 4.0."), (2, "free text"), (2, "free text"), (3, "All rights reserved")])
    found = scan_licenses(docs)
    assert sorted((r.doc_id, sorted(r.labels), r.score) for r in found.collect()) == [
        (1, ["cc-by", "cc-by-nc-4.0"], 1.0), (2, [], 0.0), (2, [], 0.0), (3, ["all-rights-reserved"], 1.0),
    ]
    found.explain()
    assert "Python" not in capsys.readouterr().out
    assert scan_licenses(docs.limit(0)).count() == 0
