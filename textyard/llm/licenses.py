"""License notices in documents: named licenses, and runs of words that contain a notice template."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textyard.llm.keys import join_documents, text_key
from textyard.sources.tables import read_table

#: Phrases that name a license, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording of common license notices, with the label of each.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
    "all rights reserved": "all-rights-reserved",
}
CONTAINMENT = 0.8

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _split(text: Column) -> Column:
    """Words in order, with an empty one before a gap at the start and after a gap at the end."""
    return F.split(text, f"{_GAP}++", -1)


def _count_words(text: Column) -> Column:
    edges = F.left(text, F.lit(1)).rlike(_GAP).cast("int") + F.right(text, F.lit(1)).rlike(_GAP).cast("int")
    return F.when(text == "", 0).otherwise(F.size(_split(text)) - edges)


def _strings(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values))


def _families(sets: Mapping[str, set[str]], least: Mapping[str, int]) -> dict[str, int]:
    """A number for each template, the same for those of which one may be found in the wording of another."""
    family = {text: i for i, text in enumerate(sets)}
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= min(least[a], least[b]):
            family = {text: family[a] if i == family[b] else i for text, i in family.items()}
    return family


def contained_templates(
    docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, containment: float = CONTAINMENT
) -> DataFrame:
    """``(doc_id, text_key, first_word, template, n_common, containment)`` for every place that holds enough of a template.

    A place is a run of words, across line ends too, that starts with a word of
    the template and is as long as the template and its missing share. It must
    have at least ``containment`` of the template's distinct words, among them
    those that the label is made of (``nc`` of ``cc-by-nc-4.0``), as notices of
    different licenses differ in little else.

    An exact set-similarity join finds them. Texts are cut into blocks in which
    any place lies as a whole. Only template words count, so blocks keep just
    those, ordered from the rarest to the most frequent over all blocks. Two
    sets with ``n`` words in common share one among all but the last ``n - 1`` of
    either, so only these prefixes are joined; a pair is verified if the set
    sizes and the places of the shared word leave room for ``n`` common words.
    """
    sets = {text: set(text.split()) for text in templates}
    least = {text: math.ceil(containment * len(words) - 1e-9) for text, words in sets.items()}
    span = {text: math.ceil(len(text.split()) / containment) for text in templates}
    needed = {text: sets[text] & set(label.replace(".", "-").split("-")) for text, label in templates.items()}
    family = _families(sets, least)
    vocabulary, reach, fewest = sorted(set().union(*sets.values())), max(span.values()), min(least.values())

    # Whatever holds enough of a template has one of any n of its words, if at most n - 1 may be missing.
    # The longest words are rare in most texts, so few texts are looked at any further.
    longest = {text: sorted(words, key=lambda w: (-len(w), w)) for text, words in sets.items()}
    signs = sorted({w for text, words in longest.items() for w in words[: len(words) - least[text] + 1]})
    signed = docs.where(F.col("text").rlike(f"(?i)(?<!{_WORD})(?:{'|'.join(signs)})(?!{_WORD})"))
    words = _split(F.translate("text", _UPPER, _UPPER.lower()))
    starts = F.sequence(F.lit(0), F.size("all_words") - 1, F.lit(reach))
    blocks = (
        signed.select("doc_id", text_key().alias("text_key"), words.alias("all_words"))
        .select("doc_id", "text_key", "all_words", F.explode(starts).alias("start"))
        .select("doc_id", "text_key", "start", F.slice("all_words", F.col("start") + 1, F.lit(2 * reach)).alias("block"))
        .where(F.arrays_overlap("block", _strings(signs)))
        .withColumn("words", F.array_intersect(_strings(vocabulary), "block"))
        .where(F.size("words") >= fewest)
        .checkpoint()
    )
    counted = dict(blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda w: (counted.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    postings = docs.sparkSession.createDataFrame(
        [
            (words[i], i, len(words), least[text], span[text], words, sorted(needed[text]), family[text], text)
            for text, words in ((text, sorted(words, key=rank.get)) for text, words in sets.items())
            for i in range(len(words) - least[text] + 1)
        ],
        "word string, place int, n_words int, least int, span int, wanted array<string>, needed array<string>, "
        "family int, template string",
    )
    ordered = blocks.withColumn("words", F.array_intersect(_strings(order), "words"))
    prefixes = ordered.select("*", F.posexplode(F.slice("words", F.lit(1), F.size("words") - fewest + 1)))
    common = F.array_intersect("wanted", "words")

    def place(i: Column) -> Column:
        run = F.slice("block", i + 1, F.col("span"))
        held = F.size(F.array_intersect("wanted", run))
        complete = (held >= F.col("least")) & (F.size(F.array_except("needed", run)) == 0)
        found = F.struct((F.col("start") + i).alias("first_word"), held.alias("n_common"))
        return F.when(F.array_contains("wanted", F.get("block", i)) & complete, found)

    # A place is given out by the block that has its start in its first half.
    inner = F.sequence(F.lit(0), F.least(F.size("block"), F.lit(reach)) - 1)
    places = (
        prefixes.withColumnsRenamed({"col": "word"})
        .join(F.broadcast(postings), "word")
        .where(F.size("words") >= F.col("least"))
        .where(F.least(F.col("n_words") - F.col("place"), F.size("words") - F.col("pos")) >= F.col("least"))
        # The first common word stands for the pair, so that it is verified once.
        .where((common[0] == F.col("word")) & (F.size(common) >= F.col("least")))
        .select("doc_id", "text_key", "template", "family", "n_words", F.inline(F.array_compact(F.transform(inner, place))))
        .withColumn("containment", F.col("n_common") / F.col("n_words"))
    )
    # Of similar templates, those stay that a place and its surroundings hold best.
    near = Window.partitionBy("doc_id", "text_key", "family").orderBy("first_word").rangeBetween(-reach, reach)
    quality = F.struct("containment", "n_common")
    best = places.withColumn("best", F.max(quality).over(near)).where(quality == F.col("best"))
    return best.select("doc_id", "text_key", "first_word", "template", "n_common", "containment").distinct()


def named_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``docs`` with its word count and the places of license names.

    Adds ``n_words``, ``n_base`` (places where the words of a phrase stand one
    after another), ``first_word`` and ``last_word`` (the smallest and largest
    start, counted in words from 0) and ``base`` (distinct labels). Words are
    runs of letters, digits and non-ASCII characters; case does not matter.
    """
    named = {label: f"(?i)(?<!{_WORD})(?={f'{_GAP}+'.join(p.split())}(?!{_WORD}))" for p, label in phrases.items()}
    any_name = "|".join(named.values())
    # A plain search for a word of every phrase tells most texts apart at once.
    signs = {max(p.split(), key=lambda w: (len(w), w)) for p in phrases}
    may_name = reduce(Column.__or__, [F.lower("text").contains(w) for w in sorted(signs)])
    n_words = _count_words(F.col("text"))
    # The space keeps a name at the very start apart from the empty text before it.
    parts = F.split(F.concat(F.lit(" "), "text"), any_name, -1)
    has = F.col("has_name")
    places = sum((F.regexp_count("text", F.lit(p)) for p in named.values()), F.lit(0))
    labels = F.array_compact(F.array(*[F.when(F.col("text").rlike(p), F.lit(label)) for label, p in named.items()]))
    has_name = F.when(may_name, F.col("text").rlike(any_name)).otherwise(False)
    return docs.withColumn("has_name", has_name).select(
        *docs.columns,
        F.coalesce(n_words, F.lit(0)).cast("long").alias("n_words"),
        F.when(has, places).otherwise(0).cast("long").alias("n_base"),
        F.when(has, _count_words(parts[0])).cast("long").alias("first_word"),
        F.when(has, n_words - _count_words(F.element_at(parts, -1))).cast("long").alias("last_word"),
        F.when(has, F.array_distinct(labels)).otherwise(F.array().cast("array<string>")).alias("base"),
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """License labels of every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the columns of :func:`named_licenses`, ``labels`` (those
    of names and of :func:`contained_templates`) and ``score``: 1 if a license is
    named, else the highest containment of a template, else 0. NULL and empty
    texts have no words and no labels. Other columns of ``docs`` are not read.
    """
    label = F.create_map(*[F.lit(x) for pair in templates.items() for x in pair])[F.col("template")]
    found = (
        contained_templates(docs, templates, containment)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(label).alias("found"), F.max("containment").alias("containment"))
    )
    named = named_licenses(docs.select("doc_id", text_key().alias("text_key"), "text")).drop("text")
    none = F.array().cast("array<string>")
    return join_documents(named, found, "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base",
        F.array_union("base", F.coalesce("found", none)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices of every document."""
    found = scan_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort("labels"), ",").alias("labels"),
        "score",
    )
